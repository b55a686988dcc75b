"""The filter audit against filters applied one after another, on rows made up for these tests."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from scanflow.llm import filter_audit


def test_unions_and_overlaps_of_sorted_lists():
    rng = random.Random(4)
    for _ in range(300):
        lists = [sorted(rng.sample(range(200), rng.choice([0, 1, 5, 90]))) for _ in range(rng.randint(0, 5))]
        assert filter_audit.union(lists) == sorted({i for ids in lists for i in ids})
        if len(lists) > 1:
            assert filter_audit.common(*lists[:2]) == len(set(lists[0]) & set(lists[1]))


def applied(rows, filters):
    """``rows`` are ``part, failed filters, marks``; returns all but ``shapley`` by part, order and step."""
    found, shapley = {}, Counter()
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        for order in permutations(filters):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in row[1] for row in own) - len(gone),
                    sum(set(row[1]) == {name} for row in own),
                    *[sum(mark in row[2] for row in gone) for mark in ("good", "toxic")]]
                shapley[part, name] += len(gone)
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in found.items()}


def by_step(rows):
    return {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in rows}


def test_every_order_of_three_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 4)
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "b", None]), *[rng.choice([True, False, None]) for _ in range(5)])
            for _ in range(400)]
    docs = spark.createDataFrame(rows + rows[:50], "part string, p boolean, q boolean, r boolean, "
                                 "good boolean, size boolean").repartition(3)
    named = [(part or "", [n for n, flag in zip("PQR", flags) if flag],
              [n for n, flag in zip(("good", "toxic"), flags[3:]) if flag]) for part, *flags in rows + rows[:50]]
    audit = lambda df: filter_audit.audit_filters(
        df, "part", {"P": "p", "Q": "q", "R": "r"}, {"good": "good", "toxic": "size"})
    assert by_step(audit(docs).collect()) == applied(named, "PQR")
    assert audit(docs.where("false")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_document_filters(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    first = {}
    for r in docs:
        first[r["text"] or ""] = min(first.get(r["text"] or "", r["doc_id"]), r["doc_id"])
    rows = []
    for r in docs:
        text, label = r["text"] or "", labels.get(r["doc_id"])
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [name for name, fails in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", first[text] < r["doc_id"])] if fails]
        marks = [] if label is None else ["good"] * (label["quality"] == 1) + ["toxic"] * (label["toxic"] == 1)
        rows.append((r["source"] or "", failed, marks))
    assert by_step(filter_audit.filter_interactions(spark, folder).collect()) == applied(rows, "ABCDE")
