"""How document filters interact: what each removes alone, after others, and in every order.

Every filter has sorted posting lists of the documents that it fails, one for
each part of the corpus and range of document numbers. What a filter removes
after others is the union with its list less the union without it, so the sizes
of the unions of all sets of filters answer every question about every order.
A union merges its lists by galloping: the list with the smallest head hands over
its whole stretch below the other heads at once, found by doubling steps.

A range holds at most 2 ^ ``RANGE_BITS`` documents, whatever the size of a part. Ranges
are merged apart and their sizes summed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations, permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.llm.storage import WorkTables
from scanflow.session import ship_package
from scanflow.sources.tables import read_table

# Documents of a range, as a power of two.
RANGE_BITS = 15
WORD = r"[^\x20\x09-\x0D]+"


def gallop(ids: list[int], start: int, bound: int) -> int:
    """The first place from ``start`` on whose id is at least ``bound``, by doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        step *= 2
    return bisect_left(ids, bound, start + step // 2, min(start + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """The sorted union of sorted lists without repeats."""
    heads, merged = [[ids[0], 0, ids] for ids in lists if ids], []
    while len(heads) > 1:
        heads.sort(key=lambda head: head[0])
        (least, start, ids), bound = heads[0], heads[1][0]
        if least == bound:
            end = start + 1  # the other list hands this id over
        else:
            end = gallop(ids, start, bound)
            merged += ids[start:end]
        if end == len(ids):
            del heads[0]
        else:
            heads[0][:2] = ids[end], end
    for _, start, ids in heads:
        merged += ids[start:]
    return merged


def common(few: list[int], many: list[int]) -> int:
    """How many ids two sorted lists share."""
    if len(few) > len(many):
        few, many = many, few
    place = found = 0
    for i in few:
        place = gallop(many, place, i) if place < len(many) and many[place] < i else place
        if place == len(many):
            break
        found += many[place] == i
    return found


def bits(chosen) -> int:
    return sum(1 << i for i in chosen)


def union_sizes(postings: DataFrame, filters: int, marks: int) -> DataFrame:
    """``part, failed, size, marked, total``: the documents that fail any filter of a set.

    ``failed`` has a bit for each filter of the set. ``marked`` counts the
    documents of the union that carry each mark, ``total`` all of the part.
    """
    sets = [chosen for n in range(filters + 1) for chosen in combinations(range(filters), n)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, total, lists in zip(batch["part"], batch["total"], batch["lists"]):
                lists = [ids.tolist() for ids in lists]
                for chosen in sets:
                    failing = union([lists[i] for i in chosen])
                    rows.append((part, bits(chosen), len(failing),
                                 [common(failing, marked) for marked in lists[filters:]], total))
            yield pd.DataFrame(rows, columns=["part", "failed", "size", "marked", "total"])

    ship_package(postings.sparkSession)
    found = postings.mapInPandas(
        run, "part string, failed int, size long, marked array<long>, total long")
    return found.groupBy("part", "failed").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.col("marked")[i]) for i in range(marks)]).alias("marked"),
        F.sum("total").alias("total"))


def audit_filters(docs: DataFrame, part: str, filters: dict[str, str],
                  marks: dict[str, str]) -> DataFrame:
    """What each filter removes from each part of a corpus, in every order of the filters.

    ``filters`` gives each filter's letter and the boolean column of ``docs``
    that says which documents fail it; ``marks`` gives names and columns of
    documents to watch. Null flags count as false and a null part as the empty
    string. Every row is a document of its own, also where rows are equal.
    Returns a row for each part, ``filter_order`` and ``step``:

    * ``kept`` after the step and ``removed`` in it;
    * ``redundant``: fail this filter, but were removed before;
    * ``unique_fails``: fail no other filter;
    * ``<mark>_lost``: removed in this step, and marked;
    * ``shapley``: what the filter removes, summed over all orders.

    No documents give no rows.
    """
    spark, names = docs.sparkSession, list(filters)
    work = WorkTables(spark, "filter-audit")
    columns = [*filters.values(), *marks.values()]
    numbered = work.store(docs.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"), *[F.col(c) for c in columns],
        F.monotonically_increasing_id().alias("number")), "numbered")
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("number")))) for c in columns]
    postings = (numbered.groupBy("part", F.shiftright("number", RANGE_BITS).alias("range"))
                .agg(F.count(F.lit(1)).alias("total"), F.array(*lists).alias("lists")))
    sizes = work.store(union_sizes(postings, len(names), len(marks)), "sizes")

    orders, every = list(permutations(range(len(names)))), (1 << len(names)) - 1
    steps = spark.createDataFrame(
        [("".join(names[i] for i in order), n + 1, bits(order[:n]), 1 << order[n],
          bits(order[:n + 1])) for order in orders for n in range(len(order))],
        "filter_order string, step int, before int, own int, failed int")
    # Each part has one row for each set of filters; all of them go with each row.
    of_part = F.map_from_entries(F.collect_list(F.struct("failed", F.struct("size", "marked")))
                                 .over(Window.partitionBy("part")))
    before, size = F.col("unions")[F.col("before")], lambda failed: F.col("unions")[failed]["size"]
    removed = F.col("size") - before["size"]
    return (sizes.withColumn("unions", of_part).join(F.broadcast(steps), "failed")
            .withColumn("removed", removed)
            .select("part", "filter_order", "step", (F.col("total") - F.col("size")).alias("kept"),
                    "removed", (size(F.col("own")) - F.col("removed")).alias("redundant"),
                    (size(F.lit(every)) - size(F.lit(every) - F.col("own"))).alias("unique_fails"),
                    *[(F.col("marked")[i] - before["marked"][i]).alias(f"{name}_lost")
                      for i, name in enumerate(marks)],
                    F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")))


def checked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``source`` and a flag for each failed check of every document, with its labels.

    A document is ``repeated`` if one with a smaller id has the same text; null
    ids come last. Null texts count as empty.
    """
    work = WorkTables(docs.sparkSession, "document-checks")
    text, n_words = F.coalesce("text", F.lit("")), F.size("words")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    checks = work.store(
        docs.select("doc_id", "source", text.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select("doc_id", "source", F.sha2("text", 256).alias("digest"),
                (n_words < 200).alias("short"),
                (100 * F.size(F.array_distinct("words")) < 50 * n_words).alias("monotonous"),
                (100 * capitals > 2 * F.length("text")).alias("shouting"),
                F.col("text").rlike(r"[#$%&*|]").alias("symbols")), "checks")
    first = (checks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    repeated = F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull())
    return (checks.join(first, "digest", "left").join(marks, "doc_id", "left")
            .withColumn("repeated", repeated).drop("digest", "first"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters over the documents, audited by source in all 120 orders."""
    docs = checked_documents(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels"))
    return audit_filters(
        docs, "source", {"A": "short", "B": "monotonous", "C": "shouting", "D": "symbols", "E": "repeated"},
        {"good": "good", "toxic": "toxic"})
