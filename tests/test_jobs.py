"""Laws and golden values of the jobs on the shared tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanflow.operators import batching
from scanflow.plans import catalog, message_lines, producer
from scanflow.sources import messages as msg
from scanflow.streaming import jobs as streams


def test_class_order_is_code_point(spark):
    from scanflow.operators.labels import class_index
    names = spark.createDataFrame([("b",), ("B",), ("a10",), ("a2",), ("b",)], "class_name string")
    got = {r["class_name"]: r["label"] for r in class_index(names).collect()}
    assert got == {"B": 0, "a10": 1, "a2": 2, "b": 3}


def test_batches_300_rows(spark):
    rows = spark.range(300).select(F.format_string("p%05d", "id").alias("path"))
    got = batching.mini_batches(rows, 8).groupBy("batch_no").count().collect()
    sizes = sorted((r["batch_no"], r["count"]) for r in got)
    assert len(sizes) == 38 and sizes[-1] == (37, 4)
    assert all(c == 8 for _, c in sizes[:-1])


def test_shuffle_laws(spark, sf001):
    a = {r["path"]: r["pos"] for r in producer.shuffle(spark, sf001, 7, 0).collect()}
    b = {r["path"]: r["pos"] for r in producer.shuffle(spark, sf001, 7, 1).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["path"]: r["pos"] for r in producer.shuffle(spark, sf001, 7, 0).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.values()) == list(range(len(a)))
    assert a == again and a != b and set(a) == set(b)


def test_repeat_epochs_laws(spark, sf001):
    rows = producer.repeat_epochs(spark, sf001, epochs=3).collect()
    n = catalog.folder_scan(spark, sf001).count()
    for e in range(3):
        ep = [r for r in rows if r["epoch"] == e]
        assert len(ep) == n and len({r["path"] for r in ep}) == n
        assert sorted(r["batch_no"] * 8 + r["slot"] for r in ep) == list(range(n))


def test_message_parsing_edge_cases(spark):
    # Made-up lines for the test: a float label, slot order past 9, a short
    # record, a null label, a blank line, cut-off JSON and trailing garbage.
    vals = ", ".join(f'"feature-{j}": {j % 300 if j != 5 else -1}' for j in range(3072))
    rec = "{" + vals + ', "label": 2.0}'
    lines = [(1, "{" + ", ".join(f'"{s}": {rec}' for s in range(11)) + "}"),
             (2, '{"0": {"feature-0": 1, "label": 3}}'),
             (3, '{"0": {' + vals + ', "label": null}}'),
             (4, "   "), (5, '{"0": {"feature-0": 1'), (6, '{"0": {"feature-0": 1}} x')]
    df = spark.createDataFrame(lines, "offset bigint, value string")
    parsed = msg.parse_messages(df)
    recs = parsed.records.orderBy("slot").collect()
    assert [r["slot"] for r in recs] == list(range(11))
    assert all(r["label"] == 2 for r in recs)
    px = recs[0]["pixels"]
    assert px[0] == 0 and px[1] == 1024 % 300 and px[3] == 1
    assert px[15] == 255  # feature-5 is -1: wraps to 255
    q = sorted((r["offset"], r["slot"], r["reason"]) for r in parsed.quarantine.collect())
    assert q == [(2, 0, "wrong_length"), (3, 0, "missing_label"), (4, None, "blank"),
                 (5, None, "malformed"), (6, None, "malformed")]


def test_rgb_reorder_matches_decoder(spark, sf001):
    got = {r["path"]: r["pixels"] for r in catalog.to_rgb(spark, sf001).collect()}
    want = {r["path"]: r["pixels"] for r in catalog.image_load(spark, sf001).collect()}
    assert got == want


def test_validate_reasons(spark, sf001):
    reasons = {r["reason"] for r in catalog.image_validate(spark, sf001).collect()}
    assert reasons <= {None, "empty", "unsupported", "corrupt"}


def test_descriptor_stage_matches_kernels(spark, sf001):
    from scanflow.operators import kernels as K
    recs = message_lines.records_to_images(spark, sf001).limit(5).collect()
    stack = np.array([r["pixels"] for r in recs]).reshape(-1, 32, 32, 3)
    want = K.hog(K.grey(stack))
    got = {(r["offset"], r["slot"]): r["features"]
           for r in message_lines.hog_features(spark, sf001).collect()}
    for r, w in zip(recs, want):
        assert np.allclose(got[(r["offset"], r["slot"])], w)


def test_stream_restart_adds_nothing(spark, sf001):
    once = sorted(tuple(r) for r in streams.stream_micro_batches(spark, sf001)
                  .select("n_lines", "n_records").collect())
    totals = streams.stream_restart_totals(spark, sf001).collect()
    lines = sum(r["n_lines"] for r in totals)
    recs = sum(r["n_records"] for r in totals)
    assert (lines, recs) == (sum(a for a, _ in once), sum(b for _, b in once))
    batch_recs = message_lines.records_to_images(spark, sf001).count()
    assert recs == batch_recs
