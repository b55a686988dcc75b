"""Streams over several files, one per micro-batch. All lines here are made up for the tests."""

import json
import time
from datetime import datetime, timedelta

import pytest

from scanflow.operators import forest
from scanflow.sources import messages as msg
from scanflow.streaming import jobs, landing

START = datetime(2026, 3, 2)
SCHEMA = "offset long, sender string, received_at timestamp, value string"


def line(labels):
    return json.dumps({str(i): {f"feature-{j}": (7 * j + label) % 256 for j in range(3072)}
                       | {"label": label} for i, label in enumerate(labels)})


def rows(*items):
    return [(offset, sender, START + timedelta(seconds=at), value)
            for offset, sender, at, value in items]


FILES = [
    rows((1, "a", 50, line([0, 1])), (2, "b", 10, line([2]))),
    rows((3, "a", 20, "  "), (4, "a", 21, '{"0": ')),           # only rejected lines
    rows((1, "c", 5, line([0, 1])), (5, "b", 30, line([-1, 0]))),  # the early copy arrives late
    rows((2, "b", 60, line([2])), (6, "a", 61, line([1]))),
]


@pytest.fixture()
def lines_dir(spark, tmp_dir):
    for number, part in enumerate(FILES):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_dir}/messages.parquet")
    return tmp_dir


def test_source_takes_the_earliest_copy_wherever_it_arrives(spark, lines_dir):
    found = {r["offset"]: r["sender"] for r in jobs.stream_source(spark, lines_dir).collect()}
    assert found == {1: "c", 2: "b", 3: "a", 4: "a", 5: "b", 6: "a"}


LATE = [
    rows((1, "late", 50, line([0, 1, 2])), (2, "b", 10, line([2])), (3, "a", 5, "  "), (4, "a", 9, line([1]))),
    rows((1, "early", 5, line([3])), (2, "b", 10, line([1])), (3, "b", 1, line([2, 2]))),
    rows((1, "late", 50, line([0, 1, 2])), (4, "b", 2, '{"0": ')),
]


def test_no_rejected_line_reads_as_an_empty_quarantine(spark, tmp_dir):
    spark.createDataFrame(FILES[0], SCHEMA).write.parquet(f"{tmp_dir}/messages.parquet")
    assert sum(r["n_rejected"] for r in jobs.stream_restart_totals(spark, tmp_dir).collect()) == 0


def test_negative_labels_are_trained_and_predicted(spark, lines_dir):
    assert jobs.stream_train_cumulative(spark, lines_dir).first()["n_trained"] == 6
    points = spark.createDataFrame([(i, i % 3 - 1, [float(i % 3), 1.0]) for i in range(60)],
                                   "offset long, label int, features array<double>")
    model = forest.fit_any_labels(forest.forest_pipeline(features_only=True, num_trees=5), points, ["offset"])
    assert all(r["label"] == r["prediction"] for r in forest.predict(model, points).collect())


@pytest.mark.parametrize("value, status", [
    ('{"0": {"label": 1}}', "ok"), ('{"0": {"label": 1}} {"1": {"label": 1}}', "malformed"),
    ("{'0': {'label': 1}}", "malformed"), ('{"0": {"label": 1}}, {"1": {"label": 1}}', "malformed"),
    ("", "blank"), ("[]", "malformed"), (None, "malformed")])
def test_a_line_is_one_strict_json_object(spark, value, status):
    lines = spark.createDataFrame(rows((1, "a", 0, value)), SCHEMA)
    parsed = msg.parse_lines(lines)
    assert parsed.first()["line_status"] == status
    assert msg.explode_records(parsed).count() == (status == "ok")
