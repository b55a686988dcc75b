"""Classification metrics from grouped confusion counts.

Per group (a run, a batch, a sender, a split, or the whole table) the classes
are the union of the labels and predictions that occur in it. Per class:
precision ``tp/predicted`` and recall ``tp/actual``, each 0 on a zero
denominator; F1 ``2tp/(actual + predicted)``. Macro values are plain means
over the group's classes and accuracy is ``correct/n``.

Everything is an aggregation: raw rows collapse to at most ``k*k`` confusion
counts per group with map-side partial aggregation, so a hot group costs no
more than any other, and later steps work on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

METRIC_COLUMNS = ("accuracy", "macro_precision", "macro_recall", "macro_f1")


def dedupe_records(log: DataFrame, key: str = "pred_id") -> DataFrame:
    """One row per record id (copies of a record are exact duplicates)."""
    return log.dropDuplicates([key])


def scored_records(log: DataFrame, keys=(), key: str = "pred_id") -> DataFrame:
    """Deduplicated records with both a label and a prediction."""
    cols = list(dict.fromkeys([key, *keys, "label", "prediction"]))
    # Copies of a record are exact, so filtering first is the same result and
    # keeps unscored rows out of the dedup shuffle.
    scored = log.select(*cols).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return dedupe_records(scored, key)


def confusion_counts(records: DataFrame, keys=()) -> DataFrame:
    """``keys + (label, prediction, n)`` for each pair that occurs."""
    return records.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_counts(confusion: DataFrame, keys=()) -> DataFrame:
    """``keys + (class_label, tp, actual, predicted)`` from confusion counts."""
    sides = confusion.select(*keys, F.explode(F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).cast("bigint").alias("tp"),
                 F.col("n").cast("bigint").alias("actual"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("tp"),
                 F.lit(0).cast("bigint").alias("actual"),
                 F.col("n").cast("bigint").alias("predicted")),
    )).alias("s")).select(*keys, "s.*")
    return (sides.groupBy(*keys, F.col("cls").alias("class_label"))
            .agg(F.sum("tp").alias("tp"), F.sum("actual").alias("actual"),
                 F.sum("predicted").alias("predicted")))


def per_class_scores(confusion: DataFrame, keys=()) -> DataFrame:
    """Per-class precision, recall and F1 with their counts."""
    counts = per_class_counts(confusion, keys)
    return counts.select(
        *keys, "class_label", "tp", "actual", "predicted",
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).cast("double")
        .alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("actual")), F.lit(0.0)).cast("double")
        .alias("recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), F.col("actual") + F.col("predicted")),
                   F.lit(0.0)).cast("double").alias("f1"))


def metrics_from_confusion(confusion: DataFrame, keys=()) -> DataFrame:
    """``keys + (n, accuracy, macro_precision, macro_recall, macro_f1)``."""
    scores = per_class_scores(confusion, keys)
    return scores.groupBy(*keys).agg(
        F.sum("actual").alias("n"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))


def classification_metrics(scored: DataFrame, keys=(), label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Metrics of a scored table (rows with a null label or prediction are left out)."""
    rows = scored.select(*keys, F.col(label).cast("int").alias("label"),
                         F.col(prediction).cast("int").alias("prediction")).where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return metrics_from_confusion(confusion_counts(rows, keys), keys)


def round_metrics(metrics: DataFrame, places: int = 4) -> DataFrame:
    """Metric columns rounded half up to ``places`` decimals.

    A mean that lies exactly between two values may come out a little lower,
    depending on the order of summing; rounding to 12 decimals first undoes that.
    """
    for name in METRIC_COLUMNS:
        metrics = metrics.withColumn(name, F.round(F.round(F.col(name), 12), places))
    return metrics
