"""Ordering, shuffling and cutting sample tables into mini-batches.

A global position is computed without a single-partition window: the rows are
range-partitioned on the order key and sorted within partitions, each row
takes its index inside its partition, and partition sizes (one row per
partition) give running offsets that are broadcast back. The shuffle order is
an MD5 of ``seed:epoch:key``, so it depends only on the seed, the pass and the
rows, never on partitioning or cluster size.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

ROWS_PER_PARTITION = 200_000


def global_positions(df: DataFrame, order_cols, pos_col: str = "pos",
                     rows: int | None = None) -> DataFrame:
    """Add ``pos`` = 0-based rank of each row in ``order_cols`` order (ties broken by all cols)."""
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    parts = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    ranged = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is a window over a tiny table.
    offsets = sizes.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, ["_off"])
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def shuffle_key(key: str, seed: int, epoch) -> F.Column:
    epoch_col = epoch if isinstance(epoch, F.Column) else F.lit(epoch)
    return F.md5(F.concat_ws(":", F.lit(str(seed)), epoch_col.cast("string"),
                             F.col(key).cast("string")))


def shuffle(df: DataFrame, seed: int = 42, epoch: int = 0, key: str = "path") -> DataFrame:
    """``pos``: a seeded random order without replacement, new for each epoch."""
    keyed = df.withColumn("_h", shuffle_key(key, seed, epoch))
    return global_positions(keyed, ["_h", key]).drop("_h")


def cut_batches(df: DataFrame, batch_size: int = 8, pos_col: str = "pos") -> DataFrame:
    """``batch_no = pos div size`` and ``slot = pos mod size``; only the last batch is short."""
    return (df.withColumn("batch_no", F.floor(F.col(pos_col) / batch_size).cast("bigint"))
            .withColumn("slot", (F.col(pos_col) % batch_size).cast("int")))


def mini_batches(df: DataFrame, batch_size: int = 8, order_col: str = "path") -> DataFrame:
    """Mini-batches over rows in code-point order of ``order_col``."""
    return cut_batches(global_positions(df, [order_col]), batch_size)


def repeat_epochs(df: DataFrame, epochs: int = 2, batch_size: int = 8, seed: int = 42,
                  key: str = "path") -> DataFrame:
    """Every row once per epoch; each epoch reshuffled and cut into batches."""
    rows = df.count()
    expanded = (df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
                .withColumn("_h", shuffle_key(key, seed, F.col("epoch"))))
    ranked = global_positions(expanded, ["epoch", "_h", key], "_g", rows * epochs)
    within = ranked.withColumn("pos", F.col("_g") - F.col("epoch").cast("bigint") * rows)
    return cut_batches(within, batch_size).drop("_g", "_h")
