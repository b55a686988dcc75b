"""Exactly-once landing of keyed rows from micro-batches."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH_COLUMN = "stream_batch"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of ``path``, replacing it on rerun."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_landed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches of a table; with ``schema``, also where nothing was written yet."""
    if schema is None:
        return spark.read.parquet(path)
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """One batch of a table. A batch without rows leaves no partition and reads as empty."""
    part = f"{path}/{BATCH_COLUMN}={batch_id}"
    if table_exists(spark, part):
        return spark.read.schema(schema).parquet(part)
    return spark.createDataFrame([], schema)


def land_new_rows(batch: DataFrame, batch_id: int, path: str, key: str, order,
                  columns, replace: bool = False) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier micro-batch landed, written to ``path``.

    Within the batch, copies of a key collapse to the one that is smallest in
    ``order`` (for lines: the earliest received). With ``replace``, a copy that
    is smaller than the landed one is landed too and takes its place, so the
    last landed copy of a key counts (see :func:`without_replaced`), however the
    stream was cut. The lookup in earlier batches reads only the key and the
    first column of ``order``, within the batch's key range; other columns are
    read only for keys where that one is equal. Returns the landed rows re-read
    from storage (persisted; the caller unpersists).
    """
    spark = batch.sparkSession
    winner = F.min_by(F.struct(*columns), F.struct(*order))
    collapsed = batch.groupBy(key).agg(winner.alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in columns if c != key])
    collapsed = collapsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = collapsed
        if table_exists(spark, path):
            bounds = collapsed.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
            if bounds["lo"] is not None:
                landed = spark.read.parquet(path).where(
                    (F.col(BATCH_COLUMN) < batch_id) & F.col(key).between(bounds["lo"], bounds["hi"]))
                fresh = (_smaller(collapsed, landed, key, order) if replace
                         else collapsed.join(landed.select(key), key, "left_anti"))
        write_batch(fresh.select(*collapsed.columns), path, batch_id)
    finally:
        collapsed.unpersist()
    return read_batch(spark, path, batch_id, batch.select(*columns).schema).persist(StorageLevel.MEMORY_AND_DISK)


def _smaller(rows: DataFrame, landed: DataFrame, key: str, order) -> DataFrame:
    """The rows that have no landed copy, or are smaller than all of them in ``order``."""
    least = landed.groupBy(F.col(key).alias("_key")).agg(F.min(order[0]).alias("_least"))
    known = rows.join(least, F.col(key) == F.col("_key"), "left")
    fresh = known.where(F.col("_least").isNull() | (F.col(order[0]) < F.col("_least"))).select(*rows.columns)
    equal = known.where(F.col(order[0]) == F.col("_least")).select(*rows.columns)
    if equal.isEmpty():
        return fresh
    rivals = (landed.join(equal.select(key), key, "left_semi").groupBy(F.col(key).alias("_key"))
              .agg(F.min(F.struct(*order)).alias("_best")))
    return fresh.union(equal.join(rivals, F.col(key) == F.col("_key"))
                       .where(F.struct(*order) < F.col("_best")).select(*rows.columns))


def without_replaced(df: DataFrame, spark: SparkSession, path: str, key: str,
                     until: int | None = None) -> DataFrame:
    """The rows of ``df`` (``key``, batch column, ...) that come from the last landed copy of their key.

    ``path`` is the landed table. Few keys are landed twice, so the join is with
    a small table. ``until`` looks at batches up to that one only.
    """
    if not table_exists(spark, path):
        return df
    landed = spark.read.parquet(path).select(F.col(key).alias("_key"), F.col(BATCH_COLUMN).alias("_batch"))
    if until is not None:
        landed = landed.where(F.col("_batch") <= until)
        df = df.where(F.col(BATCH_COLUMN) <= until)
    last = (landed.groupBy("_key").agg(F.max("_batch").alias("_last"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))
    return df.join(last, (F.col(key) == F.col("_key")) & (F.col(BATCH_COLUMN) < F.col("_last")), "left_anti")
