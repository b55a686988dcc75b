"""Reading the input tables, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Spark reads a few thousand rows of a row group at once, which for images is too much. Smaller
# groups bound that.
IMAGE_GROUPS = {"parquet.block.size": 8 << 20}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_with_refused(outcomes: DataFrame, refused: Column, columns, folder: str) -> DataFrame:
    """Write ``outcomes`` once to ``folder`` and return the accepted rows.

    The rows that ``refused`` marks are kept in ``folder/refused``, as ``columns``.
    """
    spark = outcomes.sparkSession
    outcomes.withColumn("refused", refused).write.mode("overwrite").options(**IMAGE_GROUPS).parquet(
        f"{folder}/outcomes")
    stored = spark.read.parquet(f"{folder}/outcomes")
    stored.where("refused").select(*columns).write.mode("overwrite").parquet(f"{folder}/refused")
    return stored.where("not refused").drop("refused")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<data_dir>/<name>.parquet`` as they appear.

    A folder of parquet files (the usual landing layout) is streamed directly;
    a single file is streamed from its parent folder through a glob filter,
    since the file source only lists folders. The schema is taken from the
    table itself so the stream never infers it.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
