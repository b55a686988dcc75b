"""Work tables of one run, and picking rows of a corpus by a decision table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.session import new_work_dir

# Most ids that a map-side filter may hold: 8 bytes each, so about 32 MB.
BROADCAST_IDS = 2_000_000
# Without it shuffle files stay until the driver collects garbage, which large jobs cannot wait for.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkTables:
    """Parquet tables below the cluster's shared folder, for one run of a job.

    Writing an intermediate result there cuts its lineage: when an executor is
    lost, its tasks read the table again instead of repeating the work before.
    The folder is deleted when the session's JVM ends; ``drop`` frees a table
    earlier.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back. Shuffle files behind it are deleted then."""
        kept = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(f"{self.path}/{name}")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, kept)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and needs no longer."""
        self._fs.delete(self._hadoop_path(f"{self.path}/{name}"), True)


def semi_join(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns occur in ``keys``.

    The keys are counted first: up to ``BROADCAST_IDS`` of them filter the rows
    where they are read; more are joined by shuffling both sides.
    """
    keys = keys.select(*on)
    small = keys.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(keys) if small else keys, on, "left_semi")


def pick_documents(docs: DataFrame, names: DataFrame, digest: F.Column) -> DataFrame:
    """The rows of ``docs`` that ``names`` lists.

    ``names`` has one row per ``doc_id`` and ``digest`` (as the column
    expression ``digest`` gives it over ``docs``): of the ``rows`` rows that
    share both, ``stay`` are returned. Null ids match null ids.
    """
    names = names.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_name"),
                         F.col("rows").alias("_rows"), F.col("stay").alias("_stay"))
    marked = docs.withColumn("_digest", digest)
    found = marked.join(names, F.col("doc_id").eqNullSafe(F.col("_id"))
                        & (F.col("_digest") == F.col("_name")))
    whole = found.where("_rows = _stay")
    if not names.where("_rows > _stay").isEmpty():
        same = Window.partitionBy("_id", "_name").orderBy(F.lit(0))
        whole = whole.union(found.where("_rows > _stay").withColumn("_n", F.row_number().over(same))
                            .where("_n <= _stay").drop("_n"))
    return whole.select(*[F.col(f"`{c}`") for c in docs.columns])


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
