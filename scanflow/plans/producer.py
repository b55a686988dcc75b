"""The producer side: shuffled mini-batches of the image tree as message lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import batching, encode
from scanflow.operators.keypoints import keypoints_top_k as top_k
from scanflow.plans import catalog
from scanflow.plans.images import ingest, resized_images
from scanflow.session import new_work_dir
from scanflow.sources.tables import read_table


def shuffle(spark: SparkSession, data_dir: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    return batching.shuffle(catalog.tree_rows(spark, data_dir), seed, epoch).select("path", "pos")


def mini_batches(spark: SparkSession, data_dir: str, batch_size: int = 8) -> DataFrame:
    return batching.mini_batches(catalog.tree_rows(spark, data_dir), batch_size).select(
        "path", "batch_no", "slot")


def repeat_epochs(spark: SparkSession, data_dir: str, epochs: int = 2, batch_size: int = 8,
                  seed: int = 42) -> DataFrame:
    return batching.repeat_epochs(catalog.tree_rows(spark, data_dir), epochs, batch_size,
                                  seed).select("path", F.col("epoch").cast("int"), "batch_no",
                                               "slot")


def _resized_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return resized_images(spark, data_dir).where(F.col("split") == split).select("path", "label", "pixels")


def messages_encode(spark: SparkSession, data_dir: str, batch_size: int = 8) -> DataFrame:
    """Train-split images in path order, packed eight to a line."""
    rows = batching.mini_batches(_resized_split(spark, data_dir, "train"), batch_size)
    return encode.encode_batches(rows).select("batch_no", "value")


def producer_folder_to_messages(spark: SparkSession, data_dir: str, split: str = "train",
                                batch_size: int = 8, seed: int = 42,
                                out_dir: str | None = None) -> DataFrame:
    """Shuffle one split, cut it into lines and write them as text files to a folder."""
    out_dir = out_dir or new_work_dir(spark, "producer_folder_to_messages")
    rows = batching.cut_batches(batching.shuffle(_resized_split(spark, data_dir, split), seed),
                                batch_size)
    lines = encode.encode_batches(rows)
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    written = spark.read.parquet(f"{out_dir}/lines")
    written.orderBy("batch_no").select("value").write.mode("overwrite").text(f"{out_dir}/text")
    ingest(spark, data_dir).quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written


def keypoints_top_k(spark: SparkSession, data_dir: str, k: int = 128) -> DataFrame:
    return top_k(catalog.tree_rows(spark, data_dir), read_table(spark, data_dir, "keypoints"), k)
