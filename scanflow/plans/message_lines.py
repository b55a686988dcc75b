"""Batch jobs over the logged message lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators.keypoints import keypoints_top_k
from scanflow.operators.sift import image_keypoints
from scanflow.session import new_work_dir
from scanflow.sources import messages as msg
from scanflow.sources.tables import read_table, stored_with_refused


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical lines: one per offset, the earliest received copy."""
    return msg.canonical_lines(read_table(spark, data_dir, "messages"))


def parsed(spark: SparkSession, data_dir: str) -> msg.ParsedMessages:
    return msg.parse_messages(lines(spark, data_dir))


def message_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.redeliveries(read_table(spark, data_dir, "messages"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).quarantine


def messages_explode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per record; rejected lines are kept in ``out_dir/refused`` with their reason."""
    exploded = msg.explode_lines(msg.parse_lines(lines(spark, data_dir)))
    return stored_with_refused(
        exploded, F.col("slot").isNull(), ["offset", F.col("line_status").alias("reason")],
        out_dir or new_work_dir(spark, "messages_explode")).select("offset", "slot", "record")


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).records.select("offset", "slot", "label", "pixels")


def records_to_images(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records as images; the others are kept in ``out_dir/refused`` with offset and slot."""
    return stored_with_refused(
        parsed(spark, data_dir).outcomes, F.col("reason").isNotNull(), ["offset", "slot", "reason"],
        out_dir or new_work_dir(spark, "records_to_images")).select("offset", "slot", "label", "pixels")


def _valid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).fields.where(F.col("record_status") == "ok")


def to_channels_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_fields(spark, data_dir).select(
        "offset", "slot", msg.record_pixels(wrap=False).alias("pixels"))


def to_uint8(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_fields(spark, data_dir).select(
        "offset", "slot", msg.record_values().alias("values"))


def label_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_fields(spark, data_dir).select(
        "offset", "slot", F.col("raw_label").try_cast("int").alias("label"))


def to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_images(spark, data_dir).select(
        "offset", "slot", F.col("pixels").cast("array<double>").alias("image"), "label")


def one_class_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose valid records all carry one label (a kernel SVM cannot fit them)."""
    recs = parsed(spark, data_dir).records
    return (recs.groupBy("offset").agg(
        F.min("label").alias("label"), F.max("label").alias("_max"),
        F.count(F.lit(1)).alias("n_records"))
        .where(F.col("label") == F.col("_max")).select("offset", "label", "n_records"))


def _descriptors(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    from scanflow.operators.descriptors import DescriptorExtractor
    return DescriptorExtractor(method=method).transform(
        valid_images(spark, data_dir)).select("offset", "slot", "label", "features")


def hog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-histogram descriptor (324 values) of every valid record."""
    return _descriptors(spark, data_dir, "hog")


def lbp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform local-binary-pattern histogram (9 values) of every valid record."""
    return _descriptors(spark, data_dir, "lbp")


def glcm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence statistics (24 values) of every valid record."""
    return _descriptors(spark, data_dir, "glcm")


def gabor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gabor filter-bank means and variances (32 values) of every valid record."""
    return _descriptors(spark, data_dir, "gabor")


def sift_keypoints(spark: SparkSession, data_dir: str, k: int = 128,
                   out_dir: str | None = None) -> DataFrame:
    """Scale-invariant keypoints of every valid record, as a table and as a vector.

    The keypoint table is written to ``<out_dir>/keypoints``, its ``image_path``
    being ``<offset>/<slot>``. Returns each record's number of keypoints used and
    the vector of their descriptors, padded to ``k``.
    """
    out_dir = out_dir or new_work_dir(spark, "sift_keypoints")
    images = valid_images(spark, data_dir).withColumn("path", F.concat_ws("/", "offset", "slot"))
    (image_keypoints(images, ("path",)).withColumnRenamed("path", "image_path")
     .write.mode("overwrite").parquet(f"{out_dir}/keypoints"))
    vectors = keypoints_top_k(images, spark.read.parquet(f"{out_dir}/keypoints"), k)
    parts = F.split("image_path", "/")
    return vectors.select(parts[0].cast("bigint").alias("offset"), parts[1].cast("int").alias("slot"),
                          "n_keypoints", "features")
