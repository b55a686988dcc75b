"""Image ingest: the tree, decoded, labelled and written as a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import labels as L
from scanflow.operators.kernels import resize_bilinear
from scanflow.plans import catalog
from scanflow.session import new_work_dir
from scanflow.sources.image_tree import ROOT, scan_tree
from scanflow.sources.images import decode_images
from scanflow.sources.tables import IMAGE_GROUPS, read_table

INGEST_COLUMNS = ("path", "split", "class_name", "label", "height", "width", "channels",
                  "pixels")


@dataclass
class Ingested:
    images: DataFrame      # INGEST_COLUMNS
    quarantine: DataFrame  # path, reason


def ingest(spark: SparkSession, data_dir: str, convert=None) -> Ingested:
    """The image tree, decoded and labelled; see :func:`ingest_files`."""
    return ingest_files(catalog.image_files(spark, data_dir),
                        catalog.catalog_dictionary(spark, data_dir), convert=convert)


def ingest_files(files: DataFrame, dictionary: DataFrame, root: str | None = ROOT, convert=None) -> Ingested:
    """Eligible files below ``root`` decoded to RGB and labelled by the dictionary (lazy).

    Nested files, undecodable files and classes missing from the catalogue go
    to the quarantine with their path and reason. The path filters run before
    the decode so skipped files are never read past their name. ``convert`` is
    that of :func:`scanflow.sources.images.decode_images`.
    """
    scanned = scan_tree(files, root, keep_columns=("content",))
    labelled = L.attach_labels(scanned.rows, dictionary)
    decoded = decode_images(labelled.rows, keep=("split", "class_name", "label"), convert=convert)
    images = decoded.where(F.col("ok")).select(*INGEST_COLUMNS)
    bad = decoded.where(~F.col("ok")).select("path", "reason")
    quarantine = scanned.quarantine.unionByName(labelled.quarantine).unionByName(bad)
    return Ingested(images, quarantine)


def image_folder_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the image table partitioned by split, plus its quarantine; return the table."""
    out_dir = out_dir or new_work_dir(spark, "image_folder_ingest")
    result = ingest(spark, data_dir)
    result.images.write.mode("overwrite").partitionBy("split").options(**IMAGE_GROUPS).parquet(
        f"{out_dir}/images")
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/images").select(*INGEST_COLUMNS)


def refusals(ingested: Ingested) -> DataFrame:
    """The quarantine with one reason, ``undecodable``, for all that the decoder refuses."""
    by_path = F.col("reason").isin("nested", "unknown_class")
    return ingested.quarantine.select(
        "path", F.when(by_path, F.col("reason")).otherwise("undecodable").alias("reason"))


def image_quarantine(spark: SparkSession, data_dir: str,
                     root: str = ROOT) -> DataFrame:
    """Every image file of the tree and of the uploads that ingest refuses, and why.

    The first reason that applies: ``nested`` below a class folder,
    ``unknown_class`` or ``undecodable``. Paths outside ``root`` are no images of
    the tree.
    """
    files = catalog.image_files(spark, data_dir).unionByName(
        read_table(spark, data_dir, "image_uploads"))
    return refusals(ingest_files(files, catalog.catalog_dictionary(spark, data_dir), root))


def resized_images(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Ingested images resized to ``size x size`` by bilinear interpolation."""
    return ingest(spark, data_dir, lambda stack: resize_bilinear(stack, size, size)).images


def cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
