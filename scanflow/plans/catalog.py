"""Jobs over the image tree listing and the class catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import labels as L
from scanflow.sources import image_tree as tree
from scanflow.sources.images import image_validate as validate_files
from scanflow.sources.images import decode_images, split_decoded
from scanflow.functions import pixels as px
from scanflow.operators.descriptors import resize_images
from scanflow.session import new_work_dir
from scanflow.sources.tables import read_table, stored_with_refused


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_catalog")


def scan(spark: SparkSession, data_dir: str, keep_columns=(), root: str = tree.ROOT) -> tree.TreeScan:
    return tree.scan_tree(image_files(spark, data_dir), root, keep_columns=keep_columns)


def catalog_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class dictionary of the catalogue alone: label = code-point position."""
    return L.class_index(class_catalog(spark, data_dir))


def tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible image files as ``(path, split, class_name)``."""
    return scan(spark, data_dir).rows


def folder_scan(spark: SparkSession, data_dir: str, root: str = tree.ROOT,
                out_dir: str | None = None) -> DataFrame:
    """Eligible image files below ``root``; nested ones are reported by path in ``out_dir/refused``."""
    found = tree.scan_tree(image_files(spark, data_dir), root)
    found.quarantine.write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'folder_scan')}/refused")
    return found.rows


def folder_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, data_dir).quarantine


def image_file_filter(spark: SparkSession, data_dir: str, root: str = tree.ROOT) -> DataFrame:
    return tree.image_file_filter(image_files(spark, data_dir), root)


def class_from_path(spark: SparkSession, data_dir: str, root: str = tree.ROOT) -> DataFrame:
    return tree.class_from_path(image_files(spark, data_dir), root)


def split_select(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    return tree.split_select(tree_rows(spark, data_dir), split).select("path", "class_name")


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names together with the folder names found in the tree."""
    return L.class_index(class_catalog(spark, data_dir), tree_rows(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tree_rows(spark, data_dir)
    return L.attach_labels(rows, class_index(spark, data_dir)).rows.select(
        "path", "class_name", "label")


def _catalog_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tree_rows(spark, data_dir)
    return L.attach_labels(rows, catalog_dictionary(spark, data_dir)).rows


def label_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_binary(_catalog_labelled(spark, data_dir)).select("path", "label")


def label_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    k = class_catalog(spark, data_dir).select("class_name").distinct().count()
    return L.label_one_hot(_catalog_labelled(spark, data_dir), k).select("path", "label")


def sample_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, class), per split and in total, via a rollup."""
    return (tree_rows(spark, data_dir).rollup("split", "class_name")
            .agg(F.count(F.lit(1)).alias("n")))


def class_balance_by_split(spark: SparkSession, data_dir: str,
                           splits=tree.SPLITS) -> DataFrame:
    """Count and share of every catalogue class in each split, zeros included."""
    counts = (tree_rows(spark, data_dir).groupBy("split", "class_name")
              .agg(F.count(F.lit(1)).alias("n")))
    dictionary = catalog_dictionary(spark, data_dir)
    grid = dictionary.select(F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"),
                             "class_name", "label")
    joined = grid.join(counts, ["split", "class_name"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    totals = joined.groupBy("split").agg(F.sum("n").alias("_total"))
    return (joined.join(totals, "split")
            .select("split", "class_name", "label", "n",
                    F.coalesce(F.try_divide(F.col("n"), F.col("_total")), F.lit(0.0))
                    .cast("double").alias("share")))


def image_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_files(scan(spark, data_dir, keep_columns=("content",)).rows)


def decoded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every eligible file: path, split, class, ok/reason and pixels."""
    rows = scan(spark, data_dir, keep_columns=("content",)).rows
    return decode_images(rows).join(rows.select("path", "split", "class_name"), "path")


def loaded_images(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scan(spark, data_dir, keep_columns=("content",)).rows
    images, _ = split_decoded(decode_images(rows))
    return images


def image_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded images; files that do not decode are kept in ``out_dir/refused`` with the reason."""
    return stored_with_refused(
        decode_images(scan(spark, data_dir, keep_columns=("content",)).rows), ~F.col("ok"), ["path", "reason"],
        out_dir or new_work_dir(spark, "image_load")).select("path", "height", "width", "channels", "pixels")


def label_none(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_none(loaded_images(spark, data_dir)).select("path", "height", "width", "pixels")


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode in blue-green-red order, as OpenCV-style decoders do, then reorder to RGB."""
    rows = scan(spark, data_dir, keep_columns=("content",)).rows
    bgr, _ = split_decoded(decode_images(rows, channel_order="bgr"))
    return bgr.select("path", px.reverse_channels("pixels").alias("pixels"))


def to_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_images(spark, data_dir).select(
        "path", "height", "width", px.to_gray("pixels").alias("grey"))


def resize_nearest(spark: SparkSession, data_dir: str, out_h: int = 32,
                   out_w: int = 32) -> DataFrame:
    return resize_images(loaded_images(spark, data_dir), out_h, out_w, "nearest").select(
        "path", "pixels")


def resize_bilinear(spark: SparkSession, data_dir: str, out_h: int = 32,
                    out_w: int = 32) -> DataFrame:
    return resize_images(loaded_images(spark, data_dir), out_h, out_w, "bilinear").select(
        "path", "pixels")


def to_channels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_images(spark, data_dir).select(
        "path", px.to_channels_first("pixels", "height", "width").alias("chw"))
