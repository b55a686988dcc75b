"""The class-per-folder image tree, as a binary file listing gives it.

Files lie under ``<root>/<split>/<class>/<name>``. Every function here works on
a DataFrame with at least a ``path`` column (the ``binaryFile`` source schema:
path, modificationTime/modification_time, length, content) and only touches
the path, so Spark prunes ``content`` from the scan until decoding needs it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SPLITS = ("train", "dev", "test")
# Where the tree lies unless a job is told otherwise.
ROOT = "file:/data/chest-scans"

# File names the loader accepts: ending in png or jpg in any case. There is no
# dot in the test, so "scanpng" is kept and "a.jpeg" is not.
IMAGE_NAME_PATTERN = r"(?i)(png|jpg)$"


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below the folder ``root``, as a listing table has it.

    Returns ``path, modification_time, length, content``. Paths are full URIs:
    those below ``/data/scans`` start with ``file:/data/scans/``, so pass
    ``file:/data/scans`` as the root of the tree to other functions. Contents are
    read only where a job uses them. Spark's file sources pass over empty files, so
    these have no row, while a listing table may name them.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .withColumnRenamed("modificationTime", "modification_time"))


def _relative_path(path: Column, root: str | None, splits=SPLITS) -> Column:
    """The part of ``path`` below the root, starting with the split folder.

    With an explicit ``root`` it is the text after ``root/``. Without one the
    root is everything before the first ``/<split>/`` component.
    """
    if root is not None:
        prefix = root.rstrip("/") + "/"
        return F.when(path.startswith(prefix),
                      F.substring(path, len(prefix) + 1, 1 << 30))
    alternatives = "|".join(splits)
    rel = F.regexp_extract(path, rf"^.*?/((?:{alternatives})/.*)$", 1)
    return F.when(rel != "", rel)


def with_tree_parts(files: DataFrame, root: str | None = None,
                    splits=SPLITS) -> DataFrame:
    """Add ``split``, ``class_name``, ``file_name`` and ``depth`` from the path.

    ``depth`` counts components below the split folder: 1 for a file lying
    directly in the split, 2 for ``<class>/<name>``, more for nested folders.
    ``class_name`` is always the immediate parent folder.
    """
    rel = _relative_path(F.col("path"), root, splits)
    parts = F.split(rel, "/")
    return (files
            .withColumn("_parts", parts)
            .withColumn("split", F.col("_parts")[0])
            .withColumn("depth", F.size("_parts") - 1)
            .withColumn("file_name", F.element_at("_parts", -1))
            .withColumn("class_name", F.when(F.col("depth") >= 2,
                                             F.element_at("_parts", -2)))
            .drop("_parts"))


def is_image_name(file_name: Column) -> Column:
    return file_name.rlike(IMAGE_NAME_PATTERN)


@dataclass
class TreeScan:
    """Result of scanning a tree: eligible rows and quarantined paths."""
    rows: DataFrame
    quarantine: DataFrame


def scan_tree(files: DataFrame, root: str | None = None, splits=SPLITS,
              on_nested: str = "quarantine", keep_columns=()) -> TreeScan:
    """Eligible image files of the tree, as ``(path, split, class_name)``.

    Names must end in png or jpg (any case) and lie in ``<split>/<class>/``.
    Files directly in a split folder and other names are skipped. A file in a
    folder nested below a class folder is never a row: with
    ``on_nested="raise"`` the job fails naming its path, otherwise it goes to
    the quarantine with reason ``nested``.
    """
    parts = with_tree_parts(files, root, splits).where(
        F.col("split").isin(list(splits)) & is_image_name(F.col("file_name"))
        & (F.col("depth") >= 2))
    if on_nested == "raise":
        parts = parts.withColumn("_check", F.when(
            F.col("depth") > 2,
            F.raise_error(F.concat(F.lit("image below a class folder: "), F.col("path")))))
        rows = parts.where(F.col("_check").isNull())
        quarantine = rows.limit(0).select("path", F.lit("nested").alias("reason"))
    else:
        rows = parts.where(F.col("depth") == 2)
        quarantine = parts.where(F.col("depth") > 2).select(
            "path", F.lit("nested").alias("reason"))
    cols = ["path", "split", "class_name", *keep_columns]
    return TreeScan(rows.select(*cols), quarantine)


def image_file_filter(files: DataFrame, root: str | None = None,
                      splits=SPLITS) -> DataFrame:
    """Files with an image name at least two folders below the root."""
    parts = with_tree_parts(files, root, splits)
    return parts.where(F.col("split").isNotNull() & (F.col("depth") >= 2)
                       & is_image_name(F.col("file_name"))).select("path", "length")


def class_from_path(files: DataFrame, root: str | None = None,
                    splits=SPLITS) -> DataFrame:
    """Each file's class: its immediate parent folder, kept exactly."""
    parts = with_tree_parts(files, root, splits)
    return parts.where(F.col("split").isNotNull() & (F.col("depth") >= 2)).select(
        "path", "class_name")


def split_select(rows: DataFrame, split: str = "train") -> DataFrame:
    """Rows of one split; with a table partitioned by split this prunes folders."""
    return rows.where(F.col("split") == F.lit(split))
