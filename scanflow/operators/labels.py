"""Class dictionaries and label encodings.

The dictionary numbers class names from 0 in Unicode code-point order (upper
case before lower). Spark compares strings by their UTF-8 bytes, which is the
same order, and names are never trimmed or normalised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from scanflow.functions.pixels import one_hot


def class_index(*name_sources: DataFrame) -> DataFrame:
    """``(class_name, label)`` over the distinct names of all sources.

    Each source contributes its ``class_name`` column. The distinct step runs
    first, so the numbering window sees one row per class only.
    """
    names = None
    for src in name_sources:
        part = src.select("class_name").where(F.col("class_name").isNotNull())
        names = part if names is None else names.unionByName(part)
    distinct = names.distinct()
    order = Window.orderBy(F.col("class_name").cast("binary"))
    return distinct.select("class_name", (F.row_number().over(order) - 1).cast("int")
                           .alias("label"))


@dataclass
class Labelled:
    rows: DataFrame
    quarantine: DataFrame


def attach_labels(rows: DataFrame, dictionary: DataFrame,
                  on_unknown: str = "quarantine") -> Labelled:
    """Add ``label`` by exact class name; unknown classes never get a null label.

    With ``on_unknown="raise"`` an unknown class fails the job naming the path;
    otherwise such rows go to the quarantine with reason ``unknown_class``.
    """
    joined = rows.join(dictionary.select("class_name", "label"), "class_name", "left")
    if on_unknown == "raise":
        checked = joined.withColumn("label", F.when(
            F.col("label").isNull(),
            F.raise_error(F.concat(F.lit("class not in the dictionary: "), F.col("path")))
        ).otherwise(F.col("label")).cast("int"))
        return Labelled(checked, checked.limit(0).select(
            "path", F.lit("unknown_class").alias("reason")))
    return Labelled(joined.where(F.col("label").isNotNull()),
                    joined.where(F.col("label").isNull()).select(
                        "path", F.lit("unknown_class").alias("reason")))


def label_binary(labelled: DataFrame) -> DataFrame:
    """The class index as a float, with no check on the number of classes."""
    return labelled.withColumn("label", F.col("label").cast("float"))


def label_one_hot(labelled: DataFrame, num_classes: int) -> DataFrame:
    """A float vector of length ``num_classes`` with 1.0 at the class index."""
    return labelled.withColumn("label", one_hot("label", num_classes))


def label_none(images: DataFrame) -> DataFrame:
    """Images without label or class columns, for scoring unlabelled data."""
    return images.drop("label", "class_name")
