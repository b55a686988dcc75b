"""From raw documents to packed training sequences, stage by stage.

Each stage of ``STAGES`` takes the session, the documents that the stage before
kept and the folder of the input tables, and returns a DataFrame. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scanflow.llm.exact_dedup import drop_copies
from scanflow.llm.line_quality import keep_good
from scanflow.llm.mixing import Mix
from scanflow.llm.near_dedup import drop_near_copies
from scanflow.llm.packing import pack_documents
from scanflow.llm.storage import WorkTables
from scanflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line model accepts; it learns from the labelled ones."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources at their target weights; a document is repeated at most once."""
    return Mix(docs).documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    work, docs = WorkTables(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, data_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
