"""Removing passages that documents share, down to the byte.

A byte is removed if a string of ``LENGTH`` bytes over it also starts in a
document with a smaller id. Strings are compared by 64-bit hashes.

Comparing every string of every document would shuffle many times the corpus.
Instead, each string is represented by the least hash among the short grams in
it. Equal strings have equal representatives, and strings that overlap mostly
share one, so a document becomes a short list of stretches (about one for 14
bytes). Stretches whose representative no other document has are dropped. A
stretch that an earlier document contains as a whole is removed at once; only
where stretches with one representative differ, at the ends of shared passages,
are their single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.llm.storage import WorkTables
from scanflow.session import ship_package
from scanflow.sources.tables import read_table

LENGTH = 50
GRAM = 24
GRAMS = LENGTH - GRAM + 1
# Documents without an id come last.
LAST = 2 ** 63 - 1
BYTES = np.random.default_rng(11).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STRETCHES = "lead long, whole long, doc long, text_key long, first int, strings int"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def string_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams and of all strings of ``LENGTH`` bytes, by their start."""
    one = BYTES[np.frombuffer(data, dtype=np.uint8)]
    hashes = {1: one}
    for size in (2, 4, 8, 16, 32):
        half = hashes[size // 2]
        hashes[size] = joined(half[:len(data) - size + 1], half[size // 2:])
    grams = joined(hashes[16][:len(data) - GRAM + 1], hashes[8][16:])
    count = len(data) - LENGTH + 1
    return grams, joined(joined(hashes[32][:count], hashes[16][32:32 + count]), hashes[2][48:])


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """``lead, whole, first, strings`` for each stretch of a text of at least ``LENGTH`` bytes."""
    grams, strings = string_hashes(data)
    least = grams
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    lead = np.minimum(least[:len(strings)], least[GRAMS - 16:])
    place = np.arange(len(lead))
    change = np.concatenate([[True], lead[1:] != lead[:-1]])
    since = place - np.maximum.accumulate(np.where(change, place, 0))
    first = np.flatnonzero(since % GRAMS == 0)
    count = np.diff(first, append=len(lead))
    # The first and last string overlap, so together they fix all bytes between.
    whole = joined(strings[first], strings[first + count - 1]) + count.astype(np.uint64)
    return lead[first].view("int64"), whole.view("int64"), first, count


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id, doc, text_key, data``; ``doc`` and ``text_key`` name a text.

    The key is left at 0 where ids are unique: every stretch carries it through a
    shuffle, and hashes do not compress.
    """
    text, doc = F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    unique = docs.groupBy(doc.alias("doc")).count().where("count > 1").isEmpty()
    return docs.select("doc_id", doc.alias("doc"), (F.lit(0).cast("long") if unique else F.xxhash64(text)).alias(
        "text_key"), text.cast("binary").alias("data"))


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in STRETCHES.split(", ")]
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = [(doc, key, *stretches(data)) for doc, key, data in zip(
                *(part.column(c).to_pylist() for c in ("doc", "text_key", "data"))) if len(data) >= LENGTH]
            if found:
                doc, key, lead, whole, first, count = zip(*found)
                sizes = [len(x) for x in lead]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(lead)), pa.array(np.concatenate(whole)),
                    pa.array(np.repeat(np.array(doc, dtype=np.int64), sizes)),
                    pa.array(np.repeat(np.array(key, dtype=np.int64), sizes)),
                    pa.array(np.concatenate(first).astype(np.int32)),
                    pa.array(np.concatenate(count).astype(np.int32))], names=names)


def _single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows(found: list[tuple]) -> pd.DataFrame:
        doc, key, strings, places = zip(*found)
        sizes = [len(p) for p in places]
        return pd.DataFrame({"string": np.concatenate(strings).view("int64"), "doc": np.repeat(doc, sizes),
                             "text_key": np.repeat(key, sizes),
                             "first": np.concatenate(places).astype("int32")})

    for batch in batches:
        found, size = [], 0
        for doc, key, data, parts in zip(batch["doc"], batch["text_key"], batch["data"], batch["parts"]):
            wanted = np.zeros(len(data) - LENGTH + 1, dtype=bool)
            for part in parts:
                wanted[part["first"]:part["first"] + part["strings"]] = True
            places = np.flatnonzero(wanted)
            found.append((doc, key, string_hashes(data)[1][places], places))
            size += len(places)
            if size > 200_000:
                yield rows(found)
                found, size = [], 0
        if found:
            yield rows(found)


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for data, spans in zip(batch["data"], batch["spans"]):
            covered = np.zeros(len(data) + 1, dtype=np.int64)
            if spans is not None:
                np.add.at(covered, [s["first"] for s in spans], 1)
                np.add.at(covered, [s["stop"] for s in spans], -1)
            gone = np.cumsum(covered)[:len(data)] > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), len(data) - len(kept), runs, sha256(kept).hexdigest(), kept))
        made = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        made.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
        yield made


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs``.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` with the
    remaining bytes in ``kept``. Removing may split a character of several bytes.
    Null texts count as empty; documents without an id count as last; rows that
    share an id remove nothing from each other. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    work = WorkTables(docs.sparkSession, "passages")
    source = texts(docs)
    equal, led = Window.partitionBy("lead", "whole"), Window.partitionBy("lead")
    shared = (source.select("doc", "text_key", "data").mapInArrow(_all_stretches, STRETCHES)
              .withColumn("earliest", F.min("doc").over(equal))
              .withColumns({"low": F.min("doc").over(led), "high": F.max("doc").over(led),
                            "differ": F.min("whole").over(led) < F.max("whole").over(led)})
              .where("low < high and (earliest < doc or differ)"))
    shared = work.store(shared.select("doc", "text_key", "first", "strings",
                                      (F.col("earliest") < F.col("doc")).alias("repeated")), "shared")

    parts = (shared.where("not repeated").groupBy("doc", "text_key")
             .agg(F.collect_list(F.struct("first", "strings")).alias("parts")))
    strings = (source.select("doc", "text_key", "data").join(parts, ["doc", "text_key"])
               .mapInPandas(_single_strings, "string long, doc long, text_key long, first int")
               .withColumn("low", F.min("doc").over(Window.partitionBy("string")))
               .where("low < doc").select("doc", "text_key", "first", F.lit(1).alias("strings")))
    spans = (shared.where("repeated").select("doc", "text_key", "first", "strings")
             .union(work.store(strings, "strings"))
             .groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", (
                 F.col("first") + F.col("strings") + (LENGTH - 1)).alias("stop"))).alias("spans")))
    spans = work.store(spans, "spans")
    work.drop("shared")
    work.drop("strings")
    return (source.join(spans, ["doc", "text_key"], "left")
            .select("doc_id", "data", "spans")
            .mapInPandas(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                         "kept_sha256 string, kept binary"))


def kept_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left, without the text itself."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
