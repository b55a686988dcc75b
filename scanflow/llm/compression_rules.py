"""Rejecting documents by how well they compress, after simple counting rules.

Prose compresses to a known share of its size. Text that repeats itself
compresses much further, and encoded or random data hardly at all. Short texts
compress less than long ones, so the accepted band depends on the length. The
whole text is measured, and also each chunk of ``CHUNK`` bytes, which finds long
repetitive or random stretches in a text that looks ordinary on the whole. What
is left at the end is measured with the bytes before it; a shorter text is one
chunk, judged by the band of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.session import ship_package
from scanflow.sources.tables import read_table

# For texts of at least so many bytes: least and most compressed size as a share of the text.
# The upper limits lie between prose and base64. Prose in English, French, German and Spanish
# reaches 0.43, 0.48, 0.59, 0.70 and 0.75 in these bands; base64 has 0.75 and more in all of them.
BANDS = [(16_384, 0.15, 0.62), (4_096, 0.18, 0.65), (1_024, 0.22, 0.70), (512, 0.25, 0.75), (256, 0.25, 0.82)]
CHUNK = 2_048
# Chunks of such prose reach 0.53, of licence texts 0.56, and of base64 0.77.
CHUNK_BAND = (0.15, 0.67)
# A text fails when more than this share of its chunks is outside the band.
CHUNK_SHARE = 0.25
SYMBOLS = "#*$%&|<>"

COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
           "odd_chunks long, n_chunks long")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, counted, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            counted += start + 3 - max(start, end)
            end = start + 3
    return counted


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def band(size: int) -> tuple[float, float]:
    """Least and most accepted ratio for a text of ``size`` bytes."""
    return next(((low, high) for least, low, high in BANDS if size >= least), (0.0, float("inf")))


def compression(data: bytes, compress) -> tuple[float, int, int]:
    """Ratio of the whole, chunks outside the band, chunks."""
    if not data:
        return 1.0, 0, 0
    ratio = len(compress(data)) / len(data)
    if len(data) < CHUNK:
        low, high = band(len(data))
        return ratio, int(not low <= ratio <= high), 1
    low, high = CHUNK_BAND
    starts = [*range(0, len(data) - CHUNK + 1, CHUNK), *([len(data) - CHUNK] if len(data) % CHUNK else [])]
    chunks = [len(compress(data[i:i + CHUNK])) / CHUNK for i in starts]
    return ratio, sum(not low <= r <= high for r in chunks), len(chunks)


def quality_rules(docs: DataFrame, least_words: int = 50, repeated_percent: int = 50) -> DataFrame:
    """Counts, compression and verdict for each row of ``docs`` (``COLUMNS``).

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``repeated_percent`` of their words in repeated windows. Null texts
    count as empty and fail. Further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, data = counts(text), text.encode()
                failed = (found[0] < least_words
                          or 100 * found[4] > repeated_percent * found[0])
                ratio, odd, chunks = compression(data, compress)
                low, high = band(len(data))
                good = low <= ratio <= high and odd <= CHUNK_SHARE * chunks
                rows.append((*found, failed, not failed and good, ratio, odd, chunks))
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")][1:])
            made.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield made

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, COLUMNS))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    return quality_rules(read_table(spark, data_dir, "documents"))
