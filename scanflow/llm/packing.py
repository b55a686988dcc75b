"""Packing tokenised documents into training sequences by minimum bin slack.

Every document becomes token ids plus an end id and is cut only where it is
longer than a sequence. Sequences are then filled by minimum bin slack: a
subset-sum over the lengths still available finds the fullest combination for
the next sequence, which is removed. Which sequence a piece belongs to depends
only on how many pieces of each length there are, so the search runs on that
histogram (at most one row per length, whatever the corpus size) and each
combination is taken as often as the counts allow. The resulting plan is
broadcast, and each piece finds its place from its rank among the pieces of its
length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanflow.llm.storage import WorkTables
from scanflow.session import ship_package
from scanflow.slices import in_slices
from scanflow.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# A hot length is ranked in this many independent parts.
RANK_PARTS = 256
# Words remembered between blocks of texts, and the size of a block.
MEMO_WORDS = 300_000
BLOCK_BYTES = 4_000_000
# New words that the model takes at once.
NEW_WORDS = 10_000


class WordIds:
    """Token ids of texts, remembering each word's ids.

    For a tokenizer that drops white space and treats the words between
    independently. Words in Latin script are split here and looked up in the
    model, all new ones of a block at once; everything else goes through the
    tokenizer itself. Known words and their ids are kept in plain arrays.
    """

    LATIN = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x180)) if c != 0x130]
    LETTERS = "".join(c for c in LATIN if c.isalpha())
    NUMBERS = "".join(c for c in LATIN if c.isnumeric())
    PARTS = f"('s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+)"
    PLAIN = f"^[{re.escape(''.join(LATIN))}]+$"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # The character by which the model spells each byte.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = np.arange(256, dtype="<u2")
        for c in self.LATIN:
            self.spelling[list(c.encode())] = [ord(mark) for mark in spelled(c)[0][0]]
        # The model alone, for parts that are already spelled. A part's last token, and
        # no other, carries the mark of a word's end.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, dtype="<u4")
        self.sizes = np.zeros(0, dtype=np.int64)

    def _latin(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of Latin words one after another, and how many each word has."""
        parts = pc.replace_substring_regex(pc.utf8_lower(words), self.PARTS, r"\1 ")
        data = np.frombuffer(parts.buffers()[2], dtype=np.uint8,
                             count=pc.sum(pc.binary_length(parts)).as_py())
        text = self.spelling[data].tobytes().decode("utf-16-le")
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                       dtype="<u4")
        part_ends = np.flatnonzero(self.ends[ids]) + 1
        word_ends = part_ends[np.cumsum(pc.count_substring(parts, " ").to_numpy()) - 1]
        return ids, np.diff(word_ends, prepend=0)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add ``words`` to the known ones, Latin words first; returns their places there."""
        latin = pc.and_(pc.match_substring_regex(words, self.PLAIN),
                        pc.invert(pc.match_substring(words, "<|")))
        plain, other = words.filter(latin), words.filter(pc.invert(latin))
        ids, sizes = [self.ids], [self.sizes]
        for start in range(0, len(plain), NEW_WORDS):
            found = self._latin(plain.slice(start, NEW_WORDS))
            ids.append(found[0])
            sizes.append(found[1])
        for found in self.tokenizer.encode_batch_fast(other.to_pylist(), add_special_tokens=False):
            ids.append(np.array(found.ids, dtype="<u4"))
            sizes.append([len(found.ids)])
        places = np.empty(len(words), dtype=np.int64)
        places[np.argsort(pc.invert(latin).to_numpy(zero_copy_only=False), kind="stable")] = (
            np.arange(len(self.words), len(self.words) + len(words)))
        self.words = pa.concat_arrays([self.words, plain, other])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes).astype(np.int64)
        return places

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers.

        Each distinct word of a block of texts is looked up once; the ids are
        then copied to every place where the word stands.
        """
        lengths = pc.binary_length(texts).to_numpy()
        blocks = np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK_BYTES, prepend=-1))
        for start, stop in zip(blocks, [*blocks[1:], len(texts)]):
            lists = pc.ascii_split_whitespace(
                texts.slice(start, stop - start).cast(pa.large_string()))
            coded = lists.flatten().dictionary_encode()
            if len(self.words) > MEMO_WORDS:
                self._forget()
            found = pc.index_in(coded.dictionary, value_set=self.words)
            known = found.fill_null(-1).to_numpy().astype(np.int64)
            if found.null_count:
                known[known < 0] = self._learn(coded.dictionary.filter(found.is_null()))
            which = known[coded.indices.to_numpy()]
            places, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[which]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            # From each id's place in the block to its place among the known ids.
            shift = np.repeat(places[which] - ends[:-1], sizes)
            ids = self.ids[shift + np.arange(ends[-1])]
            bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]
            for low, high in zip(bounds, bounds[1:]):
                yield ids[low:high]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that later tasks find the words that earlier ones learned."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def cut_pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of a document's ids, ``capacity`` ids at a time."""
    for piece, start in enumerate(range(0, len(ids), capacity)):
        part = ids[start:start + capacity]
        yield piece, start, len(part), zlib.crc32(part.tobytes())


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int,
                     end_id: int = 0) -> DataFrame:
    """One row per piece of each document (``PIECES``)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path)
        names = ["piece", "start", "length", "ids_crc32"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in in_slices(batches):
            pieces = [list(cut_pieces(np.append(ids, np.uint32(end_id)), capacity))
                      for ids in encode(batch.column("text"))]
            owner = pa.array(np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))
            columns = zip(*[piece for of_text in pieces for piece in of_text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), *map(pa.array, columns, types)]
                if len(owner) else [pa.array([], t) for t in (pa.int64(), *types)],
                names=["doc_id", *names])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, PIECES))


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, as length -> how many.

    Bit ``i`` of ``sums`` says that some combination adds up to ``i``. The
    lengths (longest first) join one copy at a time until ``room`` itself is
    reached; walking back through the steps gives the combination.
    """
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & within
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    left, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            left -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go: ``length, first, last, times, sequence, offset``.

    Pieces of ``length`` with ranks ``first`` to ``last`` (exclusive) fill
    sequences from ``sequence`` on, ``times`` to each, starting at ``offset``.
    The longest piece left opens a sequence, and the fullest combination joins it.
    """
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts, reverse=True)
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        taken = fullest(counts, lengths, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        repeats = min(counts[length] // times for length, times in taken.items())
        offset = 0
        for length, times in taken.items():
            plan.append((length, used[length], used[length] + times * repeats, times, sequence,
                         offset))
            used[length] += times * repeats
            counts[length] -= times * repeats
            offset += length * times
        sequence += repeats
        lengths = [length for length in lengths if counts[length]]
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document of ``docs`` in a sequence of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. A null or empty text is the end id alone. Repeated
    rows are packed as often as they occur; null ids stay null; further columns
    are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "packing")
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)).alias("part")
    tokenised = work.store(tokenised_pieces(docs, tokenizer_path, capacity).select(
        "*", part, F.monotonically_increasing_id().alias("number")), "pieces")
    # A full piece is a sequence of its own; these have negative numbers.
    full = tokenised.where(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = tokenised.where(F.col("length") < capacity).drop("number")
    sizes = work.store(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "sizes")
    # At most one row per length.
    histogram = {r["length"]: r["n"] for r in
                 sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(histogram, capacity),
        "length long, first long, last long, times long, sequence long, base long")

    # At most RANK_PARTS rows per length: ranks before each part.
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    ranked = (pieces.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1)
        .join(F.broadcast(before), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("nth")))
    nth = F.col("rank") - F.col("first")
    placed = (ranked.join(F.broadcast(plan), "length")
            .where("rank >= first and rank < last")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
                    (F.col("base") + nth % F.col("times") * F.col("length")).alias("offset")))
    return placed.union(full)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
