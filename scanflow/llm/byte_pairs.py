"""Encoding texts to byte-pair tokens and decoding them again.

A text is cut into words by the tokenizer's pattern, and each word starts as
its UTF-8 bytes. The ranks of all adjacent pairs of a word stand in the leaves
of a segment tree whose nodes hold the least rank below them, so the root names
the leftmost pair of the lowest rank. Merging it changes three leaves and the
nodes above them. A word of n bytes therefore takes n log n steps, also where a
text is one long word without a space. The trees of short words are rows of one
array and take each step together.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.session import ship_package
from scanflow.sources.tables import read_table

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Up to here, all versions of Unicode agree on what is a letter, a number or a space.
SETTLED = "\u0557"
# Words remembered between blocks of texts, and the size of a block in bytes.
MEMO_WORDS = 300_000
BLOCK_BYTES = 4_000_000
# Longer texts are cut into words one by one.
LONG_TEXT = 1_000_000
# Words of fewer bytes are merged side by side, at most so many at once.
SHORT_WORD = 64
TREES = 50_000
NO_RANK = 1 << 30
NO_PAIR = NO_RANK << 32
PLACE = (1 << 32) - 1


def merged(ids: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """``ids`` after merging pairs, lowest rank first and from the left, until none is left.

    ``ranks`` has the rank of each pair that can merge, ``made`` the id that the
    merge of a rank gives.
    """
    count = len(ids)
    if count < 2:
        return ids
    # A leaf holds its pair's rank and, below it, its place; so the least is the leftmost.
    leaves = 1 << (count - 2).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for i, pair in enumerate(zip(ids, ids[1:])):
        if pair in ranks:
            tree[leaves + i] = ranks[pair] << 32 | i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    ids, after, before = list(ids), list(range(1, count + 1)), list(range(-1, count - 1))
    while (least := tree[1]) != NO_PAIR:
        left = least & PLACE
        right = after[left]
        ids[left], ids[right] = made[least >> 32], -1
        after[left] = beyond = after[right]
        changed = [(left, NO_PAIR)]
        if beyond < count:
            before[beyond] = left
            changed = [(right, NO_PAIR), (left, ranks.get((ids[left], ids[beyond]), NO_RANK) << 32 | left)]
        if (ahead := before[left]) >= 0:
            changed.append((ahead, ranks.get((ids[ahead], ids[left]), NO_RANK) << 32 | ahead))
        for place, value in changed:
            node = leaves + place
            tree[node] = value = value if value < NO_PAIR else NO_PAIR
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = value if value < other else other
                if tree[node] == value:
                    break
                tree[node] = value
    return [i for i in ids if i >= 0]


class Merges:
    """The merges of a tokenizer: the rank of each pair of ids, and the id that each rank makes."""

    def __init__(self, ranks: dict[tuple[int, int], int], made: list[int]):
        self.ranks, self.made = ranks, made
        # The same as arrays: pairs as sorted numbers, with their ranks.
        self.base = max([*made, *chain.from_iterable(ranks)], default=0) + 2
        pairs = np.array([(a + 1) * self.base + b + 1 for a, b in ranks], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array(list(ranks.values()), dtype=np.int64)[order], NO_RANK)
        self.made_ids = np.array(made, dtype=np.int64)

    def leaf(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What stands in the leaves of pairs of ids; an id of -1 merges with nothing."""
        pairs = (left + 1) * self.base + right + 1
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found] << 32 | places, NO_PAIR)

    def side_by_side(self, ids: np.ndarray) -> np.ndarray:
        """``merged`` for each row of ``ids``, all trees at once. Unused and merged places hold -1."""
        count, width = ids.shape
        # The last column is the neighbour of the first and the last byte, and has no id.
        ids = np.hstack([ids, np.full((count, 1), -1)])
        leaves = 1 << width.bit_length()
        tree = np.full((count, 2 * leaves), NO_PAIR)
        tree[:, leaves:leaves + width] = self.leaf(ids[:, :-1], ids[:, 1:], np.arange(width))
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.append(width, np.arange(width)), (count, 1))
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            left = root & PLACE
            right = after[rows, left]
            beyond, ahead = after[rows, right], before[rows, left]
            ids[rows, left], ids[rows, right] = self.made_ids[root >> 32], -1
            after[rows, left], before[rows, beyond] = beyond, left
            # These three leaves change, then all nodes above them.
            nodes = leaves + np.stack([right, left, ahead])
            tree[rows, nodes[0]] = NO_PAIR
            tree[rows, nodes[1]] = self.leaf(ids[rows, left], ids[rows, beyond], left)
            tree[rows, nodes[2]] = self.leaf(ids[rows, ahead], ids[rows, left], ahead)
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]
        return ids[:, :-1]


class WordCodes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class BytePairs:
    """The tokenizer stored at ``path``. It remembers the ids of words it has met."""

    def __init__(self, path: str):
        import regex
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        # Tokens are spelled with one character for each byte: visible ones stand for
        # themselves, the others follow from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.first = np.zeros(256, dtype=np.int64)
        for spelled, byte in byte_of.items():
            self.first[byte] = vocabulary[spelled]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.merges = Merges({(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)},
                             [vocabulary[a + b] for a, b in merges])
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items()
                         if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.words = regex.compile(WORDS)
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._forget()

    def _forget(self) -> None:
        self.codes = WordCodes()
        self.ids, self.sizes = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def _words(self, text: str) -> Iterable[str]:
        if not text.isascii() and max(text) > SETTLED:
            return (text[start:end] for _, (start, end) in self.split(text))
        if len(text) > LONG_TEXT:
            return map(itemgetter(0), self.words.finditer(text))
        return self.words.findall(text)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words``, which have just got their codes."""
        found: list = [None] * len(words)
        short = defaultdict(list)
        for i, word in enumerate(words):
            data = word.encode()
            if word in self.special:
                found[i] = [self.special[word]]
            elif len(data) < SHORT_WORD:
                short[len(data).bit_length()].append((i, data))
            else:
                found[i] = merged(self.first[list(data)].tolist(), self.merges.ranks, self.merges.made)
        for bits, same in short.items():
            for start in range(0, len(same), TREES):
                some, width = same[start:start + TREES], (1 << bits) - 1
                data = np.frombuffer(b"".join([d.ljust(width, b"\0") for _, d in some]), dtype=np.uint8)
                sizes = np.array([len(d) for _, d in some])
                ids = np.where(np.arange(width) < sizes[:, None],
                               self.first[data.reshape(-1, width)], -1)
                ids = self.merges.side_by_side(ids)
                ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
                flat = ids[ids >= 0]
                for (i, _), low, high in zip(some, [0, *ends], ends):
                    found[i] = flat[low:high]
        self.ids = np.concatenate([self.ids, *found]).astype(np.int32)
        self.sizes = np.concatenate([self.sizes, [len(ids) for ids in found]]).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text ends.

        The names of special tokens become those tokens. Each word of the texts
        is looked up once; its ids are then copied to wherever it stands.
        """
        if len(self.codes) > MEMO_WORDS:
            self._forget()
        known, words, ends = len(self.codes), array("i"), [0]
        for text in texts:
            for part in self.apart.split(text):
                words.extend(map(self.codes.__getitem__, [part] if part in self.special else self._words(part)))
            ends.append(len(words))
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        which = np.frombuffer(words, dtype=np.int32) if words else np.zeros(0, dtype=np.int32)
        places, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[which]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        # From each id's place in the texts to its place among the remembered ids.
        shift = np.repeat(places[which] - stops[:-1], sizes)
        return self.ids[shift + np.arange(stops[-1])], stops[ends[1:]]

    def decode(self, ids) -> str:
        """The text of ``ids``; unknown ids are skipped, and bytes that are not UTF-8 become U+FFFD."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """One per Python worker, so that later tasks find the words that earlier ones met."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids``: the tokens of every text, by the byte-level tokenizer file at ``path``.

    A null text counts as empty and has no tokens. Ids may be null or repeated;
    each row gives a row. Further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(path).encode
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy()
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                block = batch.slice(start, stop - start)
                ids, ends = encode(block.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], names=["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode_tokens(path: str):
    """A column function: the text of an array of token ids. Null ids give null."""
    @F.pandas_udf("string")
    def decode(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = byte_pairs(path).decode
        for batch in lists:
            yield pd.Series([None if ids is None else text(ids.tolist()) for ids in batch], dtype=object)

    return decode


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many tokens it has, and digests of them and of the text they give back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(read_table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(path)("ids"), 256).alias("decoded_sha256"))
