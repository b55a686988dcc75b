"""Byte-pair tokens against the tokenizers library, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest

from scanflow.llm import byte_pairs

PIECES = ["a", "The", " the", "  ", "\n", "'s", "'", "1", "é", "ü", "ո", "՘", "日本", "😀", "<|endoftext|>",
          "<|", "\x1c", "\x85", " ", "\xa0", "!", "?!", "\0", "internationally"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_leftmost_pair_of_lowest_rank_merges_first():
    ranks, made = {(1, 1): 0, (2, 1): 1, (2, 2): 2}, [2, 3, 4]
    for count, merged in ((5, [2, 3]), (4, [4]), (3, [3]), (1, [1]), (0, [])):
        assert byte_pairs.merged([1] * count, ranks, made) == merged
        row = byte_pairs.Merges(ranks, made).side_by_side(np.array([[1] * count + [-1] * (6 - count)]))[0]
        assert row[row >= 0].tolist() == merged


def test_tokens_equal_the_library_and_give_the_text_back(spark, path, library):
    rng = random.Random(2)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    texts += ["x" * 40_000, "ab" * 20_000, " " * 20_000, "one two  three " * 20_000, ""]
    rows = [(i if i % 9 else None, text, "-") for i, text in enumerate(texts)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = byte_pairs.encode_texts(docs, path)
    found = coded.select("doc_id", "ids", byte_pairs.decode_tokens(path)("ids").alias("text")).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    wanted = [(doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
              for doc_id, text, _ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)
    assert byte_pairs.encode_texts(docs.where("false"), path).count() == 0


def test_any_ids_decode_as_in_the_library(path, library):
    rng, tokens = random.Random(3), byte_pairs.byte_pairs(path)
    for _ in range(3000):
        ids = [rng.randrange(50_300) for _ in range(12)]
        assert tokens.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_document_digests(spark, sf001, library):
    from hashlib import sha256

    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_pairs.token_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == sha256(texts[r["doc_id"]].encode()).hexdigest()
