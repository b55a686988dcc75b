"""All stages of the corpus pipeline in a row."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def outputs(spark, sf001, tmp_path_factory):
    """What each stage returns, written and read again as the next one's input."""
    folder, docs = tmp_path_factory.mktemp("stages"), spark.read.parquet(f"{sf001}/documents.parquet")
    made = [docs]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, made[-1], sf001).write.parquet(f"{folder}/{i}")
        made.append(spark.read.parquet(f"{folder}/{i}"))
    return made


def test_stages_keep_whole_documents(outputs):
    original = {tuple(r) for r in outputs[0].collect()}
    for docs in outputs[1:-1]:
        assert docs.columns == outputs[0].columns
        assert {tuple(r) for r in docs.collect()} <= original


def test_stages_drop_only_what_they_should(outputs):
    counts = [df.count() for df in outputs]
    documents, good, different, apart = counts[:4]
    assert documents > good > different > apart > documents / 2
    texts = [r["text"] for r in outputs[3].collect()]
    assert len(set(texts)) == len(texts)


def test_mix_is_packed_whole(outputs):
    mixed, packed = outputs[4], outputs[5].collect()
    assert sorted(r["doc_id"] for r in packed if r["piece"] == 0) == sorted(r["doc_id"] for r in mixed.collect())
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and sum(ends.values()) > 0.98 * 2048 * (len(ends) - 1)
