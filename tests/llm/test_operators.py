"""The text operators against brute-force versions, on rows made up for these tests."""

import base64
import os
import random
import re
import struct
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from scanflow.llm import (compression_rules, exact_dedup, line_quality, mixing, near_dedup, packing,
                          personal_data, repeated_passages, secret_scan, sharding)
from scanflow.llm.storage import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"
LAST = 2 ** 63 - 1


def made_rows():
    """Prose of invented words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(3, 300)) for _ in range(60)]
    shared = prose(40)
    for i in range(0, 30, 3):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i].replace(" ", "\n"), f"{texts[i + 1]}\n{shared}"]
    texts += [None, "", None, " \t\n", "Éa " * 400, "x" * 9000, "a b", "A  B", "mail me@site.org +1 (269) 555-3296"]
    rows = [(i, t, "en", f"s{i % 7}" if i % 5 else None, len(t or ""), "-", "-") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], None, None, None, None, None),
                   (None, None, None, None, None, None, None), (7, "another text for a used id", "", "", 1, "", "")]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(value):
    return LAST if value is None else value


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        bare = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[sha256(bare.encode()).hexdigest()].append((-len(text or ""), by_id(doc_id)))
    found = exact_dedup.exact_dedup(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[r["text_sha256"]]
        assert (by_id(r["keep_id"]), r["group_size"]) == (min(group)[1], len(group))
    assert sum(r["kept"] for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies(docs, rows, empty, size):
    sets = []
    for _, text, *_ in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = defaultdict(lambda: LAST)
    for r, row in zip(root, rows):
        least[r] = min(least[r], by_id(row[0]))
    want = sorted((by_id(row[0]), len(s), least[r]) for row, s, r in zip(rows, sets, root))
    found = near_dedup.NearDuplicates(docs, size).groups().collect()
    assert sorted((by_id(r["doc_id"]), r["n_shingles"], by_id(r["component_id"])) for r in found) == want
    left = near_dedup.drop_near_copies(docs, size)
    groups = {r for r, s in zip(root, sets) if s}
    assert left.columns == docs.columns and left.count() == len(groups) + sum(not s for s in sets)
    assert near_dedup.drop_near_copies(empty).count() == 0


def test_large_buckets_are_compared_in_blocks():
    import pandas as pd

    sets = {b"a": range(10), b"b": range(1, 11), b"c": range(100, 110), b"d": range(9)}
    rows = pd.DataFrame({"node": list(sets), "component": [b"a", b"b", b"c", b"a"], "main": b"a",
                         "shingles": [np.array(s) for s in sets.values()]})
    assert near_dedup.similar_rows(rows, 80).values.tolist() == [[b"b", b"a"]]


def test_repeated_passages(docs, rows, empty):
    length, first = repeated_passages.LENGTH, {}
    data = [(by_id(i), (text or "").encode()) for i, text, *_ in rows]
    for i, text in data:
        for k in range(len(text) - length + 1):
            first[text[k:k + length]] = min(first.get(text[k:k + length], LAST), i)
    want = []
    for i, text in data:
        gone = {p for k in range(len(text) - length + 1) if first[text[k:k + length]] < i
                for p in range(k, k + length)}
        want.append((i, len(text), len(gone), sum(p - 1 not in gone for p in gone),
                     bytes(b for p, b in enumerate(text) if p not in gone)))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted(want) == sorted((by_id(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"],
                                   bytes(r["kept"])) for r in found)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    stored = WorkTables(spark, "shuffled").store(spark.range(1000).repartition(7, "id"), "ids")
    assert disk.getAllFiles().size() <= before
    assert stored.count() == 1000


PATTERNS = {  # the plain patterns, with what a match must satisfy
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19
             and personal_data.luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_finds_what_the_plain_patterns_find():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("a.@b-_+1 2(3)9é%") for _ in range(rng.randint(1, 40)))
        want = [(kind, *m.span()) for kind, (pattern, fits) in PATTERNS.items()
                for m in re.finditer(pattern, text) if fits(m.group())]
        assert [s for s in personal_data.personal_spans(text) if s[0] in PATTERNS] == want


def test_personal_data_beyond_the_patterns(docs, rows, empty):
    # The usual sample numbers of these formats; nobody's own.
    assert personal_data.personal_spans("IBAN GB82 WEST 1234 5698 7654 32.")[0] == ("iban", 5, 32)
    assert not [s for s in personal_data.personal_spans("GB83 WEST 1234 5698 7654 32") if s[0] == "iban"]
    assert personal_data.personal_spans("her social security number is 078-05-1120") == [("ssn", 30, 41)]
    assert personal_data.personal_spans("part 078-05-1120") == []
    assert personal_data.mask_personal_data("to me@site.org now") == "to [email] now"
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(rows) and sum(r["n_email"] for r in found) == 1 == sum(r["n_phone"] for r in found)
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.mark.parametrize("number", [  # the sample numbers of these countries' formats; nobody's own
    "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332",
    "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "CZ65 0800 0000 1920 0014 5399",
    "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
def test_account_numbers_end_where_their_country_says(number):
    for text in (f"{number} BIC ABCDEF12", f"{number} EUR 100", f"{number} 2024", number, f"AB12 {number} {number}"):
        places = [m.span() for m in re.finditer(number, text)]
        assert [s[1:] for s in personal_data.personal_spans(text) if s[0] == "iban"] == places


@pytest.mark.parametrize("kind, phrase", [
    ("ssn", "SSN"), ("ssn", "social security"), ("ssn", "taxpayer"), ("passport", "passport"),
    ("passport", "Reisepass"), ("passport", "passeport"), ("passport", "pasaporte"),
    ("account", "Account number"), ("account", "bank account"), ("account", "Konto"), ("account", "cuenta"),
    ("account", "compte"), ("account", "routing number"), (None, "account"), (None, "bank"), (None, "number")])
def test_one_phrase_nearby_explains_a_number(kind, phrase):
    # Sample numbers; nobody's own.
    number = "078-05-1120" if kind == "ssn" else "12345678"
    start = len(phrase) + 1
    want = [(kind, start, start + len(number))] if kind else []
    assert personal_data.personal_spans(f"{phrase} {number}") == want


def test_line_quality_on_held_out_documents(spark, sf001, docs, rows, empty):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = line_quality.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in line_quality.score_documents(
        docs, line_quality.train_line_model(docs, labels)).collect())
    assert line_quality.keep_good(docs, labels).columns == docs.columns
    assert line_quality.keep_good(empty, labels).count() == 0


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    odds, transition = rng.normal(size=(1, 4)), rng.normal(size=(2, 2))
    weights = np.zeros((4, 2))
    for code in range(16):
        path = [code >> t & 1 for t in range(4)]
        weight = np.exp(sum(odds[0, t] * path[t] for t in range(4))
                        + sum(transition[a, b] for a, b in zip(path, path[1:])))
        for t in range(4):
            weights[t, path[t]] += weight
    found, pairs = line_quality.forward_backward(odds, np.array([4]), transition)
    assert np.allclose(found[0], weights / weights.sum(axis=1, keepdims=True)) and np.isclose(pairs.sum(), 3)


def test_packing_is_a_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, want = Tokenizer.from_file(path).encode, []
    for doc_id, text, *_ in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 256):
            part = ids[start:start + 256]
            want.append((by_id(doc_id), start // 256, start, len(part),
                         zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    found = packing.pack_documents(docs, path, 256).collect()
    assert sorted((by_id(r[0]), *r[1:5]) for r in found) == sorted(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r["length"] for r in found) / 256 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_even_and_few_documents_move(docs, rows, empty):
    names = [f"n{i}" for i in range(10)]
    full, less = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(full, less) if a != 9]) < 0.1
    assert sharding.assign_shards(docs, names, 5003).count() == len(rows)
    assert sharding.assign_shards(empty, names, 5003).count() == 0


def test_counting_rules():
    text = "a b c\na b c\n\n\nx # b c a"
    words, repeated = text.split(), set()
    for i in range(len(words) - 2):
        if [words[j:j + 3] for j in range(len(words))].count(words[i:i + 3]) > 1:
            repeated |= {i, i + 1, i + 2}
    assert compression_rules.counts(text) == (11, 11, 1, 1, len(repeated))


def test_compression_bands(docs, rows, empty, spark):
    found = {r["doc_id"]: r for r in compression_rules.quality_rules(docs).collect() if r["doc_id"] is not None}
    assert not found[rows[94][0]]["kept"]  # one word 400 times
    assert sum(r["kept"] for r in found.values()) > 40
    noise = " ".join(sha256(str(i).encode()).hexdigest() + "Ωж漢"[i % 3] for i in range(80))
    encoded = "".join(chr(33 + b % 94) if b % 7 else " " for b in np.random.default_rng(1).bytes(4000))
    made = spark.createDataFrame([(1, noise), (2, encoded)], "doc_id long, text string")
    assert [r["kept"] for r in compression_rules.quality_rules(made).orderBy("doc_id").collect()][1] is False
    assert compression_rules.quality_rules(empty).count() == 0


def test_every_byte_is_in_a_chunk():
    seen = []
    compression_rules.compression(bytes(range(256)) * 20, lambda data: seen.append(data) or data[:1000])
    assert b"".join([*seen[1:3], seen[3][-1024:]]) == bytes(range(256)) * 20
    assert compression_rules.compression(b"short", lambda data: data * 9)[2] == 1


def test_long_documents_train_the_line_model():
    good, bad = "A line of plain words.\n" * 300, "x9 ## 7$\n" * 300
    documents = [line_quality.line_features(text) for text in (good, bad, good, bad)]
    model = line_quality.fit_line_model(documents, np.array([1, 0, 1, 0]))
    scores = model.score(documents)
    assert min(scores[::2]) > 0.5 > max(scores[1::2])


def test_prose_that_holds_a_long_encoded_stretch_is_rejected(spark):
    # Invented prose and random bytes.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("etaoinshrdlucm") for _ in range(rng.randint(2, 9))) for _ in range(600)]
    prose = " ".join(rng.choice(vocabulary) for _ in range(1500))
    encoded = base64.b64encode(rng.randbytes(9000)).decode()
    wrapped = "\n".join(encoded[i:i + 64] for i in range(0, 3900, 64))
    texts = [prose[:4000], prose[:4000] + "\n" + encoded[:8000], wrapped, prose[:700], prose]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = compression_rules.quality_rules(made).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [True, False, False, True, True]


def test_secrets_among_lookalikes(spark, docs, empty):
    # All values are hashes of counters, made up for this test.
    value = lambda i: sha256(str(i).encode()).hexdigest()[:40]
    findings = spark.createDataFrame(
        [(f'"{value(i)}"', "some token =", "and more", 1) if i % 2 else (value(i), "in commit", "and more", 0)
         for i in range(80)], "word string, before string, after string, label int")
    texts = spark.createDataFrame([(1, f'a token = "{value(900)}" here'), (2, f"the commit {value(901)} here"),
                                   (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["secret"] for r in secret_scan.find_secrets(texts, findings).collect()}
    assert found == {1: True, 2: False}
    assert secret_scan.find_secrets(empty, findings).count() == 0


def test_every_value_in_a_word_is_judged(spark):
    # All values are hashes of counters, made up for this test.
    value = lambda i: sha256(str(i).encode()).hexdigest()[:40]
    findings = spark.createDataFrame(
        [(f"SERVICE_ACCESS_TOKEN={value(i)}", "", "", 1) if i % 2 else (f"commit:{value(i)}", "", "", 0)
         for i in range(80)], "word string, before string, after string, label int")
    words = [f"AWS_SECRET_ACCESS_KEY={value(900)}", f"https://example.org/a/long/path/to/a/page?token={value(901)}",
             f'{{"commit":"{value(902)}","next":1,"token":"{value(903)}"}}']
    texts = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = {(r["word_no"], r["value_sha256"]): r["secret"]
             for r in secret_scan.find_secrets(texts, findings).collect()}
    judged = lambda word_no, text: found[word_no, sha256(text.encode()).hexdigest()]
    assert judged(0, value(900)) and not judged(0, "AWS_SECRET_ACCESS_KEY")
    assert judged(1, value(901)) and judged(2, value(903))
    assert (2, sha256(value(902).encode()).hexdigest()) in found


def test_assigned_values_are_judged_whatever_their_form(spark):
    # Passwords and keys made up for this test.
    letters = lambda i: "".join(chr(97 + int(c, 16)) for c in sha256(str(i).encode()).hexdigest())
    findings = spark.createDataFrame(
        [(f"password={letters(i)[:6].title()}{i}!x", "", "", 1) if i % 2 else ("author:someone", "", "", 0)
         for i in range(80)], "word string, before string, after string, label int")
    cases = [("password=Tr0ub4dor", "Tr0ub4dor"), ("my password: x7!pQ#2v.", "x7!pQ#2v"),
             ('pwd = "a,b&c;9Z"', "a,b&c;9Z"), (f"api_key={letters(1)}", letters(1)),
             ('{"user":"me","password":"k3y$Z","id":1}', "k3y$Z"), ("?token=abc&next=1", "abc"),
             ("the author: someone", "someone")]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)] + [(99, "note: a word = b")],
                                  "doc_id long, text string")
    found = {(r["doc_id"], r["value_sha256"]): r["secret"]
             for r in secret_scan.find_secrets(texts, findings).collect()}
    assert set(found) == {(i, sha256(value.encode()).hexdigest()) for i, (_, value) in enumerate(cases)}
    judged = [found[i, sha256(value.encode()).hexdigest()] for i, (_, value) in enumerate(cases)]
    assert judged[0] and not judged[-1]


def test_mix_meets_its_targets(docs, rows, empty):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in target]
        level = left / sum(weights[n] for n in open_)
        above = [n for n in open_ if level * weights[n] > 2 * sizes[n]]
        if not above:
            target |= {n: level * weights[n] for n in open_}
            break
        for n in above:
            target[n] = 2 * sizes[n]
            left -= target[n]
    mix = mixing.Mix(docs, block_words=500, shards=4)
    taken = mix.placed(mix.sized).selectExpr(
        "source", "size", "aggregate(draws, 0L, (a, d) -> a + d.words) AS taken").collect()
    total = defaultdict(int)
    for r in taken:
        total[r["source"]] += r["taken"] or 0
        assert (r["taken"] or 0) <= 2 * r["size"]
    assert all(abs(total[n] - target[n]) <= 3 for n in names)
    mixed = mix.documents(docs)
    assert mixed.columns == docs.columns
    # Every document is whole; only a source's last one goes beyond what is taken of it.
    found, whole = defaultdict(int), {tuple(row) for row in rows}
    for r in mixed.collect():
        assert tuple(r) in whole
        found[r["source"]] += len(r["text"].encode().split())
    assert all(total[n] <= found[n] < total[n] + 400 for n in names)
    assert mixing.Mix(empty).documents(empty).count() == 0
