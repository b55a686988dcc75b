"""Finding secrets (keys, tokens, passwords) in texts with a random forest.

Any long run of characters in a word of mixed ones is a candidate, which also
catches hashes, numbers, paths and identifiers that are no secrets. A word may
hold several: a name and its value, or all the fields of a line without spaces.
Whatever is assigned to a name such as "password" is a candidate too, however
short and of whichever characters. A random forest trained on labelled findings
tells them apart by the candidate's length, its changes between kinds of
characters, how much of it dictionary words cover, the path it is part of and
the text around it. Everything runs as DataFrame expressions and MLlib.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPEAKS_FOR = r"(?i)token|secret|passw|pwd|api.?key|access.?key|auth|credential|private"
# A name that speaks for a secret, up to the sign that assigns a value to it.
NAMED = rf"(?i:{SPEAKS_FOR[4:]})[\w.-]{{0,40}}[\"'\]\\]{{0,3}}"
ASSIGNS = r" ?(?:=>|:=|[=:])"
# A value in quotes ends with them, any other at a separator or the closing marks behind it.
ASSIGNED = (rf"(?<={NAMED}{ASSIGNS} ?\\?[\"'])[^\"']*[^\"'\\]"
            rf"|(?<={NAMED}{ASSIGNS} ?)[^\s\"'\\=:>&,;][^\s\"'&,;]*(?<![.)\]}}\\])")
CANDIDATE = rf"{ASSIGNED}|[A-Za-z0-9+/_-]{{16,}}+"
# The text up to the next candidate, and that candidate; it is empty behind the last one.
PIECE = rf"(?s)(.*?)({CANDIDATE}|\z)"
# A word that may hold a secret wherever it stands: long, and not of letters alone.
POSSIBLE = r"(?s)^(?=.*[0-9]).*[A-Za-z0-9+/_-]{16}"
SPEAKS_AGAINST = r"(?i)commit|sha-?[0-9]|md5|checksum|digest|uuid|guid|version|order|card|isbn|http|www"
DICTIONARY_WORDS = 400
# So many characters on each side of a candidate are read for what they say about it.
NEARBY = 200
FEATURES = ["length", "runs", "distinct", "digits", "capitals", "hexadecimal", "coverage",
            "slashes", "assigned", "for_before", "against_before", "for_after"]


def frequent_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of 3 to 12 small letters over all documents (at most ``most``)."""
    words = docs.select(F.explode(F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("word"))
    seed = docs.sparkSession.range(1).select(F.lit("the").alias("word"))
    top = words.union(seed).agg(F.expr(f"approx_top_k(word, {most}, {20 * most})").alias("top"))
    return sorted((r["item"] for r in top.select(F.inline("top")).collect()), key=lambda w: (-len(w), w))


def possible_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word_no, word, before, after`` for each word that may hold secrets.

    ``before`` and ``after`` are up to three words next to it. Null and empty
    texts have none.
    """
    words = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), SPACE).alias("words"))
    near = lambda start, count: F.array_join(F.slice("words", start, count), " ")
    # The sign that assigns is in the word or ends the one before; few words need the longer test.
    assigned = lambda w, i: ((w.rlike("[=:]") | F.coalesce(F.get("words", i - 1), F.lit("")).rlike("[=:]>?$"))
                             & near(F.greatest(i - 1, F.lit(1)), F.least(i + 1, F.lit(3))).rlike(NAMED + ASSIGNS))
    places = F.transform("words", lambda w, i: F.when(
        (F.length(w) >= 16) & w.rlike(POSSIBLE) | assigned(w, i),
        F.struct(i.alias("word_no"), w.alias("word"),
                 near(F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))).alias("before"),
                 near(i + 2, F.lit(3)).alias("after"))))
    return words.select("doc_id", F.inline(F.filter(places, lambda place: place.isNotNull())))


def candidates(words: DataFrame) -> DataFrame:
    """One row for each candidate in ``word``, which is replaced by what is known of the candidate.

    ``value`` is the candidate, ``lead`` and ``after`` the text on either side,
    ``slashes`` counts those of the word, and ``last`` marks its last candidate.
    """
    # A name in the words before stands in front of the word in short, so that its value is seen.
    named = F.regexp_extract("before", f"{NAMED}({ASSIGNS}|)$", 1)
    line = F.concat(F.when(F.col("before").rlike(f"{NAMED}(?:{ASSIGNS}|)$"),
                           F.concat(F.lit("secret"), named, F.lit(" "))).otherwise(""), "word")
    part = lambda group: F.regexp_extract_all(line, F.lit(PIECE), F.lit(group))
    split = words.withColumns({"_whole": part(0), "_gap": part(1), "_value": part(2)})
    # The candidate before is part of the lead: it may be the name that a value is assigned to.
    lead = lambda i: F.right(F.concat(
        F.when(i < 2, F.concat("before", F.lit(" "))).otherwise(""),
        F.coalesce(F.get("_whole", i - 1), F.lit("")), F.get("_gap", i)), F.lit(NEARBY))
    found = F.transform(F.filter("_value", lambda v: v != ""), lambda v, i: F.struct(
        v.alias("value"), lead(i).alias("lead"), (F.get("_value", i + 1) == "").alias("last")))
    kept = [c for c in words.columns if c not in ("word", "before", "after")]
    return split.select(*kept, F.left(F.coalesce("after", F.lit("")), F.lit(NEARBY)).alias("after"),
                        F.regexp_count("word", F.lit(r"[/\\]")).cast("double").alias("slashes"),
                        F.inline(found))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns ``FEATURES`` to ``candidates``."""
    value = F.col("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    covered = "|".join(map(re.escape, dictionary)) or "$^"
    flag = lambda column, pattern: F.col(column).rlike(pattern).cast("double")
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "runs": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / F.length(value),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hexadecimal": flag("value", "^[0-9a-f]+$"),
        "coverage": 1 - F.length(F.regexp_replace(F.lower(value), covered, "")) / F.length(value),
        "assigned": flag("lead", "[=:] ?[\"']?$"),
        "for_before": flag("lead", SPEAKS_FOR),
        "against_before": flag("lead", SPEAKS_AGAINST),
        "for_after": flag("after", SPEAKS_FOR)})


def train_forest(findings: DataFrame, dictionary: list[str],
                 trees: int = 40, seed: int = 42) -> RandomForestClassificationModel:
    """Fit on labelled findings: ``word, before, after`` and ``label`` (1 for a secret).

    The label speaks of the last candidate in the word. Those before it are
    names and paths that lead to it, and count as no secrets.
    """
    found = candidates(findings.select("word", "before", "after", "label"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        with_features(found, dictionary)).select(
            "features", F.when(F.col("last"), F.col("label")).otherwise(0).cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, least: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` with the forest's verdict.

    Returns ``doc_id, word_no, value_sha256, length, probability, secret``; the
    value itself is not repeated. ``word_no`` counts the words between white
    space from 0; a word with several candidates has a row for each. Further columns of ``docs`` are ignored.
    """
    dictionary = frequent_words(docs)
    model = train_forest(findings, dictionary)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        with_features(candidates(possible_words(docs)), dictionary))
    probability = vector_to_array("probability")[1]
    return (model.transform(rows).withColumn("secret_probability", probability)
            .select("doc_id", F.col("word_no").cast("long").alias("word_no"),
                    F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"),
                    F.col("secret_probability").alias("probability"),
                    (F.col("secret_probability") >= least).alias("secret")))
