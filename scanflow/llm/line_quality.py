"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is labelled good or bad. A line's features describe its
characters and its repetition, and are repeated for the lines before and after;
the chain's transition weights let neighbouring lines agree. Forward-backward
gives each line's probability of being good, and their mean, weighted by line
length, is mapped to a probability for the document.

Only the text is looked at. The model is fitted on a bounded sample of labelled
documents (``TRAINING_DOCUMENTS``), whose line features are made on the
executors; a line starts with the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.session import ship_package
from scanflow.slices import in_slices
from scanflow.sources.tables import read_table

TRAINING_DOCUMENTS = 2000
# The model learns from stretches of so many lines.
STRETCH_LINES = 100
OWN_FEATURES = 10
FEATURES = 3 * OWN_FEATURES + 1

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
MARKS = b"!?\"'(),-.:;"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and byte lengths of the lines of ``text``; an empty text is one empty line."""
    lines, seen, rows = text.encode().split(b"\n"), set(), []
    for line in lines:
        size, words = len(line) or 1, line.split()
        count = len(words) or 1
        rows.append((
            (size - len(line.translate(None, UPPER))) / size,
            (size - len(line.translate(None, DIGITS))) / size,
            (size - len(line.translate(None, SYMBOLS))) / size,
            (size - len(line.translate(None, MARKS))) / size,
            sum(map(eq, words, words[1:])) / count,
            1 - len(set(words)) / count,
            min(size / count, 30) / 30,
            min(count, 50) / 50,
            float(line in seen),
            float(not words),
        ))
        seen.add(line)
    own = np.array(rows)
    pad = np.zeros((1, OWN_FEATURES))
    both = np.hstack([own, np.vstack([pad, own[:-1]]), np.vstack([own[1:], pad]),
                      np.ones((len(own), 1))])
    return both, np.array([len(line) + 1 for line in lines], dtype=float)


def forward_backward(odds: np.ndarray, steps: np.ndarray, transition: np.ndarray):
    """Probability of each label at each line, and of each pair of labels of neighbours.

    ``odds`` (documents, lines) is the log-odds of "good" for each line,
    ``steps`` the number of lines of each document; ``transition`` (2, 2) holds
    log weights from one line's label to the next. Returns (documents, lines, 2)
    and the summed pairs (2, 2). Probabilities are rescaled at every step.
    """
    docs, lines = odds.shape
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    local = np.stack([1 - good, good], axis=2)
    weights = np.exp(transition)
    ahead, behind = np.empty((docs, lines, 2)), np.ones((docs, lines, 2))
    ahead[:, 0] = local[:, 0]
    for t in range(1, lines):
        step = ahead[:, t - 1] @ weights * local[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(lines - 2, -1, -1):
        step = (behind[:, t + 1] * local[:, t + 1]) @ weights.T
        inside = (t + 1 < steps)[:, None]
        behind[:, t] = np.where(inside, step / step.sum(axis=1, keepdims=True), 1.0)
    found = ahead * behind
    found /= found.sum(axis=2, keepdims=True)
    pairs = np.einsum("dti,dtj->dtij", ahead[:, :-1], behind[:, 1:] * local[:, 1:]) * weights
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    inside = np.arange(1, lines)[None, :] < steps[:, None]
    return found, (pairs * inside[:, :, None, None]).sum(axis=(0, 1))


@dataclass
class LineModel:
    """Weights of the line features, of the transitions, and of the document's map."""

    weights: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The length-weighted mean probability of "good" over each document's lines."""
        shares = np.empty(len(documents))
        order = sorted(range(len(documents)), key=lambda i: len(documents[i][1]))
        while order:
            # Documents of similar length share a block of bounded size.
            longest = len(documents[order[-1]][1])
            taken = order[-max(1, 20_000 // longest):]
            del order[-len(taken):]
            steps = np.array([len(documents[i][1]) for i in taken])
            odds = np.zeros((len(taken), longest))
            for row, i in enumerate(taken):
                odds[row, :steps[row]] = documents[i][0] @ self.weights
            found, _ = forward_backward(odds, steps, self.transition)
            for row, i in enumerate(taken):
                lengths = documents[i][1]
                shares[i] = found[row, :steps[row], 1] @ lengths / lengths.sum()
        return shares

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability that each document is good."""
        return 1 / (1 + np.exp(-(self.slope * self.good_share(documents) + self.offset)))


def fit_line_model(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                   rounds: int = 150, rate: float = 0.2, penalty: float = 1e-4) -> LineModel:
    """Fit by gradient ascent (Adam) on the conditional likelihood of the line labels.

    Long documents are cut into stretches of ``STRETCH_LINES``; all lines count.
    """
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    if not documents:
        return model
    whole, label_of = documents, labels
    cuts = [(i, start) for i, (_, lengths) in enumerate(whole)
            for start in range(0, len(lengths), STRETCH_LINES)]
    documents = [tuple(part[start:start + STRETCH_LINES] for part in whole[i]) for i, start in cuts]
    labels = label_of[[i for i, _ in cuts]]
    steps = np.array([len(lengths) for _, lengths in documents])
    lines = steps.max()
    inside = np.arange(lines)[None, :] < steps[:, None]
    features = np.concatenate([f for f, _ in documents])
    truth = np.repeat(labels, steps).astype(float)
    # Each stretch counts the same, however many lines it has.
    share = 1 / len(documents)
    moved = np.zeros((2, 2))
    for label, count in zip(labels, steps):
        moved[int(label), int(label)] += count - 1
    values, first, second = np.zeros(FEATURES + 4), 0.0, 0.0
    for turn in range(1, rounds + 1):
        odds = np.zeros((len(documents), lines))
        odds[inside] = features @ values[:FEATURES]
        found, pairs = forward_backward(odds, steps, values[FEATURES:].reshape(2, 2))
        slope = np.concatenate([features.T @ (truth - found[..., 1][inside]),
                                (moved - pairs).ravel()]) * share - penalty * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values + rate * (first / (1 - 0.9 ** turn)) / (
            np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
    model = LineModel(values[:FEATURES], values[FEATURES:].reshape(2, 2))
    model.slope, model.offset = fit_map(model.good_share(whole), label_of.astype(float))
    return model


def fit_map(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic map from a document's share of good lines to its label (Newton's method)."""
    design, values = np.stack([shares, np.ones_like(shares)], axis=1), np.zeros(2)
    for _ in range(50):
        found = 1 / (1 + np.exp(-design @ values))
        curve = (design * (found * (1 - found))[:, None]).T @ design + 1e-2 * np.eye(2)
        values = values + np.linalg.solve(curve, design.T @ (labels - found) - 1e-2 * values)
    return float(values[0]), float(values[1])


def held_out(fold_of: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(fold_of).cast("string")) % 5 == 0, F.lit(False))


def train_line_model(docs: DataFrame, labels: DataFrame,
                     most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``most`` documents whose ``labels.quality`` is 0 or 1.

    The documents are chosen by a hash of their id; held-out ones never are.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            made = [line_features(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "features": [f.astype("float32").ravel() for f, _ in made],
                "lengths": [lengths for _, lengths in made]})

    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .mapInPandas(run, "doc_id long, quality int, features array<float>, lengths array<double>")
            .limit(most).toPandas().sort_values("doc_id", kind="stable"))
    documents = [(np.asarray(f, dtype=float).reshape(-1, FEATURES), np.asarray(n))
                 for f, n in zip(rows["features"], rows["lengths"])]
    return fit_line_model(documents, rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good.

    Null texts are scored as empty ones. A column of ``docs`` named ``score``
    is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.concat([pd.Series(model.score([line_features(text) for text in part]), dtype=float)
                             for part in in_slices([batch])])

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their own columns."""
    text = docs.select(*[F.col(f"`{c}`") for c in docs.columns])
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = score_documents(text.select(own, "text"), train_line_model(docs, labels))
    return scored.where(F.col("score") >= least).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, and whether it passes at 0.3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_line_model(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
