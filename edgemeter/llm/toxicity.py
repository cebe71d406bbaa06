"""Predict categories of unwanted text with a chain of linear classifiers.

The categories have an order. The first model sees the words of a text; each later one also sees the
probabilities that the earlier models gave. For training, those probabilities come from models that
did not see the row (out of fold), so that a later model learns how far it can trust them.

Features are words and their first letters (5 and 7), in lower case, present or not. The ones that tell
the labels apart best are kept; all models together are a small table of weights.

Defined results: a null text counts as empty; a text without known features gets the base rate; a
category of which all examples agree gets that constant; rows with a null label are not learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from edgemeter.llm.common import slices
from edgemeter.llm.quality import bounded_sample

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 400
FOLDS = 4
THRESHOLDS = (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5)
_WORD = re.compile(r"\w+")


def text_features(text: str) -> set[str]:
    """Distinct words, and word beginnings marked with a dash."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:5] + "-" for w in words if len(w) > 5} | {w[:7] + "-" for w in words if len(w) > 7}


@F.arrow_udf(ArrayType(StringType()))
def features(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(text_features(t.as_py() or "")) for t in texts], pa.list_(pa.string()))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (intercept last) of a ridge-penalised logistic model, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return w


def apply_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def best_threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the best balance of misses and false alarms (F1); the highest of equals."""
    def balance(threshold: float) -> float:
        found = scores >= threshold
        return (found & (y == 1)).sum() / max(1, found.sum() + (y == 1).sum())

    return max(THRESHOLDS, key=lambda t: (balance(t), t))


@dataclass(frozen=True)
class Chain:
    """One row of weights per category: features, earlier categories, intercept.

    A probability from ``thresholds`` on means that the text belongs to the category.
    """

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.hstack([x, apply_logistic(x, w)[:, None]])
        return x[:, len(self.vocabulary) :]

    def rows(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        known = self.vocabulary.keys()
        for i, text in enumerate(texts):
            x[i, [self.vocabulary[f] for f in text_features(text or "") & known]] = 1
        return x

    def probabilities(self, text: Column | str) -> Column:
        """Array with the probability of each category, in order."""
        return _scorer(self)(text)


def _scorer(chain: Chain):
    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [p for part in slices(batch) for p in chain.predict(chain.rows(part.to_pylist())).tolist()]
            yield pa.array(found, pa.list_(pa.float64()))

    return score


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[float, ...]]:
    """Fit one model per label column, feeding each with the out-of-fold output of those before.

    Returns the weights and, chosen by the same out-of-fold output, the thresholds.
    """
    weights, thresholds = [], []
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        honest = np.zeros(len(x))
        for k in np.unique(fold):
            out = fold == k
            honest[out] = apply_logistic(x[out], fit_logistic(x[~out], y[~out]) if (~out).any() else weights[-1])
        thresholds.append(best_threshold(honest, y))
        x = np.hstack([x, honest[:, None]])
    return tuple(weights), tuple(thresholds)


def train(
    documents: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS, max_features: int = MAX_FEATURES,
) -> Chain:
    """Learn the chain from at most about ``max_rows`` documents with a 0/1 label for every category."""
    sample = bounded_sample(labels.dropna(subset=categories).select(key, *categories), key, max_rows)
    found = documents.select(key, text).join(F.broadcast(sample), key)
    found = found.select(F.xxhash64(key).alias("row"), *categories, features(text).alias("features")).cache()
    counts = [F.sum(F.col(c).cast("long")).alias(c) for c in categories]
    total = found.agg(F.count(F.lit(1)).alias("n"), *counts).first()
    # The score of a feature is how far its label counts lie from what the base rate would give.
    off = [F.abs(F.col(c) - F.col("n") * (total[c] or 0) / max(1, total.n)) / F.sqrt("n") for c in categories]
    best = found.select(*categories, F.explode("features").alias("feature")).groupBy("feature")
    best = best.agg(F.count(F.lit(1)).alias("n"), *counts).where("n >= 3")
    rank = F.greatest(*off) if len(off) > 1 else off[0]
    names = [r.feature for r in best.orderBy(rank.desc(), "feature").limit(max_features).collect()]
    vocabulary = {name: i for i, name in enumerate(names)}
    kept = F.array_intersect("features", F.array(*map(F.lit, names)).cast("array<string>"))
    rows = found.select("row", *categories, kept.alias("features")).orderBy("row").collect()
    found.unpersist()
    x = np.zeros((len(rows), len(names)), np.float32)
    for i, r in enumerate(rows):
        x[i, [vocabulary[f] for f in r.features]] = 1
    y = np.array([[r[c] for c in categories] for r in rows], float).reshape(-1, len(categories))
    return Chain(tuple(categories), vocabulary, *fit_chain(x, y, np.array([r.row % FOLDS for r in rows])))
