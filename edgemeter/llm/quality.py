"""Score text quality with a sparse ensemble of rules.

Statistics of the whole text (word lengths, repetition, case, punctuation) feed shallow decision
trees. Every path from a root to a node is a rule: a conjunction of threshold tests. A logistic model
with a lasso penalty keeps the few rules that matter, and the result is an ordinary Spark column
expression over the statistics, so scoring needs no model object on the executors.

Defined results: a null text counts as empty; an empty text has all statistics 0 and is scored like
any other; without labelled rows, or with rows of one label only, the score is the share of good rows
(1 without any); rows with a null label are not learned from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from edgemeter.llm.common import slices

STATISTICS = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "top_word", "repeated_next",
    "distinct_lines", "upper", "digits", "symbols", "bare_symbols", "wordy_lines",
)
MAX_TRAINING_ROWS = 20_000
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text: logarithm, mean or shares between 0 and 1."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    data, lines, n = text.encode(), text.split("\n"), len(words)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    without = lambda some: 1 - len(data.translate(None, some)) / len(data)
    return (
        math.log1p(n),
        sum(map(len, words)) / n,
        len(counts) / n,
        pairs / max(1, n - 1),
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        without(_UPPER),
        without(_DIGITS),
        len(data.translate(None, _PLAIN)) / len(data),
        sum(c for w, c in counts.items() if len(w) < 3 and not w.isalnum()) / n,
        sum(" " in line for line in lines) / len(lines),
    )


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Struct of the statistics of each text."""
    for batch in batches:
        rows = [text_statistics(t or "") for part in slices(batch) for t in part.to_pylist()]
        yield pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in zip(*rows, strict=True)] or
                                         [pa.array([], pa.float64())] * len(STATISTICS), list(STATISTICS))


Test = tuple[int, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of threshold tests."""

    intercept: float
    rules: tuple[tuple[float, tuple[Test, ...]], ...]

    def score(self, stats: Column) -> Column:
        """Probability of good quality as a column expression over a struct of statistics."""
        total = F.lit(self.intercept)
        for weight, tests in self.rules:
            total = total + F.when(_holds(tests, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(tests: tuple[Test, ...], stats: Column) -> Column:
    one = lambda t: stats[STATISTICS[t[0]]] <= t[2] if t[1] == "<=" else stats[STATISTICS[t[0]]] > t[2]
    return reduce(and_, map(one, tests))


def _marks(tests: tuple[Test, ...], x: np.ndarray) -> np.ndarray:
    one = lambda t: x[:, t[0]] <= t[2] if t[1] == "<=" else x[:, t[0]] > t[2]
    return reduce(and_, map(one, tests))


def best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray, least: int) -> tuple[int, float] | None:
    """The feature and threshold that part the labels best by Gini impurity; None if no split helps."""
    best, found = len(y) * y.mean() * (1 - y.mean()) - 1e-9, None
    for f in features:
        order = np.argsort(x[:, f], kind="stable")
        values, good = x[order, f], np.cumsum(y[order])
        n = np.arange(1, len(y))
        left, right = good[:-1], good[-1] - good[:-1]
        impurity = left * (1 - left / n) + right * (1 - right / (len(y) - n))
        impurity[(values[1:] == values[:-1]) | (n < least) | (len(y) - n < least)] = np.inf
        if len(n) and impurity.min() < best:
            i = int(impurity.argmin())
            best, found = impurity[i], (int(f), float((values[i] + values[i + 1]) / 2))
    return found


def tree_paths(x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int) -> list[tuple[Test, ...]]:
    """Every distinct path from a root to a node, over trees grown on resampled rows and random features."""
    pick = np.random.default_rng(seed)
    least = max(1, len(y) // 500)
    found: dict[tuple[Test, ...], None] = {}

    def grow(rows: np.ndarray, path: tuple[Test, ...]) -> None:
        some = pick.choice(x.shape[1], max(1, x.shape[1] // 3), replace=False)
        split = best_split(x[rows], y[rows], some, least) if len(path) < depth else None
        if split:
            low = x[rows, split[0]] <= split[1]
            for sign, part in (("<=", rows[low]), (">", rows[~low])):
                longer = (*path, (split[0], sign, split[1]))
                found[tuple(sorted(longer))] = None
                grow(part, longer)

    for _ in range(trees):
        grow(pick.integers(0, len(y), len(y)), ())
    return list(found)


def fit_lasso(flags: np.ndarray, y: np.ndarray, penalty: float, steps: int = 3000) -> np.ndarray:
    """Weights (intercept last) of a logistic model with an L1 penalty, by accelerated proximal gradient."""
    rows, at = np.unique(np.column_stack([flags, np.ones(len(y))]), axis=0, return_inverse=True)
    share, good = np.bincount(at) / len(y), np.bincount(at, y) / len(y)
    rate = 4 / np.linalg.norm(rows * np.sqrt(share)[:, None], 2) ** 2
    limit = np.append(np.full(flags.shape[1], penalty * rate), 0)
    w = ahead = np.zeros(rows.shape[1])
    for step in range(1, steps + 1):
        slope = rows.T @ (share / (1 + np.exp(-rows @ ahead)) - good)
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - limit, 0)
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


def bounded_sample(labels: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled rows at most, chosen by a hash of the key, so repeatable."""
    n = labels.count()
    slots = 1 << 20
    return labels if n <= max_rows else labels.where(F.pmod(F.xxhash64(key), F.lit(slots)) < slots * max_rows // n)


def fit_rules(
    examples: DataFrame, label: str, stats: str = "stats", trees: int = 24, depth: int = 3,
    penalty: float = 0.002, seed: int = 7,
) -> RuleModel:
    """Fit on a bounded table of examples with a struct of statistics and a 0/1 label."""
    columns = [F.col(stats)[name].alias(name) for name in STATISTICS]
    rows = examples.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *columns).toPandas()
    if rows["label"].nunique() < 2:
        mean = min(max(rows["label"].mean() if len(rows) else 1.0, 1e-6), 1 - 1e-6)
        return RuleModel(math.log(mean / (1 - mean)), ())
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    x, y = rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy()
    paths = tree_paths(x, y, trees, depth, seed)
    flags = np.column_stack([_marks(p, x) for p in paths] or [np.zeros(len(y))]).astype(float)
    _, first = np.unique(flags, axis=1, return_index=True)  # rules that hold for the same rows count once
    *weights, intercept = fit_lasso(flags[:, first], y, penalty).tolist()
    return RuleModel(intercept, tuple((w, paths[i]) for w, i in zip(weights, first, strict=True) if w))


def train(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleModel:
    """Learn from labelled documents. At most about ``max_rows`` labels are used, so they can be broadcast."""
    sample = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, label), key, max_rows)
    examples = documents.select(key, text).join(F.broadcast(sample), key)
    return fit_rules(examples.select(label, statistics(text).alias("stats")), label)
