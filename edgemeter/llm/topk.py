"""Exact search for the vectors with the largest inner products, through an impact-ordered index.

Vectors are dealt into shards of bounded size. The task that holds a shard indexes it: every component is a
posting, and postings of one dimension with the same quantised size, the impact, form a segment. Segments are
processed from the largest impact down, each adding its share of the score to all its members, for many
queries at once. What a vector's score can still gain is bounded by the norm of its part not yet processed.
Processing stops once this proves that few vectors can be among the best ``k``; these are scored exactly.

A query first searches one shard, then some more, then all others. The k-th best score so far is the floor
that a vector has to reach in later shards, so few results leave them.

Defined results: components are scaled and rounded down to integers; a missing component of a shorter vector
counts as 0. A vector takes no part, as query or as candidate, if its id is null, or if it is null, holds a null
or a non-finite component, or is so long that scores may not fit 64 bits. Of vectors that share an id, only
the smallest counts. Ties go to the smaller id. With fewer than ``k`` other vectors, all are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.llm.common import written

SCALE = 1024
#: Vectors that one task indexes together.
SHARD = 1 << 16
#: Impacts into which the sizes of a shard's components are quantised.
IMPACTS = 32
#: Scores that are summed up at once.
SCORES = 1 << 21
#: Exact scoring starts when at most this share of the vectors can still be among the best.
POSSIBLE = 1 / 64
_PAIRS = 1 << 15


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """The scaled integer components, or null for a vector that takes no part."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + F.floor(x).cast("double") * F.floor(x).cast("double"))
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < 2.0**31, F.lit(False)))
    return F.when(fits & (squares < 2.0**62), F.transform(scaled, lambda x: F.floor(x)))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` integers; shorter lists are filled up with 0 and longer ones cut."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), max(width, sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows[:, :width]


class ImpactIndex:
    """The posting segments of one shard, largest impact first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort([*vectors.T[::-1], ids])
        order = order[np.diff(ids[order], prepend=ids.min() - 1) != 0]
        self.ids, self.vectors = ids[order], vectors[order]
        n, dimensions = self.vectors.shape
        step = max(1, int(np.abs(self.vectors).max(initial=0)) // IMPACTS)
        impacts = np.abs(self.vectors) // step
        shares = np.where(impacts > 0, np.sign(self.vectors) * (impacts * step + step / 2), 0)
        #: Per impact level: its segments as (dimension, share of the score, members).
        self.levels: list[list[tuple[int, float, np.ndarray]]] = []
        #: Norm of the part of every vector that is open after a level.
        self.open: list[np.ndarray] = []
        self.done: list[float] = []
        left = (self.vectors.astype(float) ** 2).sum(axis=1)
        self.norms, done = np.sqrt(left), 0
        keys = np.where(self.vectors < 0, -impacts, impacts).T
        by_size = [np.argsort(column, kind="stable") for column in keys]
        ordered = [column[at] for column, at in zip(keys, by_size, strict=True)]
        for level in range(int(impacts.max(initial=0)), 0, -1):
            segments = []
            for d in range(dimensions):
                for key in (level, -level):
                    low, high = np.searchsorted(ordered[d], [key, key + 1])
                    if low < high:
                        members = by_size[d][low:high]
                        share = shares[members[0], d]
                        values = self.vectors[members, d].astype(float)
                        left[members] += (values - share) ** 2 - values**2
                        segments.append((d, share, members))
                        done += high - low
            self.levels.append(segments)
            self.open.append(np.sqrt(np.maximum(left, 0)))
            self.done.append(done / (n * dimensions))

    def search(self, names: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query number, id, score) of up to ``k`` best vectors per query with at least its floor."""
        weights = queries.astype(np.float32)
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        scores = np.zeros((len(self.ids), len(names)), np.float32)
        own = np.searchsorted(self.ids, names).clip(max=len(self.ids) - 1)
        own = own[self.ids[own] == names], np.flatnonzero(self.ids[own] == names)
        rounding = (queries.shape[1] + 2) * 2.0**-22 * self.norms
        possible = np.ones(scores.shape, bool)
        next_look = 0.5
        for segments, left, done in zip(self.levels, self.open, self.done, strict=True):
            for d, share, members in segments:
                scores[members] += weights[:, d] * np.float32(share)
            if done >= next_look or segments is self.levels[-1]:
                possible = self.possible(scores, np.outer(left + rounding, lengths).astype(np.float32), own, floors, k)
                if possible.mean() <= POSSIBLE:
                    break
                next_look = (1 + done) / 2
        possible[own] = False
        return self.exact(possible, queries, floors, k)

    @staticmethod
    def possible(scores: np.ndarray, doubt: np.ndarray, own: tuple, floors: np.ndarray, k: int) -> np.ndarray:
        """Which vectors can still reach their query's floor, or its k-th best score in this shard."""
        floors = floors.copy()
        unknown = np.flatnonzero(np.isneginf(floors))
        if len(unknown) and len(scores) > k:
            sure = scores - doubt
            sure[own] = -np.inf
            floors[unknown] = np.partition(sure[:, unknown], -k, axis=0)[-k]
        return scores + doubt >= np.nextafter(floors.astype(np.float32), np.float32(-np.inf))

    def exact(self, possible: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Score the possible members in whole numbers and keep the best."""
        query, member = np.nonzero(possible.T)
        parts = [slice(at, at + _PAIRS) for at in range(0, len(query), _PAIRS)]
        score = [(self.vectors[member[p]] * queries[query[p]]).sum(axis=1) for p in parts]
        score = np.concatenate([np.zeros(0, np.int64), *score])
        order = np.lexsort([self.ids[member], -score, query])
        query, member, score = query[order], member[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = (rank < k) & (score >= floors[query])
        return query[best], self.ids[member[best]], score[best]


def _searched(k: int):
    """Index the vectors of each shard, which come first, and answer the queries that follow."""

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index, ids, vectors = None, None, [], []
        for batch in rows:
            shards, floors = batch["shard"].to_numpy(), batch["floor"]
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(shards) | np.diff(asks.astype(np.int8))) + 1
            for low, high in zip([0, *edges], [*edges, len(batch)], strict=True):
                if low == high:
                    continue
                if shards[low] != place:
                    place, index, ids, vectors = shards[low], None, [], []
                if not asks[low]:
                    ids.append(batch["id"].slice(low, high - low).to_numpy())
                    vectors.append(batch["vector"].slice(low, high - low))
                    continue
                if index is None and ids:
                    width = max(int(np.diff(v.offsets.to_numpy()).max()) for v in vectors)
                    index = ImpactIndex(np.concatenate(ids), np.concatenate([matrix(v, width) for v in vectors]))
                    ids, vectors = [], []
                if index is None:
                    continue
                block = max(1, SCORES // len(index.ids))
                for at in range(low, high, block):
                    part = slice(at, min(at + block, high))
                    names = batch["id"].to_numpy()[part]
                    asked = matrix(batch["vector"].slice(at, part.stop - at), index.vectors.shape[1])
                    least = floors.slice(at, part.stop - at).to_numpy(zero_copy_only=False).astype(float)
                    query, found, score = index.search(names, asked, np.where(np.isnan(least), -np.inf, least), k)
                    yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(found), pa.array(score)], ["query_id", "id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query its ``k`` largest scores: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    A vector is never found for a query of its own id.
    """
    usable = lambda df: df.select(F.col(key).cast("bigint").alias("id"), whole_numbers(vector).alias("vector")).where("id is not null and vector is not null")
    shards = max(vectors.sparkSession.sparkContext.defaultParallelism * 2, math.ceil(vectors.count() / SHARD))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    indexed = usable(vectors).select(home.alias("shard"), F.lit(False).alias("asks"), "id", "vector", F.lit(None).cast("double").alias("floor"))
    asked = written(usable(queries).groupBy("id").agg(F.min("vector").alias("vector")), "topk-queries")
    some = min(shards, 1 + math.isqrt(shards))
    found = None
    for first, past in ((0, 1), (1, some), (some, shards)):
        if first == past:
            continue
        floors = asked.withColumn("floor", F.lit(None).cast("double"))
        if found is not None:
            kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
            floors = asked.join(kth, "id", "left")
        reached = F.transform(F.sequence(F.lit(first), F.lit(past - 1)), lambda step: (home + step) % shards)
        sent = floors.select(F.explode(reached).alias("shard"), F.lit(True).alias("asks"), "id", "vector", "floor")
        rows = indexed.unionByName(sent).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
        new = rows.mapInArrow(_searched(k), "query_id long, id long, score long")
        if found is not None:
            new = new.unionByName(found.drop("rank"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        found = written(new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "topk-found")
    return found.select("query_id", "rank", F.col("id").alias(key), "score")
