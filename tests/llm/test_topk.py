"""Exact search for the best inner products, against brute force on made-up vectors."""

import math

import numpy as np

from edgemeter.llm import topk

VECTOR = "vec_id long, embedding array<double>, rank string, shard string"


def best(spark, rows, k):
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTOR)
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k).collect()
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)


def expected(rows, k):
    """All pairs, with vectors as whole numbers."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    out = []
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_matches_brute_force(spark):
    """A third of the vectors are the same, some are zero, some longer or much larger than others."""
    pick = np.random.default_rng(4)
    rows = [(i, pick.normal(size=8 + i % 2).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 450)] + [(i, [0.0] * 8) for i in range(450, 470)]
    rows += [(470 + i, (pick.normal(size=8) * 1e5).tolist()) for i in range(5)] + [(480, []), (490, [3.0])]
    assert best(spark, rows, 5) == expected(rows, 5)


def test_vectors_that_take_no_part(spark):
    odd = [(10, None), (20, [1.0, None]), (30, [math.nan, 1.0]), (40, [math.inf, 0.0]), (None, [1.0, 1.0]), (50, [1e300, 0.0])]
    good = [(60, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])]
    assert best(spark, odd + good, 3) == [(60, 1, 2, 1 << 20), (60, 2, 1, 1 << 19)]
    assert best(spark, good + good, 3) == best(spark, good, 3)
    assert best(spark, odd, 3) == best(spark, [], 3) == []


def test_index_stops_before_all_postings():
    """With a high floor, most segments need not be processed, and nothing is lost."""
    pick = np.random.default_rng(1)
    vectors = (pick.normal(size=(5000, 16)) * 250).astype(np.int64)
    index = topk.ImpactIndex(np.arange(5000), vectors)
    assert all(a >= b for a, b in zip(index.open[0], index.open[-1], strict=True))
    assert all(len(np.unique(members)) == len(members) for level in index.levels for _, _, members in level)
    scores = vectors @ vectors[:3].T
    floors = np.sort(scores, axis=0)[-8].astype(float)
    query, found, score = index.search(np.arange(3), vectors[:3], floors, 7)
    for q in range(3):
        order = [i for i in np.lexsort([np.arange(5000), -scores[:, q]]) if i != q][:7]
        assert found[query == q].tolist() == order and score[query == q].tolist() == scores[order, q].tolist()
