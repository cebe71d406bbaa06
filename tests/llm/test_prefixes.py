"""The tree of shared beginnings against a plain walk over all prefixes."""

import hashlib
import random
from collections import defaultdict

from edgemeter.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def tree(spark, turns, ids):
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    return sorted(tuple(r) for r in prefixes.prefix_tree(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect())


def expected(turns, ids):
    talks = {i: [] for i in ids} | {t[0]: [] for t in turns if t[0] is not None}
    for i, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[i].append((role or "", text or ""))
    members, last = defaultdict(list), defaultdict(list)
    for i, talk in talks.items():
        last[tuple(talk)].append(i)
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(i)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(last[node]))).encode()).hexdigest()
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved, digest))
    return sorted(out)


def test_tree_matches_a_plain_walk(spark):
    """Made-up talks: a long one, many that branch, some that are the same, two without turns, and missing values."""
    pick = random.Random(3)
    turns = [(1, n, "user", f"é{n}") for n in range(40)]
    turns += [(i, n, pick.choice("ab"), pick.choice(["yes", "no"])) for i in range(2, 30) for n in range(pick.randrange(1, 6))]
    turns += [(i, n, "user", f"é{n}") for i in range(40, 50) for n in range(3)]
    turns += [(60, 5, None, "b"), (60, None, "a", None), (None, 1, "a", "lost")]
    assert tree(spark, turns, [60, 70, 71, None]) == expected(turns, [60, 70, 71])


def test_no_conversations(spark):
    assert tree(spark, [], []) == []
