"""Tree of the beginnings that conversations share, with totals of every subtree.

A node stands for a sequence of first turns; conversations that start with it are its members. A running
combination of hashes names the sequence up to each turn, so all nodes come from one sort and one
aggregation, whatever the depth.

Subtree totals come from parallel tree contraction. Every round rakes all leaves, adding their totals to their
parents, and then compresses chains: of the nodes with a single child, those drawn by lot whose child wasn't
drawn too are spliced out. The number of rounds grows with the logarithm of the number of nodes, not with the
depth. Spliced nodes are put back in reverse order, each taking its total from the child it had.

Defined results: turns are ordered by ``turn``, null first, then by role and text; a null role or text counts as
empty; repeated rows are turns of their own; turns without a conversation id are left out. Conversations without
turns are members of the root alone. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.llm.common import written

#: Totals that are summed over subtrees.
TOTALS = ("n_leaves", "saved_tokens")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0: ``node``, ``parent``, bytes of the last text, and whether it ends there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    given = turns.where("conv_id is not null").select("conv_id", "turn", *hashes, F.octet_length(text).cast("bigint").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = given.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("depth").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    name = lambda rows: F.struct(*[F.coalesce(F.bit_xor(F.xxhash64("depth", c)).over(rows), F.lit(0).cast("bigint")).alias(c) for c in ("a", "b")])
    rows = placed.select("conv_id", "depth", name(so_far).alias("node"), name(before).alias("parent"), "size", "ends")
    root = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("a", "b")])
    known = given.select("conv_id", F.lit(False).alias("ends")).unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("ends")))
    tops = known.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    tops = tops.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"), F.lit(0).cast("bigint").alias("size"), "ends")
    return rows.unionByName(tops)


def nodes(rows: DataFrame) -> DataFrame:
    """Every distinct prefix with its members, its number of children, and what it adds to the totals."""
    found = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").cast("bigint").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.first("size").alias("size"), F.first("parent.a").alias("a"), F.first("parent.b").alias("b"),
    )
    parent = F.when(F.col("a").isNotNull(), F.struct("a", "b")).alias("parent")
    found = written(found.select("node", "conv_id", "depth", "n_convs", "size", parent), "prefixes-found")
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    found = found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    own = {"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    return found.withColumns(own).drop("size")


def plus(*columns: str) -> Column:
    """Sum of structs of totals; a null one counts as 0."""
    return F.struct(*[sum((F.coalesce(F.col(c)[t], F.lit(0)) for c in columns), F.lit(0).cast("bigint")).alias(t) for t in TOTALS])


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``node`` and ``total`` of every node, from ``node``, ``parent``, ``n_children`` and the columns ``TOTALS``.

    While the tree is contracted, ``total`` holds what a node has received so far, and ``above`` what the nodes
    spliced out between it and its present parent hold.
    """
    nothing = F.struct(*[F.lit(0).cast("bigint").alias(t) for t in TOTALS])
    live = tree.select("node", "parent", F.col("n_children").alias("open"), F.struct(*TOTALS).alias("total"), nothing.alias("above"))
    live = written(live, "prefixes-live")
    done, spliced, turn = [], [], 0
    while not live.isEmpty():
        turn += 1
        leaves = live.where("open = 0")
        done.append(leaves.select("node", "total"))
        sums = [F.sum(F.col("total")[t] + F.col("above")[t]).alias(t) for t in TOTALS]
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("gone"), *sums)
        raked = raked.select("node", "gone", F.struct(*TOTALS).alias("more"))
        rest = live.where("open > 0").join(raked, "node", "left")
        drawn = (F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(2)) == 0) & (F.col("open") == 1) & F.col("parent").isNotNull()
        rest = rest.select("node", "parent", (F.col("open") - F.coalesce("gone", F.lit(0))).alias("open"), plus("total", "more").alias("total"), "above")
        rest = written(rest.withColumn("drawn", drawn), "prefixes-raked")

        # What a drawn node's only child needs to know; parents with many children are combined before the shuffle.
        only = rest.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.min(F.struct("node", "drawn", "above")).alias("child"))
        out = rest.where("drawn").join(only, "node").where("not child.drawn")
        out = out.select("node", F.col("child.node").alias("child"), F.col("parent").alias("next"), plus("total", "child.above").alias("rest"), plus("total", "above", "child.above").alias("over"))
        out = written(out, "prefixes-spliced")
        spliced.append(out.select("node", "child", "rest"))
        moved = rest.join(out.select("node"), "node", "left_anti").join(out.select(F.col("child").alias("node"), "next", "over"), "node", "left")
        live = moved.select("node", F.coalesce("next", "parent").alias("parent"), "open", "total", F.coalesce("over", "above").alias("above"))
        live = written(live, "prefixes-live")
    if not done:
        return tree.select("node", F.struct(*TOTALS).alias("total"))
    known = done.pop()
    while done:
        back = spliced[len(done) - 1].join(known.withColumnRenamed("node", "child"), "child").select("node", plus("total", "rest").alias("total"))
        known = written(known.unionByName(back).unionByName(done.pop()), "prefixes-known")
    return known


def _digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted conversation ids, joined by commas, fed in one by one."""
    place, digest = None, None
    for batch in rows:
        done = []
        for *at, name in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id")), strict=True):
            if at == place:
                digest.update(b",%d" % name)
                continue
            if place:
                done.append((*place, digest.hexdigest()))
            place, digest = at, hashlib.sha256(b"%d" % name)
        yield _digest_rows(done)
    yield _digest_rows([(*place, digest.hexdigest())] if place else [])


def _digest_rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*done, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["a", "b", "ends_sha256"])


def ends(rows: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at a node, for every node where some do."""
    last = rows.where("ends").select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    found = last.mapInArrow(_digests, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree with its members, children and subtree totals.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists ids, as some may have no turns.
    A node is named by its smallest member ``conv_id`` and its ``depth``. ``saved_tokens`` counts the bytes that need
    not be processed again when the members share the work on their common beginning.
    """
    rows = written(prefixes(turns, turns if conversations is None else conversations), "prefixes-rows")
    tree = written(nodes(rows), "prefixes-nodes")
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = tree.drop(*TOTALS).join(subtree_totals(tree), "node").join(parents, "parent", "left").join(ends(rows), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *[F.col("total")[t].alias(t) for t in TOTALS],
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
