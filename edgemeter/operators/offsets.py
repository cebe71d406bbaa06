"""Offset bookkeeping: consumed ranges, compare-and-set advance, seeding, lag and gaps.

Per-partition statistics are plain aggregates (partial sums absorb a hot
partition). Walks along a partition's offsets are done per offset block: the
offsets of a block fit in a small sorted array, and a window over one short
row per block links neighbouring blocks, so the table is read once and no
task ever holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.sources.offsets import small_side

# Offsets per block when walking a partition in order.
OFFSET_BLOCK = 1 << 12


class OffsetConflict(RuntimeError):
    """A range does not start at the stored offset, or a partition has no stored row."""


def offset_ranges(messages: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """The half-open offset range each partition consumed, before any parsing or filter.

    With ``offsets``, ``from_offset`` is the stored start; without it, the
    lowest offset read. ``until_offset`` is the highest offset read plus one.
    """
    per_partition = messages.groupBy("topic", "partition_num").agg(
        F.min("msg_offset").alias("_min"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count_distinct("msg_offset").alias("n_messages"),
    )
    if offsets is None:
        return per_partition.select(
            "topic", "partition_num", F.col("_min").alias("from_offset"), "until_offset", "n_messages"
        )
    stored = small_side(offsets.select("topic", "partition_num", "from_offset"))
    return per_partition.join(stored, ["topic", "partition_num"], "left").select(
        "topic",
        "partition_num",
        F.coalesce("from_offset", "_min").alias("from_offset"),
        "until_offset",
        "n_messages",
    )


def offset_conflicts(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ranges that may not be applied: no stored row, a different start, or a repeat."""
    r = ranges.select(
        "topic", "partition_num", F.col("from_offset").alias("_start"), "until_offset"
    ).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("topic", "partition_num")))
    joined = r.join(offsets.select("topic", "partition_num", "from_offset"), ["topic", "partition_num"], "left")
    problem = (
        F.when(F.col("from_offset").isNull(), F.lit("no stored offset"))
        .when(F.col("_n") > 1, F.lit("more than one range"))
        .when(F.col("_start") != F.col("from_offset"), F.lit("stored offset moved"))
    )
    return joined.select(
        "topic", "partition_num", "from_offset", F.col("_start").alias("range_start"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def advance_offsets(offsets: DataFrame, ranges: DataFrame, check: bool = True) -> DataFrame:
    """Compare-and-set per partition: move to ``until_offset`` where the stored value is the range start.

    Any conflict raises :class:`OffsetConflict` and nothing changes. Rows
    without a range keep their value. A batch has at most one range per
    partition, so the ranges are collected once (bounded by the partition
    count) and joined back as a broadcast table; the upstream work that
    produced them is not run twice.
    """
    spark = offsets.sparkSession
    rows = ranges.select("topic", "partition_num", "from_offset", "until_offset").collect()
    small = spark.createDataFrame(rows, "topic string, partition_num int, from_offset bigint, until_offset bigint")
    if check:
        bad = offset_conflicts(offsets, small).limit(20).collect()
        if bad:
            raise OffsetConflict(f"offset update refused: {[r.asDict() for r in bad]}")
    r = F.broadcast(small.select("topic", "partition_num", F.col("from_offset").alias("_start"), "until_offset"))
    joined = offsets.select("topic", "partition_num", "from_offset").join(r, ["topic", "partition_num"], "left")
    moved = F.when(F.col("_start") == F.col("from_offset"), F.col("until_offset")).otherwise(F.col("from_offset"))
    return joined.select("topic", "partition_num", moved.alias("from_offset"))


def seed_offsets(offsets: DataFrame, messages: DataFrame, topic: str) -> DataFrame:
    """The offset table of ``topic`` with a row added for every partition lacking one.

    New rows start at the partition's lowest offset and carry ``seeded`` true.
    """
    stored = offsets.where(F.col("topic") == topic).select("topic", "partition_num", "from_offset")
    lowest = messages.where(F.col("topic") == topic).groupBy("topic", "partition_num").agg(
        F.min("msg_offset").alias("from_offset")
    )
    new = lowest.join(stored.select("topic", "partition_num"), ["topic", "partition_num"], "left_anti")
    return stored.withColumn("seeded", F.lit(False)).unionByName(new.withColumn("seeded", F.lit(True)))


def unseeded_partitions(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Partitions that carry messages but have no stored offset."""
    stats = messages.groupBy("topic", "partition_num").agg(
        F.count_distinct("msg_offset").alias("n_messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )
    stored = small_side(offsets.select("topic", "partition_num").distinct())
    return stats.join(stored, ["topic", "partition_num"], "left_anti")


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each stored offset trails the newest message of its partition."""
    stored = small_side(offsets.select("topic", "partition_num", F.col("from_offset").alias("_from")))
    distinct = messages.select("topic", "partition_num", "msg_offset").distinct()
    per = distinct.join(stored, ["topic", "partition_num"]).groupBy("topic", "partition_num").agg(
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count_if(F.col("msg_offset") >= F.col("_from")).alias("lag"),
    )
    out = offsets.select("topic", "partition_num", "from_offset").join(per, ["topic", "partition_num"], "left")
    lag = F.coalesce("lag", F.lit(0)).cast("bigint")
    return out.select(
        "topic", "partition_num", "from_offset", "end_offset", lag.alias("lag"), (lag == 0).alias("caught_up")
    )


def committed_replays(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per stored partition, the distinct offsets below the stored offset (already committed)."""
    stored = small_side(offsets.select("topic", "partition_num", F.col("from_offset").alias("_from")))
    below = (
        messages.select("topic", "partition_num", "msg_offset")
        .join(stored, ["topic", "partition_num"])
        .where(F.col("msg_offset") < F.col("_from"))
        .select("topic", "partition_num", "msg_offset")
        .distinct()
    )
    return below.groupBy("topic", "partition_num").agg(
        F.count(F.lit(1)).alias("n_skipped"), F.max("msg_offset").alias("last_committed")
    )


def in_block(block: int) -> Column:
    """The number of the offset block that holds a message."""
    return F.floor(F.col("msg_offset") / F.lit(block)).alias("block")


def neighbours(run: str) -> Column:
    """Each element of the array ``run`` with the one after it, as structs ``(a, b)``."""
    return F.zip_with(
        F.slice(run, 1, F.size(run) - 1), F.slice(run, 2, F.size(run) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every maximal run of absent offsets inside each partition's span."""
    keys = ["topic", "partition_num"]
    runs = messages.groupBy(*keys, in_block(block)).agg(F.array_sort(F.collect_set("msg_offset")).alias("run"))
    apart = F.filter(neighbours("run"), lambda pair: pair["b"] - pair["a"] > 1)
    runs = runs.select(*keys, "block", F.get("run", F.lit(0)).alias("first"), F.element_at("run", -1).alias("last"), apart.alias("inside"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    edge = F.when(F.col("first") - F.col("before") > 1, F.array(F.struct(F.col("before").alias("a"), F.col("first").alias("b"))))
    gaps = runs.withColumn("before", before).select(*keys, F.inline(F.concat("inside", F.coalesce(edge, F.array()))))
    return gaps.select(
        *keys, (F.col("a") + 1).alias("gap_start"), F.col("b").alias("gap_end"), (F.col("b") - F.col("a") - 1).alias("n_missing")
    )
