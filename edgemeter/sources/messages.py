"""Message sources: topic envelopes landed as tables or arriving as streams.

A message is addressed by (topic, partition_num, msg_offset). Landing may
store one message twice; such copies are identical, so any copy serves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.sources.offsets import small_side


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition_num, msg_offset) once.

    Rows that share the message key are whole copies of one message, so
    dropping repeated whole rows keeps exactly one row per key. Hashing the
    full row keeps this a hash aggregate (``dropDuplicates`` on the key alone
    would plan a sort-based aggregate of ``first`` values). The key includes
    the offset, so a hot partition still spreads over all reducers, and
    map-side partial aggregation drops copies before the shuffle. Call it
    after projecting to the columns a job needs, so the shuffle moves narrow
    rows.
    """
    return messages.distinct()


def read_subscribed(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Every partition of the named topics (exact, case-sensitive match)."""
    return messages.where(F.col("topic").isin(list(topics)))


def read_assigned(messages: DataFrame, offsets: DataFrame, topic: str | None = None) -> DataFrame:
    """Only partitions listed in ``offsets``, each from its stored offset onwards.

    ``offsets`` has one row per partition, so it is broadcast when its size
    check passes and shuffled otherwise. Unlisted partitions are never read.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
        offsets = offsets.where(F.col("topic") == topic)
    starts = small_side(offsets.select("topic", "partition_num", F.col("from_offset").alias("_from")))
    joined = messages.join(starts, ["topic", "partition_num"], "inner")
    return joined.where(F.col("msg_offset") >= F.col("_from")).drop("_from")


def committed_messages(messages: DataFrame, offsets: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of listed partitions below the stored offset: already committed."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
        offsets = offsets.where(F.col("topic") == topic)
    starts = small_side(offsets.select("topic", "partition_num", F.col("from_offset").alias("_from")))
    joined = messages.join(starts, ["topic", "partition_num"], "inner")
    return joined.where(F.col("msg_offset") < F.col("_from")).drop("_from")
