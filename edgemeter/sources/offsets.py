"""The offset table: one stored next-offset per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offset tables hold one row per topic partition; broadcast them up to this many rows.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else return it as is.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows), so a
    side that unexpectedly grows falls back to a shuffled join instead of
    exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def load_offsets(offsets: DataFrame, topic: str) -> DataFrame:
    """Stored offsets of one topic, matched exactly; no row is made up."""
    return offsets.where(F.col("topic") == topic).select("topic", "partition_num", "from_offset")
