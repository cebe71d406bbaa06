"""Traffic metering: per micro-batch, read from stored offsets, bill, aggregate and commit.

The same :func:`meter_batch` serves the stream (inside ``foreachBatch``), a
one-shot backfill and a capped catch-up loop. The offset table in the
:class:`~edgemeter.sinks.store.TrafficStore` is the authority: every batch
first drops messages below the stored offsets, so a replayed batch or a
stream restarted without its checkpoint never counts a message twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgemeter.functions.ids import submit_id, submit_id_value
from edgemeter.operators.logs import fail_on_rejects
from edgemeter.operators.offsets import OffsetConflict, offset_ranges
from edgemeter.operators.traffic import (
    classified_lines,
    fill_defaults,
    metered_from_classified,
    node_traffic,
    rejects_from_classified,
    stamp_batch,
)
from edgemeter.schemas import LOG_TOPIC
from edgemeter.sinks.store import TrafficStore
from edgemeter.sources.messages import committed_messages, dedup_messages, read_assigned
from edgemeter.sources.tables import spread

# Offsets numbered in one task when a backlog is cut into batches.
NUMBERING_BLOCK = 1 << 20


@dataclass
class BatchResult:
    submit_id: int
    n_messages: int
    n_rows: int
    skipped: bool


def meter_batch(
    batch: DataFrame,
    store: TrafficStore,
    batch_ms: int,
    topic: str = LOG_TOPIC,
    allow_gaps: bool = True,
    seq: int = 0,
    on_error: str = "reject",
) -> BatchResult:
    """Meter one batch of messages and commit its partial rows with its offset ranges.

    Messages of unlisted partitions or below the stored offsets are dropped
    first; a batch with nothing left is skipped without a commit. Ranges start
    at the stored offsets and end after the highest offset read, rejected and
    non-billable lines included. A range may start before its first message, as
    topics skip offsets; a message that turns up later in such a gap was never
    metered and raises. With ``allow_gaps`` false, the gap itself raises.
    Messages without ``batch_ms``, as Kafka delivers them, get this batch's.
    Rejected lines go to the store's dead-letter rows, or with
    ``on_error="fail"`` fail the batch before anything is committed.
    """
    sid = submit_id_value(batch_ms, seq)
    if "batch_ms" not in batch.columns:
        batch = batch.withColumn("batch_ms", F.lit(batch_ms).cast("bigint"))
    stored = store.offsets()
    fail_on_late_messages(committed_messages(batch, stored, topic), store)
    lines = classified_lines(read_assigned(spread(batch), stored, topic)).persist()
    try:
        ranges = offset_ranges(lines, stored).collect()
        if not ranges:
            return BatchResult(sid, 0, 0, True)
        firsts = lines.groupBy("topic", "partition_num").agg(F.min("msg_offset").alias("first")).collect()
        if not allow_gaps:
            start = {(r["topic"], r["partition_num"]): r["from_offset"] for r in ranges}
            late = [r for r in firsts if r["first"] > start[(r["topic"], r["partition_num"])]]
            if late:
                raise OffsetConflict(f"messages missing before the first read offset: {[r.asDict() for r in late]}")
        rejects = rejects_from_classified(lines)
        if on_error == "fail":
            fail_on_rejects(rejects)
        traffic = stamp_batch(node_traffic(metered_from_classified(lines)), batch_ms, seq)
        n_rows = store.commit(traffic, rejects, ranges, sid, {(r["topic"], r["partition_num"]): r["first"] for r in firsts})
        return BatchResult(sid, sum(r["n_messages"] for r in ranges), n_rows, False)
    finally:
        lines.unpersist()


def fail_on_late_messages(below: DataFrame, store: TrafficStore) -> None:
    """Raise when a message below the stored offsets was never metered, as an earlier batch took its offset for empty.

    Only a batch that repeats committed offsets looks at the empty ranges; there, each message meets the nearest one
    that starts before it.
    """
    key = ["topic", "partition_num"]
    below = below.select(*key, "msg_offset")
    if below.isEmpty():
        return
    gaps = store.gaps().select(*key, F.col("gap_from").alias("msg_offset"), "gap_until")
    nearest = Window.partitionBy(*key).orderBy("msg_offset", F.asc_nulls_last("gap_until"))
    found = below.unionByName(gaps, allowMissingColumns=True).withColumn("empty_until", F.last("gap_until", ignorenulls=True).over(nearest))
    late = found.where("gap_until is null and msg_offset < empty_until").first()
    if late:
        raise OffsetConflict(f"a message arrived after its range was committed without it: {late.asDict()}")


def run_traffic_stream(
    messages: DataFrame,
    store: TrafficStore,
    checkpoint: str,
    topic: str = LOG_TOPIC,
    trigger: dict | None = None,
    allow_gaps: bool = True,
) -> StreamingQuery:
    """Start the metering stream over a streaming DataFrame of log messages.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``). The
    batch time is the micro-batch's own timestamp, which Spark keeps in its
    offset log, so a replayed batch gets the same submit id.
    """
    stamped = messages.where(F.col("topic") == topic).withColumn(
        "_batch_time", F.unix_millis(F.current_timestamp())
    )

    def process(batch_df: DataFrame, batch_id: int) -> None:
        first = batch_df.select("_batch_time").limit(1).collect()
        if not first:
            return
        meter_batch(batch_df.drop("_batch_time"), store, int(first[0][0]), topic, allow_gaps)

    writer = stamped.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def capped_batches(
    messages: DataFrame, offsets: DataFrame, cap: int, topic: str = LOG_TOPIC, block: int = NUMBERING_BLOCK
) -> DataFrame:
    """Number every readable message with the catch-up batch that will read it.

    Per partition, readable offsets are ranked in offset order and batch ``k``
    takes ranks ``(k-1)*cap+1`` to ``k*cap``. Ranks come from per-block
    counts (a running sum over small block summaries) plus a row number
    inside the block, so no task orders a whole partition.
    """
    readable = dedup_messages(read_assigned(messages, offsets, topic))
    keys = ["topic", "partition_num"]
    blocked = readable.withColumn("_block", F.floor(F.col("msg_offset") / F.lit(block)))
    counts = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, "_block", "_before")
    ranked = blocked.join(before, [*keys, "_block"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("msg_offset"))
    )
    return ranked.withColumn("batch_no", F.ceil(F.col("_rank") / F.lit(cap)).cast("int")).drop(
        "_block", "_before", "_rank"
    )


def run_backfill(
    spark: SparkSession,
    messages: DataFrame,
    store: TrafficStore,
    cap: int,
    work_dir: str,
    first_batch_ms: int,
    interval_ms: int = 10_000,
    topic: str = LOG_TOPIC,
) -> DataFrame:
    """Catch up a backlog in successive batches of at most ``cap`` messages per partition.

    Every readable line is parsed and numbered with its batch once and written
    under ``work_dir``. The rows of all batches are aggregated together; each
    batch is then committed on its own, in order, with its offsets. Returns one
    row per batch: ``batch_no``, ``n_messages``, ``n_rows``.
    """
    stored = store.offsets()
    parsed = classified_lines(spread(read_assigned(messages, stored, topic)))
    parsed.write.mode("errorifexists").parquet(f"{work_dir}/parsed")
    lines = capped_batches(spark.read.schema(parsed.schema).parquet(f"{work_dir}/parsed"), stored, cap, topic)
    batch_ms = F.lit(first_batch_ms).cast("bigint") + (F.col("batch_no") - 1) * F.lit(interval_ms).cast("bigint")
    lines = lines.withColumn("submit_id", submit_id(batch_ms))
    if "batch_ms" not in lines.columns:
        lines = lines.withColumn("batch_ms", batch_ms)
    lines.write.parquet(f"{work_dir}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{work_dir}/lines")

    ranges = lines.groupBy("batch_no", "submit_id", "topic", "partition_num").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count_distinct("msg_offset").alias("n_messages"),
    )
    ranges.write.parquet(f"{work_dir}/ranges")
    ranges = spark.read.schema(ranges.schema).parquet(f"{work_dir}/ranges")

    traffic = fill_defaults(node_traffic(lines.where("billable"), by=("submit_id",)))
    n_rows = store.commit_series(traffic, lines.where("reason is not null"), ranges.drop("n_messages"))
    batches = ranges.groupBy("batch_no", "submit_id").agg(F.sum("n_messages").alias("n_messages"))
    return batches.join(n_rows, "submit_id", "left").select("batch_no", "n_messages", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
