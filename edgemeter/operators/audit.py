"""Audits of landed messages, stored traffic and input quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.functions.buckets import (
    BUCKET_SECONDS,
    bucket_start,
    date_text,
    day_start,
    record_date,
    record_time,
    utc_text,
)
from edgemeter.functions.ids import batch_ms_of, sequence_of, submit_id
from edgemeter.operators.logs import is_billable, billable_bytes_expr, typed_lines
from edgemeter.operators.offsets import OFFSET_BLOCK, in_block, neighbours
from edgemeter.schemas import LOG_FIELDS, MESSAGE_KEY, N_LOG_FIELDS, NUMERIC_POSITIONS
from edgemeter.sources.messages import dedup_messages


def duplicate_deliveries(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per partition: offsets landed more than once, extra rows, and lines re-sent at the next offset."""
    # Copies of one offset are identical, so grouping by key and value is grouping
    # by key, and keeps a hash aggregate (no sort-based ``first`` of long strings).
    # Digests stand for the text, so no shuffle moves whole lines.
    digests = messages.select(*MESSAGE_KEY, F.sha2("value", 256).alias("value"))
    per_offset = digests.groupBy(*MESSAGE_KEY, "value").agg(F.count(F.lit(1)).alias("_rows"))
    keys = ["topic", "partition_num"]
    blocks = per_offset.groupBy(*keys, in_block(block)).agg(
        F.count_if(F.col("_rows") > 1).alias("twice"),
        F.sum(F.col("_rows") - 1).alias("extra"),
        F.array_sort(F.collect_list(F.struct("msg_offset", "value"))).alias("run"),
    )
    again = F.size(F.filter(neighbours("run"), lambda pair: pair["a"]["value"] == pair["b"]["value"]))
    blocks = blocks.select(
        *keys, "block", "twice", "extra", again.alias("again"),
        F.get("run", F.lit(0))["value"].alias("first"), F.element_at("run", -1)["value"].alias("last"),
    )
    across = F.col("first") == F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    per_partition = blocks.withColumn("across", F.coalesce(across, F.lit(False)).cast("int")).groupBy(*keys).agg(
        F.sum("twice").alias("n_landed_twice"),
        F.sum("extra").alias("n_extra_rows"),
        F.sum(F.col("again") + F.col("across")).alias("n_resent"),
    )
    return per_partition.where(
        (F.col("n_landed_twice") > 0) | (F.col("n_resent") > 0)
    )


def message_throughput(messages: DataFrame) -> DataFrame:
    """Messages, UTF-8 bytes and null values per topic, partition and batch, each offset once."""
    narrow = messages.select(
        *MESSAGE_KEY,
        "batch_ms",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("_bytes"),
        F.col("value").isNull().alias("_null"),
    )
    return dedup_messages(narrow).groupBy("topic", "partition_num", "batch_ms").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("_bytes").alias("n_bytes"),
        F.count_if("_null").alias("n_null"),
    )


def replayed_batches(traffic: DataFrame) -> DataFrame:
    """Whole stored traffic rows that occur more than once, with their number of copies."""
    cols = ["submit_id", "sp_channel", "node_tag", "record_time", "traffic"]
    return traffic.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def traffic_by_submit(traffic: DataFrame) -> DataFrame:
    """What each stored batch wrote: rows, bytes, bucket span and distinct channels."""
    per_channel = traffic.groupBy("submit_id", "sp_channel").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("traffic").alias("_traffic"),
        F.min("record_time").alias("_first"),
        F.max("record_time").alias("_last"),
    )
    return per_channel.groupBy("submit_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_traffic").cast("decimal(38,0)").alias("traffic"),
        F.min("_first").alias("first_bucket"),
        F.max("_last").alias("last_bucket"),
        F.count(F.lit(1)).alias("n_channels"),
    )


def submit_id_decode(traffic: DataFrame) -> DataFrame:
    """Batch time and sequence recovered from every distinct stored submit id."""
    ids = traffic.select("submit_id").distinct()
    batch_ms = batch_ms_of(F.col("submit_id"))
    return ids.select(
        "submit_id",
        batch_ms.alias("batch_ms"),
        sequence_of(F.col("submit_id")).alias("seq"),
        F.timestamp_millis(batch_ms).alias("batch_time"),
    )


def submit_ids(messages: DataFrame) -> DataFrame:
    """The submit id of each distinct batch time."""
    return messages.select("batch_ms").distinct().select("batch_ms", submit_id(F.col("batch_ms")).alias("submit_id"))


def bad_number_fields(messages: DataFrame) -> DataFrame:
    """Per numeric field position: lines breaking its type rule and the smallest failing text."""
    lines = typed_lines(messages).where(F.col("n_fields") == N_LOG_FIELDS)
    failures = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(LOG_FIELDS[pos][0]).alias("field_name"),
                    F.get(F.col("fields"), pos).alias("text"),
                    F.col(LOG_FIELDS[pos][0]).isNull().alias("failed"),
                )
                for pos in NUMERIC_POSITIONS
            ]
        ),
        lambda s: s["failed"],
    )
    narrow = lines.select(*MESSAGE_KEY, failures.alias("_fails")).where(F.size("_fails") > 0)
    exploded = dedup_messages(narrow).select(F.explode("_fails").alias("f"))
    return exploded.groupBy(
        F.col("f.position").cast("int").alias("position"), F.col("f.field_name").alias("field_name")
    ).agg(F.count(F.lit(1)).alias("n_lines"), F.min("f.text").alias("example"))


def reject_summary(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejects per topic, partition, batch and reason, against all messages of that batch."""
    per_reason = rejects.groupBy("topic", "partition_num", "batch_ms", "reason").agg(
        F.count_distinct("msg_offset").alias("n_rejects")
    )
    totals = (
        dedup_messages(messages.select(*MESSAGE_KEY, "batch_ms"))
        .groupBy("topic", "partition_num", "batch_ms")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
    joined = per_reason.join(totals, ["topic", "partition_num", "batch_ms"], "left")
    return joined.withColumn("reject_rate", F.col("n_rejects") / F.col("n_messages"))


def unbilled_traffic(logs: DataFrame) -> DataFrame:
    """Bytes of valid lines that billing excludes, per channel and cause."""
    dropped = logs.where(~is_billable(F.col("request_method"), F.col("segment_type")))
    cause = F.when(F.col("request_method").isin("HEAD", "PURGE"), F.lit("method")).otherwise(
        F.lit("segment_type_0")
    )
    return dropped.groupBy("sp_channel", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(billable_bytes_expr()).cast("decimal(38,0)").alias("bytes")
    )


def epoch_bucket_lines(lines: DataFrame) -> DataFrame:
    """Billable traffic billed to the 1970 bucket (missing or near-zero event time)."""
    epoch = lines.where(F.col("bucket") == 0)
    return epoch.groupBy("sp_channel", F.col("device_node").alias("node_tag")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("bytes").cast("decimal(38,0)").alias("traffic")
    )


def future_lines(logs: DataFrame) -> DataFrame:
    """Valid lines stamped after the batch that fetched them."""
    ahead = logs.where(F.col("msec") * F.lit(1000) > F.col("batch_ms"))
    return ahead.select(
        *MESSAGE_KEY,
        "device_node",
        "msec",
        "batch_ms",
        (F.col("msec") - F.col("batch_ms") / F.lit(1000.0)).alias("ahead_s"),
    )


def late_lines(logs: DataFrame, lateness_s: int = 1800) -> DataFrame:
    """Valid lines fetched more than ``lateness_s`` seconds after their bucket closed."""
    closed = bucket_start(F.col("msec")) + F.lit(BUCKET_SECONDS)
    late = logs.where(F.col("batch_ms") > (closed + F.lit(lateness_s)) * F.lit(1000))
    return late.select(
        *MESSAGE_KEY,
        utc_text(bucket_start(F.col("msec"))).alias("record_time"),
        "batch_ms",
        (F.col("batch_ms").cast("bigint") / F.lit(1000)).cast("bigint").alias("_s"),
        closed.alias("_closed"),
    ).select(*MESSAGE_KEY, "record_time", "batch_ms", (F.col("_s") - F.col("_closed")).alias("lateness_s"))


def hot_channels(logs: DataFrame, p: float = 0.05) -> DataFrame:
    """Channels holding at least share ``p`` of all valid lines.

    The total is a subquery over the same per-channel counts.
    """
    per_channel = logs.groupBy("sp_channel").agg(F.count(F.lit(1)).alias("n_lines"))
    total = per_channel.agg(F.sum("n_lines").cast("double")).scalar()
    shared = per_channel.withColumn("share", F.col("n_lines") / total)
    return shared.where(F.col("share") >= p)


def channel_name_variants(logs: DataFrame) -> DataFrame:
    """Channel names equal after trimming surrounding white space and lower-casing."""
    norm = F.lower(F.regexp_replace(F.col("sp_channel"), r"(?U)^\s+|\s+$", ""))
    per_name = logs.groupBy(norm.alias("norm"), "sp_channel").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("norm")
    return per_name.withColumn("_v", F.count(F.lit(1)).over(w)).where(F.col("_v") > 1).drop("_v")


def channel_node_counts(lines: DataFrame) -> DataFrame:
    """Distinct nodes and billable lines per channel and day."""
    per_node = lines.groupBy("sp_channel", day_start(F.col("bucket")).alias("_day"), "device_node").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_node.groupBy("sp_channel", "_day").agg(F.count(F.lit(1)).alias("n_nodes"), F.sum("_n").alias("n_lines"))
    return per_day.select("sp_channel", date_text(F.col("_day")).alias("record_date"), "n_nodes", "n_lines")


def approx_distinct_clients_per_node(logs: DataFrame, registers_log2: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per node and day; 2^13 registers keep the error near 1 %."""
    day = record_date(record_time(F.col("msec"))).alias("record_date")
    clients = F.hll_sketch_estimate(F.hll_sketch_agg("remote_addr", F.lit(registers_log2))).cast("double")
    return logs.groupBy(F.col("device_node").alias("node_tag"), day).agg(clients.alias("clients"))


def cache_hit_ratio_hourly(logs: DataFrame) -> DataFrame:
    """Per node and hour: billable lines and bytes, and the share served from cache (``is_hit`` exactly HIT)."""
    hour = F.concat(F.substring(record_time(F.col("msec")), 1, 13), F.lit(":00:00")).alias("hour")
    billed = logs.where(is_billable(F.col("request_method"), F.col("segment_type")))
    hit = F.col("is_hit") == "HIT"
    per = billed.groupBy(F.col("device_node").alias("node_tag"), hour).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(hit).alias("n_hits"),
        F.sum(billable_bytes_expr()).cast("decimal(38,0)").alias("bytes"),
        F.sum(F.when(hit, billable_bytes_expr()).otherwise(F.lit(0))).cast("decimal(38,0)").alias("hit_bytes"),
    )
    return per.withColumn(
        "byte_hit_ratio", F.when(F.col("bytes") != 0, F.col("hit_bytes").cast("double") / F.col("bytes").cast("double"))
    )


def status_class_mix(logs: DataFrame) -> DataFrame:
    """Per channel and five-minute bucket: lines by status class (2xx to 5xx, other) and the 5xx rate."""
    cls = F.floor(F.col("status") / 100)
    per = logs.groupBy("sp_channel", record_time(F.col("msec")).alias("record_time")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(cls == k).alias(f"n_{k}xx") for k in (2, 3, 4, 5)],
        F.count_if(~cls.between(2, 5)).alias("n_other"),
    )
    return per.withColumn("error_rate", F.col("n_5xx") / F.col("n_lines"))
