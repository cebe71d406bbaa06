"""Traffic aggregates: billable bytes per channel, node and time bucket.

Every aggregate here starts from deduplicated, narrow per-line rows, so the
expensive shuffle (the de-duplication on the message key) moves a few small
columns, and the grouping shuffles that follow are absorbed by partial
(map-side) aggregation. A hot channel or node therefore never lands whole
in one task: only its per-task partial sums do.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.functions.buckets import (
    BUCKET_SECONDS,
    SECONDS_PER_DAY,
    bucket_start,
    date_text,
    day_start,
    hour_of,
    hour_start,
    record_date,
    utc_text,
)
from edgemeter.functions.ids import submit_id
from edgemeter.operators.logs import billable_bytes_expr, is_billable, parse_logs, typed_lines
from edgemeter.schemas import ENVELOPE
from edgemeter.sources.messages import dedup_messages

DAY_BUCKETS = 86400 // BUCKET_SECONDS


@functools.lru_cache(maxsize=4)
def _metering_expressions(jvm_key: int) -> tuple[Column, Column, Column]:
    """Billing filter, bucket start and billable bytes over parsed columns, built once per JVM."""
    return (
        is_billable(F.col("request_method"), F.col("segment_type")),
        bucket_start(F.col("msec")),
        billable_bytes_expr(),
    )


def valid_lines(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Valid lines, each message key once, narrowed to ``columns`` plus the envelope."""
    envelope = [c for c in ENVELOPE if c in messages.columns]
    logs = parse_logs(messages).select(*envelope, *[c for c in columns if c not in envelope])
    return dedup_messages(logs)


def metered(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Billable lines, each message once: envelope, channel, node, bucket, bytes and the columns of ``also``.

    Typing, the billing filter and the byte arithmetic run map-side; only the
    narrow result crosses the de-duplication shuffle. The bucket travels as
    its start in epoch seconds (a ``bigint``); aggregates format it as text
    once per group, after they have shrunk the data.
    """
    envelope = [c for c in ENVELOPE if c in messages.columns]
    billed, bucket, nbytes = _metering_expressions(id(messages.sparkSession._jvm))
    lines = parse_logs(messages).where(billed).select(
        *envelope, "sp_channel", "device_node", bucket.alias("bucket"), nbytes.alias("bytes"), *also
    )
    return dedup_messages(lines)


def classified_lines(messages: DataFrame) -> DataFrame:
    """Every message once per row, classified in one parse pass.

    Columns: the envelope, ``reason`` (null when valid), ``n_fields``, the raw
    ``value`` kept only for rejected messages, and for valid lines the
    channel, node, bucket start, billable bytes and ``billable`` flag.
    A micro-batch persists this narrow frame and derives its offset ranges,
    traffic and dead-letter rows from it without parsing twice.
    """
    envelope = [c for c in ENVELOPE if c in messages.columns]
    billed, bucket, nbytes = _metering_expressions(id(messages.sparkSession._jvm))
    typed = typed_lines(messages)
    valid = F.col("reason").isNull()
    return typed.select(
        *envelope,
        "reason",
        "n_fields",
        F.when(~valid, F.col("value")).alias("value"),
        "sp_channel",
        "device_node",
        F.when(valid, bucket).alias("bucket"),
        F.when(valid, nbytes).alias("bytes"),
        (valid & billed).alias("billable"),
    )


def metered_from_classified(lines: DataFrame) -> DataFrame:
    """Billable lines of a classified frame, each message once."""
    envelope = [c for c in ENVELOPE if c in lines.columns]
    billed = lines.where("billable").select(*envelope, "sp_channel", "device_node", "bucket", "bytes")
    return dedup_messages(billed)


def rejects_from_classified(lines: DataFrame) -> DataFrame:
    """Dead-letter rows of a classified frame, each message once."""
    envelope = [c for c in ENVELOPE if c in lines.columns]
    return dedup_messages(lines.where(F.col("reason").isNotNull()).select(*envelope, "value", "reason", "n_fields"))


def node_traffic(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Billable bytes per channel, node and five-minute bucket (plus ``by`` keys)."""
    per_key = lines.groupBy(*by, "sp_channel", F.col("device_node").alias("node_tag"), "bucket").agg(
        F.sum("bytes").alias("traffic")
    )
    return per_key.select(*by, "sp_channel", "node_tag", utc_text(F.col("bucket")).alias("record_time"), "traffic")


def fill_defaults(traffic: DataFrame) -> DataFrame:
    """Null channel, node or bucket becomes ``-`` and a null traffic 0, ready to store."""
    return traffic.select(
        *[c for c in traffic.columns if c not in ("sp_channel", "node_tag", "record_time", "traffic")],
        F.coalesce("sp_channel", F.lit("-")).alias("sp_channel"),
        F.coalesce("node_tag", F.lit("-")).alias("node_tag"),
        F.coalesce("record_time", F.lit("-")).alias("record_time"),
        F.coalesce("traffic", F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("traffic"),
    )


def node_traffic_partials(lines: DataFrame) -> DataFrame:
    """One partial row per batch, channel, node and bucket, stamped with the batch's submit id."""
    per_batch = node_traffic(lines, by=("batch_ms",))
    stamped = per_batch.select(
        submit_id(F.col("batch_ms")).alias("submit_id"), "sp_channel", "node_tag", "record_time", "traffic"
    )
    return fill_defaults(stamped).select("submit_id", "sp_channel", "node_tag", "record_time", "traffic")


def stamp_batch(traffic: DataFrame, batch_ms: int, seq: int = 0) -> DataFrame:
    """Stamp aggregated rows of one batch with its submit id and apply storage defaults."""
    stamped = traffic.withColumn("submit_id", submit_id(F.lit(batch_ms).cast("bigint"), seq))
    return fill_defaults(stamped).select("submit_id", "sp_channel", "node_tag", "record_time", "traffic")


def merge_partials(traffic: DataFrame) -> DataFrame:
    """Sum stored partial rows across submit ids into one total per key."""
    return traffic.groupBy("sp_channel", "node_tag", "record_time").agg(
        F.sum("traffic").cast("decimal(38,0)").alias("traffic"), F.count(F.lit(1)).alias("n_partials")
    )


def channel_traffic_5min(lines: DataFrame) -> DataFrame:
    """Bytes per channel and bucket across nodes, with the number of contributing nodes."""
    per_node = node_traffic(lines)
    return per_node.groupBy("sp_channel", "record_time").agg(
        F.sum("traffic").cast("decimal(38,0)").alias("traffic"), F.count(F.lit(1)).alias("n_nodes")
    )


def node_traffic_hourly(lines: DataFrame) -> DataFrame:
    """Bytes per channel, node and hour (twelve five-minute buckets)."""
    per_hour = lines.groupBy(
        "sp_channel", F.col("device_node").alias("node_tag"), hour_start(F.col("bucket")).alias("_hour")
    ).agg(F.sum("bytes").alias("traffic"))
    return per_hour.select("sp_channel", "node_tag", utc_text(F.col("_hour")).alias("hour"), "traffic")


def channel_daily_traffic(lines: DataFrame) -> DataFrame:
    """Daily bytes and billable line count per channel."""
    per_day = lines.groupBy("sp_channel", day_start(F.col("bucket")).alias("_day")).agg(
        F.sum("bytes").alias("traffic"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_day.select("sp_channel", date_text(F.col("_day")).alias("record_date"), "traffic", "n_lines")


def channel_traffic_share_daily(lines: DataFrame) -> DataFrame:
    """Each channel's share of the day's billable bytes; null when the day total is 0.

    Day totals are a small aggregate (one row per day) joined back on the
    date. The join is left to adaptive execution, which broadcasts the totals
    once their real size is known, without computing them twice.
    """
    daily = channel_daily_traffic(lines)
    totals = daily.groupBy("record_date").agg(F.sum("traffic").alias("_day_total"))
    joined = daily.join(totals, "record_date")
    share = F.when(
        F.col("_day_total") != 0, F.col("traffic").cast("double") / F.col("_day_total").cast("double")
    )
    return joined.select("record_date", "sp_channel", "traffic", share.alias("share"))


def top_nodes_per_channel_daily(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the most bytes per channel and day; ties by node name.

    Ranks are taken over per-node daily sums, so a window partition holds one
    row per node, and Spark's group-limit pushes a partial top-k below the
    shuffle.
    """
    per_node = (
        lines.groupBy("sp_channel", day_start(F.col("bucket")).alias("_day"), F.col("device_node").alias("node_tag"))
        .agg(F.sum("bytes").alias("traffic"))
        .select("sp_channel", date_text(F.col("_day")).alias("record_date"), "node_tag", "traffic")
    )
    w = Window.partitionBy("sp_channel", "record_date").orderBy(F.col("traffic").desc(), F.col("node_tag").asc())
    ranked = per_node.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "sp_channel", "record_date", F.col("rank").cast("int").alias("rank"), "node_tag", "traffic"
    )


def bits_per_second(traffic_col: str = "traffic", seconds: int = BUCKET_SECONDS):
    return F.col(traffic_col).cast("double") * F.lit(8.0) / F.lit(float(seconds))


def node_bandwidth_bps(node_rows: DataFrame) -> DataFrame:
    """Mean bit rate of each channel on each node within each bucket."""
    return node_rows.select("sp_channel", "node_tag", "record_time", bits_per_second().alias("bps"))


def channel_peak_bandwidth_daily(channel_rows: DataFrame) -> DataFrame:
    """Highest bucket bit rate per channel and day, with the earliest bucket reaching it."""
    day = record_date(F.col("record_time")).alias("record_date")
    order = F.struct(F.negative(F.col("traffic")).alias("t"), F.col("record_time").alias("r"))
    peak = channel_rows.groupBy("sp_channel", day).agg(
        F.max("traffic").alias("_peak"), F.min_by("record_time", order).alias("peak_time")
    )
    return peak.select(
        "sp_channel", "record_date", bits_per_second("_peak").alias("peak_bps"), "peak_time"
    )


def _daily_rates(channel_rows: DataFrame) -> DataFrame:
    """Per channel and day, the bit rates of all 288 buckets; empty buckets are 0.

    A day has a fixed number of buckets, so each collected list is bounded.
    """
    day = record_date(F.col("record_time")).alias("record_date")
    rates = channel_rows.groupBy("sp_channel", day).agg(F.collect_list(bits_per_second()).alias("_rates"))
    padding = F.array_repeat(F.lit(0.0), (F.lit(DAY_BUCKETS) - F.size("_rates")).cast("int"))
    return rates.select("sp_channel", "record_date", F.array_sort(F.concat("_rates", padding)).alias("rates"))


def channel_p95_bandwidth(channel_rows: DataFrame, rank: int = 274) -> DataFrame:
    """Daily 95th-percentile bucket bit rate per channel, by nearest rank (274 of 288)."""
    rates = _daily_rates(channel_rows)
    return rates.select("sp_channel", "record_date", F.element_at("rates", rank).alias("p95_bps"))


def channel_p95_bandwidth_approx(channel_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily 95th-percentile bucket bit rate per channel.

    Feeds Spark's quantile sketch (``percentile_approx``) with the bucket
    rates plus one zero per empty bucket of the day; a day has 288 buckets,
    so each group stays bounded.
    """
    padded = _daily_rates(channel_rows).select("sp_channel", "record_date", F.explode("rates").alias("rate"))
    return padded.groupBy("sp_channel", "record_date").agg(
        F.percentile_approx("rate", 0.95, accuracy).alias("p95_bps")
    )


def node_missing_buckets(lines: DataFrame) -> DataFrame:
    """Buckets strictly between a node's first and last active bucket with no billable line.

    Gaps come from consecutive active buckets of a node (a window over its
    distinct buckets, bounded by the time span, not by line volume); only the
    missing buckets are generated.
    """
    active = (
        lines.select(F.col("device_node").alias("node_tag"), F.col("bucket").alias("b"))
        .where(F.col("b") > 0)
        .distinct()
    )
    w = Window.partitionBy("node_tag").orderBy("b")
    with_prev = active.withColumn("_prev", F.lag("b").over(w))
    gaps = with_prev.where(F.col("b") - F.col("_prev") > BUCKET_SECONDS)
    step, day = F.lit(BUCKET_SECONDS).cast("bigint"), F.lit(SECONDS_PER_DAY).cast("bigint")
    first, last = F.col("_prev") + step, F.col("b") - step
    # Day by day, so that a gap of years needs no array of all its buckets.
    days = gaps.select(
        "node_tag", first.alias("_first"), last.alias("_last"), F.explode(F.sequence(day_start(first), day_start(last), day)).alias("_day")
    )
    within = F.sequence(F.greatest("_first", "_day"), F.least(F.col("_last"), F.col("_day") + day - step), step)
    missing = days.select("node_tag", F.explode(within).alias("b"))
    return missing.select("node_tag", utc_text(F.col("b")).alias("record_time"))


def channel_traffic_day_over_day(totals: DataFrame) -> DataFrame:
    """Per channel and hour, the bytes of that hour, of the same hour a day earlier, and the change.

    Hours from a day after the first to the last one count; a channel appears where either hour has
    traffic rows, so silent channels show 0. Rows without an event time (``-`` or 1970-01-01) are left out.
    """
    timed = totals.where(F.col("record_time") >= "1970-01-02")
    hourly = timed.groupBy("sp_channel", hour_of(F.col("record_time")).alias("hour")).agg(F.sum("traffic").alias("traffic"))
    day = F.unix_date(F.substring("hour", 1, 10).cast("date")).cast("bigint") * SECONDS_PER_DAY
    hourly = hourly.select("sp_channel", (day + F.substring("hour", 12, 2).cast("bigint") * 3600).alias("at"), "traffic")
    span = hourly.agg(F.struct(F.min("at").alias("first"), F.max("at").alias("last"))).scalar()
    none = F.lit(0).cast("decimal(38,0)")
    # Each hour counts for itself and, a day later, as the earlier one.
    roles = F.array(
        F.struct(F.col("at"), F.col("traffic").cast("decimal(38,0)").alias("traffic"), none.alias("previous")),
        F.struct((F.col("at") + SECONDS_PER_DAY).alias("at"), none.alias("traffic"), F.col("traffic").cast("decimal(38,0)").alias("previous")),
    )
    both = hourly.select("sp_channel", F.inline(roles)).groupBy("sp_channel", "at").agg(
        *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("traffic", "previous")]
    )
    both = both.where(F.col("at").between(span["first"] + SECONDS_PER_DAY, span["last"]))
    change = (F.col("traffic") - F.col("previous")).cast("decimal(38,0)").alias("change")
    return both.select("sp_channel", utc_text(F.col("at")).alias("hour"), "traffic", "previous", change)


def late_partial_buckets(lines: DataFrame) -> DataFrame:
    """Keys whose billable lines arrived in more than one batch."""
    per_batch = lines.groupBy("sp_channel", "device_node", "bucket", "batch_ms").agg(F.sum("bytes").alias("_bytes"))
    merged = per_batch.groupBy(
        "sp_channel", F.col("device_node").alias("node_tag"), utc_text(F.col("bucket")).alias("record_time")
    ).agg(
        F.sum("_bytes").cast("decimal(38,0)").alias("traffic"),
        F.count(F.lit(1)).alias("n_batches"),
        F.min("batch_ms").alias("first_batch_ms"),
        F.max("batch_ms").alias("last_batch_ms"),
    )
    return merged.where(F.col("n_batches") > 1)


def traffic_reconciliation(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Keys where merged stored traffic differs from a recount; a missing side counts 0."""
    s = stored.select(*("sp_channel", "node_tag", "record_time"), F.col("traffic").alias("stored"))
    r = recount.select(*("sp_channel", "node_tag", "record_time"), F.col("traffic").alias("recount"))
    both = s.join(r, ["sp_channel", "node_tag", "record_time"], "full_outer")
    zero = F.lit(0).cast("decimal(38,0)")
    out = both.select(
        "sp_channel",
        "node_tag",
        "record_time",
        F.coalesce("stored", zero).cast("decimal(38,0)").alias("stored"),
        F.coalesce("recount", zero).cast("decimal(38,0)").alias("recount"),
    )
    return out.withColumn("diff", (F.col("stored") - F.col("recount")).cast("decimal(38,0)")).where(
        F.col("diff") != 0
    )
