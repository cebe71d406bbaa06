"""Named batch jobs over a folder of landed tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the tables
``log_messages``, ``sample_messages``, ``consumer_offsets`` and
``node_traffic`` as Parquet, and returns a DataFrame without running it
(except where noted, for a bounded size check or a scalar).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators import audit, logs, offsets, samples, service, traffic
from edgemeter.schemas import ENVELOPE, LOG_FIELD_NAMES, LOG_TOPIC, MESSAGE_KEY, SAMPLE_TOPIC
from edgemeter.sources.messages import dedup_messages, read_assigned, read_subscribed, committed_messages
from edgemeter.sources.offsets import load_offsets
from edgemeter.sources.tables import read_table, spread


# ---- inputs ------------------------------------------------------------------


def log_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "log_messages"))


def sample_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "sample_messages"))


def stored_offsets_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_offsets")


def node_traffic_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_traffic")


def log_topic_messages(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Messages of the access-log topic, each offset once."""
    return log_messages(spark, folder).where(F.col("topic") == topic)


def readable(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Messages the metering job reads: listed partitions from their stored offsets."""
    return read_assigned(log_messages(spark, folder), stored_offsets_table(spark, folder), topic)


def metered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Billable readable lines, each offset once, narrowed for aggregation."""
    return traffic.metered(readable(spark, folder))


def valid_readable_lines(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return traffic.valid_lines(readable(spark, folder), columns)


def valid_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Valid samples, each offset once.

    Parsing runs first and copies are dropped from the parsed rows, which are
    narrower than the raw JSON text the shuffle would otherwise move.
    """
    return dedup_messages(samples.parse_samples(sample_messages(spark, folder)))


# ---- sources and offsets ----------------------------------------------------


def assigned_messages(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Exactly the listed partitions of ``topic``, each from its stored offset, each offset once."""
    return dedup_messages(readable(spark, folder, topic))


def subscribed_messages(spark: SparkSession, folder: str, topics: tuple[str, ...] = (SAMPLE_TOPIC,)) -> DataFrame:
    """Every partition of the named sample topics, each offset once."""
    return dedup_messages(read_subscribed(sample_messages(spark, folder), topics))


def stored_offsets(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    return load_offsets(stored_offsets_table(spark, folder), topic)


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.offset_ranges(readable(spark, folder), stored_offsets_table(spark, folder))


def offset_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The offset table after a compare-and-set advance over the consumed ranges."""
    stored = stored_offsets_table(spark, folder)
    return offsets.advance_offsets(stored, offsets.offset_ranges(readable(spark, folder), stored))


def seed_offsets(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    return offsets.seed_offsets(stored_offsets_table(spark, folder), log_messages(spark, folder), topic)


def unseeded_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.unseeded_partitions(log_messages(spark, folder), stored_offsets_table(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.consumer_lag(stored_offsets_table(spark, folder), log_messages(spark, folder))


def committed_replays(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.committed_replays(stored_offsets_table(spark, folder), log_messages(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["topic", "partition_num", "msg_offset"]
    both = log_messages(spark, folder).select(*keys).unionByName(sample_messages(spark, folder).select(*keys))
    return offsets.offset_gaps(both)


def dedup_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_messages(log_messages(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_deliveries(log_messages(spark, folder))


def message_throughput(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["topic", "partition_num", "msg_offset", "batch_ms", "value"]
    both = log_messages(spark, folder).select(*cols).unionByName(sample_messages(spark, folder).select(*cols))
    return audit.message_throughput(both)


# ---- access-log operators ---------------------------------------------------


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    split = logs.split_log_fields(log_messages(spark, folder))
    return split.select("topic", "partition_num", "msg_offset", "batch_ms", "fields", "n_fields")


def well_formed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.well_formed(log_messages(spark, folder))


def parse_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edge_access lines typed into 39 columns, each offset once."""
    return dedup_messages(logs.parse_logs(log_topic_messages(spark, folder)))


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_messages(logs.rejected_lines(log_topic_messages(spark, folder)))


def billable_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.billable(parse_access_logs(spark, folder))


def billable_bytes(spark: SparkSession, folder: str) -> DataFrame:
    rows = logs.billable(logs.parse_logs(log_topic_messages(spark, folder)))
    narrow = rows.select(
        *MESSAGE_KEY, "sp_channel", "device_node", "segment_type", logs.billable_bytes_expr().alias("bytes")
    )
    return dedup_messages(narrow)


def record_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    rows = logs.with_record_time(logs.parse_logs(log_topic_messages(spark, folder)))
    return dedup_messages(rows.select(*MESSAGE_KEY, "msec", "record_time"))


def record_dates(spark: SparkSession, folder: str) -> DataFrame:
    rows = logs.with_record_date(logs.parse_logs(log_topic_messages(spark, folder)))
    return dedup_messages(rows.select(*MESSAGE_KEY, "record_time", "record_date"))


def bad_number_fields(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bad_number_fields(log_topic_messages(spark, folder))


# ---- traffic ----------------------------------------------------------------


def node_traffic_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: billable bytes per channel, node and five-minute bucket over readable messages."""
    return traffic.node_traffic(metered_lines(spark, folder))


def node_traffic_partials(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.node_traffic_partials(metered_lines(spark, folder))


def merge_partials(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.merge_partials(node_traffic_table(spark, folder))


def channel_traffic_5min(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_traffic_5min(metered_lines(spark, folder))


def node_traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.node_traffic_hourly(metered_lines(spark, folder))


def channel_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_daily_traffic(metered_lines(spark, folder))


def channel_traffic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_traffic_share_daily(metered_lines(spark, folder))


def top_nodes_per_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_nodes_per_channel_daily(metered_lines(spark, folder))


def node_bandwidth_bps(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.node_bandwidth_bps(node_traffic_5min(spark, folder))


def channel_peak_bandwidth_daily(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_peak_bandwidth_daily(channel_traffic_5min(spark, folder))


def channel_p95_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_p95_bandwidth(channel_traffic_5min(spark, folder))


def channel_p95_bandwidth_approx(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.channel_p95_bandwidth_approx(channel_traffic_5min(spark, folder))


def node_missing_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.node_missing_buckets(metered_lines(spark, folder))


def late_partial_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.late_partial_buckets(metered_lines(spark, folder))


def epoch_bucket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.epoch_bucket_lines(metered_lines(spark, folder))


def channel_node_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.channel_node_counts(metered_lines(spark, folder))


def unbilled_traffic(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["sp_channel", "request_method", "segment_type", "segment_bytes_sent", "request_length"]
    return audit.unbilled_traffic(valid_readable_lines(spark, folder, cols))


def future_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.future_lines(valid_readable_lines(spark, folder, ["device_node", "msec"]))


def late_lines(spark: SparkSession, folder: str, lateness_s: int = 1800) -> DataFrame:
    return audit.late_lines(valid_readable_lines(spark, folder, ["msec"]), lateness_s)


def hot_channels(spark: SparkSession, folder: str, p: float = 0.05) -> DataFrame:
    return audit.hot_channels(valid_readable_lines(spark, folder, ["sp_channel"]), p)


def channel_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audit.channel_name_variants(valid_readable_lines(spark, folder, ["sp_channel"]))


def approx_distinct_clients_per_node(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a message don't change a distinct count, so they need not be removed first.
    rows = logs.parse_logs(readable(spark, folder)).select("device_node", "msec", "remote_addr")
    return audit.approx_distinct_clients_per_node(rows)


def committed_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic recounted from the messages below the stored offsets."""
    committed = committed_messages(log_messages(spark, folder), stored_offsets_table(spark, folder), LOG_TOPIC)
    return traffic.node_traffic(traffic.metered(committed))


def traffic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored traffic against a recount of the messages already below the stored offsets."""
    stored = traffic.merge_partials(node_traffic_table(spark, folder))
    return traffic.traffic_reconciliation(stored, committed_traffic(spark, folder))


def traffic_history_merge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partials plus new partials from readable messages, merged per key."""
    new = traffic.node_traffic_partials(metered_lines(spark, folder))
    both = node_traffic_table(spark, folder).unionByName(new)
    return traffic.merge_partials(both).drop("n_partials")


def channel_traffic_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic of each channel against the same hour a day earlier, over stored and new rows."""
    return traffic.channel_traffic_day_over_day(traffic_history_merge_totals(spark, folder))


# ---- stored traffic audits --------------------------------------------------


def submit_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audit.submit_ids(log_topic_messages(spark, folder))


def submit_id_decode(spark: SparkSession, folder: str) -> DataFrame:
    return audit.submit_id_decode(node_traffic_table(spark, folder))


def traffic_by_submit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.traffic_by_submit(node_traffic_table(spark, folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.replayed_batches(node_traffic_table(spark, folder))


# ---- bandwidth samples ------------------------------------------------------


def parse_samples(spark: SparkSession, folder: str) -> DataFrame:
    return valid_samples(spark, folder)


def rejected_samples(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_messages(samples.rejected_samples(sample_messages(spark, folder)))


def bandwidth_totals(spark: SparkSession, folder: str) -> DataFrame:
    return samples.bandwidth_totals(valid_samples(spark, folder))


def bandwidth_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    totals = samples.bandwidth_totals(valid_samples(spark, folder))
    return samples.to_json_lines(totals).select("uuid", "sp", "location", "value")


def bandwidth_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return samples.bandwidth_by_location(valid_samples(spark, folder))


def provider_bandwidth_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return samples.provider_bandwidth_per_batch(valid_samples(spark, folder))


def provider_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return samples.provider_name_variants(valid_samples(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows of both topics: log lines and samples that cannot be parsed."""
    log_rejects = dedup_messages(logs.rejected_lines(log_topic_messages(spark, folder)))
    sample_rejects = dedup_messages(samples.rejected_samples(sample_messages(spark, folder))).withColumn(
        "n_fields", F.lit(None).cast("int")
    )
    return log_rejects.unionByName(sample_rejects)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["topic", "partition_num", "msg_offset", "batch_ms"]
    inputs = log_topic_messages(spark, folder).select(*keys).unionByName(sample_messages(spark, folder).select(*keys))
    return audit.reject_summary(rejected_messages(spark, folder), inputs)


def cache_hit_ratio_hourly(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["device_node", "msec", "is_hit", "request_method", "segment_type", "segment_bytes_sent", "request_length"]
    return audit.cache_hit_ratio_hourly(valid_readable_lines(spark, folder, cols))


def status_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return audit.status_class_mix(valid_readable_lines(spark, folder, ["sp_channel", "msec", "status"]))


# ---- service reports ----------------------------------------------------------


def channel_content_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Billable traffic of every directory of a channel's content, to show customers what their bill comes from."""
    return service.channel_content_traffic(traffic.metered(readable(spark, folder), also=["request_uri"]))


def client_visits(spark: SparkSession, folder: str, pause: float = 1800) -> DataFrame:
    """Each client's requests to a channel, grouped into visits."""
    lines = traffic.valid_lines(log_topic_messages(spark, folder), ["sp_channel", "remote_addr", "msec", "bytes_sent"])
    return service.client_visits(lines, pause)


def node_response_times_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile response time of each node per hour, to find slow nodes."""
    typed = logs.typed_lines(log_topic_messages(spark, folder))
    # A dash reads as 0 in numbers, but it means that nothing was measured.
    measured = typed.where(F.col("reason").isNull() & (F.get("fields", F.lit(LOG_FIELD_NAMES.index("response_time"))) != "-"))
    return service.node_response_times_hourly(
        dedup_messages(measured.select(*ENVELOPE, "device_node", "msec", "response_time"))
    )


def stale_after_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Responses served from a node's cache after the object had been purged, to check that purges work."""
    cols = [*service.OBJECT, "msec", "request_method", "status", "segment_type", "is_hit"]
    return service.stale_after_purge(traffic.valid_lines(log_topic_messages(spark, folder), cols))
