"""Every batch job against its reference SQL, on the small scale and on the odd tables."""

import os

import pytest

from compare import diff_rows
from edgemeter.plans import batch, jobs, reference_sql as sql

CASES = {
    "node_traffic_5min": (batch.node_traffic_5min, sql.NODE_TRAFFIC_5MIN_SQL),
    "node_traffic_partials": (batch.node_traffic_partials, sql.NODE_TRAFFIC_PARTIALS_SQL),
    "merge_partials": (batch.merge_partials, sql.MERGE_PARTIALS_SQL),
    "channel_traffic_5min": (batch.channel_traffic_5min, sql.CHANNEL_TRAFFIC_5MIN_SQL),
    "node_traffic_hourly": (batch.node_traffic_hourly, sql.NODE_TRAFFIC_HOURLY_SQL),
    "channel_daily_traffic": (batch.channel_daily_traffic, sql.CHANNEL_DAILY_TRAFFIC_SQL),
    "channel_traffic_share_daily": (batch.channel_traffic_share_daily, sql.CHANNEL_TRAFFIC_SHARE_DAILY_SQL),
    "top_nodes_per_channel_daily": (batch.top_nodes_per_channel_daily, sql.TOP_NODES_PER_CHANNEL_DAILY_SQL),
    "node_bandwidth_bps": (batch.node_bandwidth_bps, sql.NODE_BANDWIDTH_BPS_SQL),
    "channel_peak_bandwidth_daily": (batch.channel_peak_bandwidth_daily, sql.CHANNEL_PEAK_BANDWIDTH_DAILY_SQL),
    "channel_p95_bandwidth": (batch.channel_p95_bandwidth, sql.CHANNEL_P95_BANDWIDTH_SQL),
    "node_missing_buckets": (batch.node_missing_buckets, sql.NODE_MISSING_BUCKETS_SQL),
    "late_partial_buckets": (batch.late_partial_buckets, sql.LATE_PARTIAL_BUCKETS_SQL),
    "epoch_bucket_lines": (batch.epoch_bucket_lines, sql.EPOCH_BUCKET_LINES_SQL),
    "channel_node_counts": (batch.channel_node_counts, sql.CHANNEL_NODE_COUNTS_SQL),
    "unbilled_traffic": (batch.unbilled_traffic, sql.UNBILLED_TRAFFIC_SQL),
    "future_lines": (batch.future_lines, sql.FUTURE_LINES_SQL),
    "late_lines": (batch.late_lines, sql.LATE_LINES_SQL),
    "hot_channels": (batch.hot_channels, sql.HOT_CHANNELS_SQL),
    "channel_name_variants": (batch.channel_name_variants, sql.CHANNEL_NAME_VARIANTS_SQL),
    "traffic_reconciliation": (batch.traffic_reconciliation, sql.TRAFFIC_RECONCILIATION_SQL),
    "split_log_fields": (batch.split_log_fields, sql.SPLIT_LOG_FIELDS_SQL),
    "well_formed_lines": (batch.well_formed_lines, sql.WELL_FORMED_LINES_SQL),
    "parse_access_logs": (batch.parse_access_logs, sql.PARSE_ACCESS_LOGS_SQL),
    "rejected_log_lines": (batch.rejected_log_lines, sql.REJECTED_LOG_LINES_SQL),
    "billable_logs": (batch.billable_logs, sql.BILLABLE_LOGS_SQL),
    "billable_bytes": (batch.billable_bytes, sql.BILLABLE_BYTES_SQL),
    "record_time_buckets": (batch.record_time_buckets, sql.RECORD_TIME_BUCKETS_SQL),
    "record_dates": (batch.record_dates, sql.RECORD_DATES_SQL),
    "bad_number_fields": (batch.bad_number_fields, sql.BAD_NUMBER_FIELDS_SQL),
    "assigned_messages": (batch.assigned_messages, sql.ASSIGNED_MESSAGES_SQL),
    "subscribed_messages": (batch.subscribed_messages, sql.SUBSCRIBED_MESSAGES_SQL),
    "stored_offsets": (batch.stored_offsets, sql.STORED_OFFSETS_SQL),
    "offset_ranges": (batch.offset_ranges, sql.OFFSET_RANGES_SQL),
    "offset_advance": (batch.offset_advance, sql.OFFSET_ADVANCE_SQL),
    "seed_offsets": (batch.seed_offsets, sql.SEED_OFFSETS_SQL),
    "unseeded_partitions": (batch.unseeded_partitions, sql.UNSEEDED_PARTITIONS_SQL),
    "consumer_lag": (batch.consumer_lag, sql.CONSUMER_LAG_SQL),
    "committed_replays": (batch.committed_replays, sql.COMMITTED_REPLAYS_SQL),
    "offset_gaps": (batch.offset_gaps, sql.OFFSET_GAPS_SQL),
    "dedup_messages": (batch.dedup_log_messages, sql.DEDUP_MESSAGES_SQL),
    "duplicate_deliveries": (batch.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    "message_throughput": (batch.message_throughput, sql.MESSAGE_THROUGHPUT_SQL),
    "submit_ids": (batch.submit_ids, sql.SUBMIT_IDS_SQL),
    "traffic_by_submit": (batch.traffic_by_submit, sql.TRAFFIC_BY_SUBMIT_SQL),
    "replayed_batches": (batch.replayed_batches, sql.REPLAYED_BATCHES_SQL),
    "parse_samples": (batch.parse_samples, sql.PARSE_SAMPLES_SQL),
    "rejected_samples": (batch.rejected_samples, sql.REJECTED_SAMPLES_SQL),
    "bandwidth_totals": (batch.bandwidth_totals, sql.BANDWIDTH_TOTALS_SQL),
    "bandwidth_by_location": (batch.bandwidth_by_location, sql.BANDWIDTH_BY_LOCATION_SQL),
    "provider_bandwidth_per_batch": (batch.provider_bandwidth_per_batch, sql.PROVIDER_BANDWIDTH_PER_BATCH_SQL),
    "provider_name_variants": (batch.provider_name_variants, sql.PROVIDER_NAME_VARIANTS_SQL),
    "reject_summary": (batch.reject_summary, sql.REJECT_SUMMARY_SQL),
    "reject_quarantine": (jobs.reject_quarantine, sql.REJECT_QUARANTINE_SQL),
    "customer_log_delivery": (jobs.customer_log_delivery, sql.CUSTOMER_LOG_DELIVERY_SQL),
    "raw_log_archive": (jobs.raw_log_archive, sql.RAW_LOG_ARCHIVE_SQL),
    "traffic_metering_backfill": (jobs.traffic_metering_backfill, sql.TRAFFIC_METERING_BACKFILL_SQL),
    "traffic_history_merge": (jobs.traffic_history_merge, sql.TRAFFIC_HISTORY_MERGE_SQL),
    "channel_traffic_day_over_day": (batch.channel_traffic_day_over_day, sql.CHANNEL_TRAFFIC_DAY_OVER_DAY_SQL),
    "node_traffic_compaction": (jobs.node_traffic_compaction, sql.NODE_TRAFFIC_COMPACTION_SQL),
    "traffic_day_rebuild": (jobs.traffic_day_rebuild, sql.TRAFFIC_DAY_REBUILD_SQL),
    "cache_hit_ratio_hourly": (batch.cache_hit_ratio_hourly, sql.CACHE_HIT_RATIO_HOURLY_SQL),
    "status_class_mix": (batch.status_class_mix, sql.STATUS_CLASS_MIX_SQL),
    "channel_content_traffic": (batch.channel_content_traffic, sql.CHANNEL_CONTENT_TRAFFIC_SQL),
    "client_visits": (batch.client_visits, sql.CLIENT_VISITS_SQL),
    "node_response_times_hourly": (batch.node_response_times_hourly, sql.NODE_RESPONSE_TIMES_HOURLY_SQL),
    "stale_after_purge": (batch.stale_after_purge, sql.STALE_AFTER_PURGE_SQL),
    "channel_billing_runs": (jobs.channel_billing_runs, sql.CHANNEL_BILLING_RUNS_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, query = CASES[name]
    assert diff_rows(job(spark, folder), folder, query) == []


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_clients_estimate_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = batch.approx_distinct_clients_per_node(spark, folder)
    assert diff_rows(got, folder, sql.EXACT_DISTINCT_CLIENTS_PER_NODE_SQL, rel=0.05) == []


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_clients_estimate_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert diff_rows(jobs.node_clients_monthly(spark, folder), folder, sql.EXACT_NODE_CLIENTS_MONTHLY_SQL, rel=0.05) == []
