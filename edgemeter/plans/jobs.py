"""Named jobs that write: archive, dead letters, republishing, backfills and compaction.

Each job takes ``(spark, folder)`` like the batch jobs, writes below a fresh
run folder under ``spark.checkpoint.dir`` and returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.operators import logs, samples, service
from edgemeter.operators.traffic import merge_partials, metered, node_traffic_partials, stamp_batch
from edgemeter.plans import batch
from edgemeter.schemas import LOG_TOPIC, MESSAGE_KEY
from edgemeter.session import run_folder
from edgemeter.sinks import tables
from edgemeter.sinks.delivery import deliver
from edgemeter.sinks.store import TrafficStore
from edgemeter.sinks.tables import append_traffic, archive_logs, publish_messages, upsert_totals, write_dead_letters
from edgemeter.streaming.metering import meter_batch, run_backfill


def raw_log_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive every valid access-log record, typed, partitioned by record date."""
    records = logs.with_record_date(batch.parse_access_logs(spark, folder)).drop("record_time")
    return archive_logs(spark, records, target or run_folder(spark, "raw_log_archive"))


def archive_partition_stats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive the access-log records and measure each day's partition, to size the archive."""
    return tables.archive_partition_stats(raw_log_archive(spark, folder, target))


def customer_log_delivery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Deliver every valid line to its channel's hourly set, in time order; return the manifest."""
    return deliver(batch.log_topic_messages(spark, folder), target or run_folder(spark, "customer_log_delivery"))


def reject_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every unparseable log line and sample to one dead-letter table; return its rows."""
    target = target or run_folder(spark, "reject_quarantine")
    write_dead_letters(batch.rejected_messages(spark, folder), target)
    return spark.read.parquet(target).select(
        *MESSAGE_KEY, "batch_ms", "value", "reason", "n_fields"
    )


def sample_republish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Re-encode valid samples as keyless JSON messages into a folder sink; return what was written."""
    target = target or run_folder(spark, "sample_republish")
    publish_messages(samples.republish_samples(batch.valid_samples(spark, folder)), target)
    return spark.read.parquet(target)


def _new_store(spark: SparkSession, folder: str, name: str) -> TrafficStore:
    return TrafficStore(spark, run_folder(spark, name)).create(batch.stored_offsets_table(spark, folder))


def default_batch_ms(spark: SparkSession, folder: str) -> int:
    """The batch time after the last landed one: the next 10-second tick."""
    last = batch.log_messages(spark, folder).agg(F.max("batch_ms")).first()[0] or 0
    return int(last) + 10_000


def traffic_metering_backfill(spark: SparkSession, folder: str, batch_ms: int | None = None) -> DataFrame:
    """Meter all readable messages as one batch and commit rows and offsets together.

    Returns the committed rows. A second run over the same store finds every
    message below the stored offsets and commits nothing.
    """
    store = _new_store(spark, folder, "traffic_metering_backfill")
    b = batch_ms if batch_ms is not None else default_batch_ms(spark, folder)
    meter_batch(batch.log_messages(spark, folder), store, b, LOG_TOPIC)
    return store.traffic()


def traffic_backfill_batches(spark: SparkSession, folder: str, cap: int = 500) -> DataFrame:
    """Catch up the backlog in batches of at most ``cap`` messages per partition; one row per batch."""
    store = _new_store(spark, folder, "traffic_backfill_batches")
    return run_backfill(
        spark,
        batch.log_messages(spark, folder),
        store,
        cap,
        f"{store.root}/planned",
        default_batch_ms(spark, folder),
    )


def node_traffic_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the stored partials, day by day, as one row per key, to keep the traffic table small."""
    return tables.compact_traffic(batch.node_traffic_table(spark, folder), target or run_folder(spark, "node_traffic_compaction"))


def traffic_day_rebuild(spark: SparkSession, folder: str, day: str = "2026-03-02", target: str | None = None) -> DataFrame:
    """Recount the traffic of ``day`` from its committed messages into ``target``; return the merged table with it.

    Repairs a day whose traffic was lost or counted twice. The recount takes the place of the day's stored rows;
    other days and the offsets stay as they are.
    """
    target = target or run_folder(spark, "traffic_day_rebuild")
    of_day = F.coalesce(F.substring("record_time", 1, 10) == day, F.lit(False))
    stamp_batch(batch.committed_traffic(spark, folder), default_batch_ms(spark, folder)).where(of_day).write.parquet(target)
    stored = batch.node_traffic_table(spark, folder)
    return merge_partials(stored.where(~of_day).unionByName(spark.read.schema(stored.schema).parquet(target))).drop("n_partials")


def traffic_append(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the partials of readable messages to a copy of the stored traffic table; return the table."""
    target = target or run_folder(spark, "traffic_append")
    batch.node_traffic_table(spark, folder).write.parquet(target)
    append_traffic(spark, batch.node_traffic_partials(spark, folder), target)
    return spark.read.parquet(target)


def traffic_history_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert stored partials, then the new partials of readable messages, into a compacted totals table."""
    target = target or run_folder(spark, "traffic_totals")
    upsert_totals(spark, batch.node_traffic_table(spark, folder), target)
    new = node_traffic_partials(metered(batch.readable(spark, folder)))
    return upsert_totals(spark, new, target)


def node_clients_monthly(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the clients of all readable lines to the stored daily summaries; estimate clients per node and month from these."""
    target = target or run_folder(spark, "node_clients")
    lines = logs.parse_logs(batch.readable(spark, folder)).select("device_node", "msec", "remote_addr")
    return service.clients_per_month(tables.add_client_sketches(service.client_sketches(lines), target))


def channel_billing_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bill every day's committed traffic once; return all bills. A run that is already stored is left as it is."""
    rows = batch.node_traffic_table(spark, folder).unionByName(batch.node_traffic_partials(spark, folder))
    return tables.store_bills(service.billing_runs(rows), target or run_folder(spark, "channel_bills"))
