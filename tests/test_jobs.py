"""Jobs that write: idempotent archive, capped catch-up, dead letters, republishing, streams."""

import os

import pytest
from pyspark.sql import functions as F

from edgemeter.operators.traffic import merge_partials
from edgemeter.plans import batch, jobs
from edgemeter.schemas import LOG_MESSAGES_SCHEMA, OFFSETS_SCHEMA
from edgemeter.session import run_folder
from edgemeter.sinks.store import TrafficStore
from edgemeter.streaming.metering import run_traffic_stream
from lines import line, messages


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_rerun_adds_nothing(spark, folder):
    target = run_folder(spark, "archive-test")
    first = jobs.raw_log_archive(spark, folder, target).count()
    again = jobs.raw_log_archive(spark, folder, target)
    assert again.count() == first == batch.parse_access_logs(spark, folder).count()
    assert again.select("record_date").distinct().count() >= 1


def test_archive_stats_cover_all_rows_and_files(spark, folder):
    stats = jobs.archive_partition_stats(spark, folder).collect()
    assert sum(r.n_rows for r in stats) == batch.parse_access_logs(spark, folder).count()
    assert len({r.record_date for r in stats}) == len(stats) and all(r.n_bytes > 0 for r in stats)


def test_submit_ids_decode_to_batch_time_and_sequence(spark):
    from edgemeter.functions.ids import submit_id_value
    from edgemeter.operators.audit import submit_id_decode

    ids = spark.createDataFrame([(submit_id_value(1704067210123, 5),), (1,)], "submit_id bigint")
    got = submit_id_decode(ids).withColumn("batch_time", F.unix_millis("batch_time")).orderBy("submit_id").collect()
    assert [(r.batch_ms, r.seq, r.batch_time) for r in got] == [(1288834974657, 0, 1288834974657), (1704067210123, 5, 1704067210123)]


def test_capped_catch_up_merges_to_the_flagship(spark, folder):
    report = jobs.traffic_backfill_batches(spark, folder, cap=40).orderBy("batch_no").collect()
    readable = batch.assigned_messages(spark, folder)
    per_partition = readable.groupBy("partition_num").count().collect()
    assert len(report) == max(-(-r["count"] // 40) for r in per_partition)
    assert sum(r.n_messages for r in report) == readable.count()


def test_capped_catch_up_rows_equal_the_flagship(spark, folder):
    store = TrafficStore(spark, run_folder(spark, "catch-up-test")).create(batch.stored_offsets_table(spark, folder))
    from edgemeter.streaming.metering import run_backfill

    run_backfill(spark, batch.log_messages(spark, folder), store, 25, f"{store.root}/planned", 1772409600000)
    merged = merge_partials(store.traffic()).drop("n_partials")
    assert same_rows(merged, batch.node_traffic_5min(spark, folder))
    assert same_rows(store.offsets(), batch.offset_advance(spark, folder))


def test_backfill_twice_is_a_no_op(spark, folder):
    store = TrafficStore(spark, run_folder(spark, "backfill-twice")).create(batch.stored_offsets_table(spark, folder))
    from edgemeter.streaming.metering import meter_batch

    first = meter_batch(batch.log_messages(spark, folder), store, 1772409600000)
    second = meter_batch(batch.log_messages(spark, folder), store, 1772409610000)
    assert not first.skipped and second.skipped
    assert store.commits().select("attempt").distinct().count() == 1


def test_quarantine_holds_every_reject_once(spark, folder):
    q = jobs.reject_quarantine(spark, folder)
    assert q.count() == q.select("topic", "partition_num", "msg_offset").distinct().count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"field_count", "bad_number", "bad_json"}


def test_republished_samples_parse_back(spark, folder):
    from edgemeter.operators.samples import parse_samples

    out = jobs.sample_republish(spark, folder).withColumn("batch_ms", F.lit(0).cast("bigint"))
    cols = ["topic", "partition_num", "msg_offset", "uuid", "sp", "bandwidth", "location"]
    assert same_rows(parse_samples(out).select(cols), batch.parse_samples(spark, folder).select(cols))


def test_stream_with_restart_and_lost_checkpoint_counts_once(spark):
    store = TrafficStore(spark, run_folder(spark, "stream-test")).create(
        spark.createDataFrame([("edge_access", 0, 0), ("edge_access", 1, 0)], OFFSETS_SCHEMA)
    )
    landing = f"{store.root}/landing"

    def arrive(start, n, batch_ms):
        df = messages(spark, [line()] * n, partition=0, start=start, batch_ms=batch_ms).unionByName(
            messages(spark, [line(device_node="node2")] * n, partition=1, start=start, batch_ms=batch_ms)
        )
        df.coalesce(1).write.mode("append").parquet(landing)

    def run(checkpoint):
        stream = spark.readStream.schema(LOG_MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        q = run_traffic_stream(stream, store, checkpoint, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None

    arrive(0, 3, 1704067210000)
    arrive(3, 2, 1704067220000)
    run(f"{store.root}/cp1")
    arrive(5, 4, 1704067230000)
    run(f"{store.root}/cp1")  # restart on the same checkpoint
    run(f"{store.root}/cp2")  # checkpoint lost: everything is read again, nothing counted twice
    merged = {r.node_tag: int(r.traffic) for r in merge_partials(store.traffic()).collect()}
    assert merged == {"node1": 900, "node2": 900}
    assert {r.partition_num: r.from_offset for r in store.offsets().collect()} == {0: 9, 1: 9}


def test_bandwidth_report_stream_sums_per_batch_and_quarantines(spark):
    from edgemeter.schemas import SAMPLE_MESSAGES_SCHEMA
    from edgemeter.streaming.bandwidth import run_bandwidth_stream

    root = run_folder(spark, "report-test")
    landing = f"{root}/landing"

    def arrive(start, batch_ms, values):
        # Made-up samples for the test.
        rows = [("bw_samples", 0, start + i, None, batch_ms, v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, SAMPLE_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(SAMPLE_MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        q = run_bandwidth_stream(stream, f"{root}/report", f"{root}/rejects", f"{root}/cp", trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None

    sample = '{"uuid":"u1","sp":"a","bandwidth":1.5,"location":[0,0]}'
    arrive(0, 60000, [sample, sample, "{bad"])
    run()
    arrive(3, 120000, [sample])
    run()  # restart: only the new arrival is read
    report = spark.read.parquet(f"{root}/report").collect()
    assert sorted((r.batch_ms, r.bandwidth) for r in report) == [(60000, 3.0), (120000, 1.5)]
    assert all(r.value == '{"uuid":"u1","sp":"a","bandwidth":%s,"location":"[0,0]"}' % r.bandwidth for r in report)
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    assert [(r.msg_offset, r.reason) for r in rejects] == [(2, "bad_json")]
