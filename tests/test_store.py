"""Exactly-once commit scenarios for the traffic store, on made-up messages.

Each scenario starts with partitions 0 and 1 of ``edge_access`` stored at offset 10.
"""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from edgemeter.operators.offsets import OffsetConflict, advance_offsets
from edgemeter.operators.traffic import merge_partials
from edgemeter.schemas import OFFSETS_SCHEMA
from edgemeter.session import run_folder
from edgemeter.sinks.store import TrafficStore
from edgemeter.streaming.metering import meter_batch, run_backfill
from lines import line, messages

B1 = 1704067210000
B2 = 1704067220000


@pytest.fixture
def store(spark):
    offsets = spark.createDataFrame([("edge_access", 0, 10), ("edge_access", 1, 10)], OFFSETS_SCHEMA)
    return TrafficStore(spark, run_folder(spark, "store-test")).create(offsets)


def offsets_of(store):
    return {r.partition_num: r.from_offset for r in store.offsets().collect()}


def total(store):
    rows = store.traffic().agg(F.sum("traffic")).first()[0]
    return int(rows or 0)


def batch(spark, p0, p1=None, value=None):
    value = value or line()
    df = messages(spark, [value] * (p0[1] - p0[0]), partition=0, start=p0[0])
    if p1:
        df = df.unionByName(messages(spark, [value] * (p1[1] - p1[0]), partition=1, start=p1[0]))
    return df


def test_ranges_become_visible_with_their_offsets(spark, store):
    r = meter_batch(batch(spark, (10, 20), (10, 15)), store, B1)
    assert not r.skipped and r.n_messages == 15
    assert offsets_of(store) == {0: 20, 1: 15}
    assert total(store) == 1500


def test_replayed_batch_changes_nothing(spark, store):
    meter_batch(batch(spark, (10, 20), (10, 15)), store, B1)
    again = meter_batch(batch(spark, (10, 20), (10, 15)), store, B1)
    assert again.skipped
    assert offsets_of(store) == {0: 20, 1: 15}
    assert total(store) == 1500
    assert store.commits().where("attempt is not null").count() == 1


def test_rejected_and_unbilled_lines_still_advance_offsets(spark, store):
    df = messages(spark, ["bad line", line(request_method="HEAD")], partition=0, start=10)
    meter_batch(df, store, B1)
    assert store.traffic().count() == 0
    assert offsets_of(store) == {0: 12, 1: 10}
    assert [r.reason for r in store.rejects().collect()] == ["field_count"]


def test_idle_partition_keeps_its_offset(spark, store):
    meter_batch(batch(spark, (10, 20)), store, B1)
    assert offsets_of(store) == {0: 20, 1: 10}


def test_messages_below_the_stored_offset_are_skipped(spark, store):
    meter_batch(batch(spark, (5, 20)), store, B1)
    assert total(store) == 1000
    assert offsets_of(store) == {0: 20, 1: 10}


def test_gap_before_first_message_raises_without_allow_gaps(spark, store):
    with pytest.raises(OffsetConflict):
        meter_batch(batch(spark, (12, 20)), store, B1, allow_gaps=False)
    assert store.traffic().count() == 0
    assert offsets_of(store) == {0: 10, 1: 10}


def test_range_for_unstored_partition_raises_in_compare_and_set(spark):
    offsets = spark.createDataFrame([("edge_access", 0, 10)], OFFSETS_SCHEMA)
    ranges = spark.createDataFrame(
        [("edge_access", 1, 10, 20, 10)], "topic string, partition_num int, from_offset bigint, until_offset bigint, n_messages bigint"
    )
    with pytest.raises(OffsetConflict):
        advance_offsets(offsets, ranges)


def test_compare_and_set_moves_only_matching_rows(spark):
    offsets = spark.createDataFrame([("edge_access", 0, 10), ("edge_access", 1, 10)], OFFSETS_SCHEMA)
    ranges = spark.createDataFrame(
        [("edge_access", 0, 10, 20, 10)], "topic string, partition_num int, from_offset bigint, until_offset bigint, n_messages bigint"
    )
    got = {r.partition_num: r.from_offset for r in advance_offsets(offsets, ranges).collect()}
    assert got == {0: 20, 1: 10}
    stale = ranges.withColumn("from_offset", F.lit(9).cast("bigint"))
    with pytest.raises(OffsetConflict):
        advance_offsets(offsets, stale)


def test_rival_commit_before_publish_fails_the_batch(spark, store):
    rows = spark.createDataFrame([], "submit_id bigint, sp_channel string, node_tag string, record_time string, traffic decimal(38,0)")
    stale = [Row(topic="edge_access", partition_num=1, from_offset=10, until_offset=15)]
    meter_batch(batch(spark, (10, 11), (10, 12)), store, B1)  # a rival moved partition 1 to 12
    with pytest.raises(OffsetConflict):
        store.commit(rows, None, stale, 1)
    assert offsets_of(store) == {0: 11, 1: 12}
    assert total(store) == 300


def test_crash_between_staging_and_publish_is_invisible_and_retry_counts_once(spark, store):
    staged = spark.createDataFrame(
        [(1, "ch.example", "node1", "2024-01-01 00:00:00", 100, "crashed-attempt")],
        "submit_id bigint, sp_channel string, node_tag string, record_time string, traffic int, attempt string",
    ).withColumn("traffic", F.col("traffic").cast("decimal(38,0)"))
    staged.write.mode("append").partitionBy("attempt").parquet(store.staged_path)
    assert store.traffic().count() == 0
    meter_batch(batch(spark, (10, 11)), store, B1)
    assert total(store) == 100


def test_late_line_adds_a_second_partial_row(spark, store):
    meter_batch(batch(spark, (10, 11)), store, B1)
    meter_batch(batch(spark, (11, 12)), store, B2)
    assert store.traffic().count() == 2
    (merged,) = merge_partials(store.traffic()).collect()
    assert int(merged.traffic) == 200 and merged.n_partials == 2


def test_rival_that_publishes_after_the_check_fails_the_batch(spark, store, monkeypatch):
    publish = store._publish

    def late(records, target):
        monkeypatch.undo()
        meter_batch(batch(spark, (10, 13)), TrafficStore(spark, store.root), B2)
        return publish(records, target)

    monkeypatch.setattr(store, "_publish", late)
    with pytest.raises(OffsetConflict):
        meter_batch(batch(spark, (10, 13)), store, B1)
    assert total(store) == 300
    assert offsets_of(store) == {0: 13, 1: 10}


def test_one_record_holds_the_whole_offset_table(spark, store, monkeypatch):
    meter_batch(batch(spark, (12, 14)), store, B1)  # offsets 10 and 11 have not arrived
    for start in (14, 15, 16):
        meter_batch(batch(spark, (start, start + 1), (start - 4, start - 3)), store, B2)
    assert store._last() == 4
    assert {r.partition_num: r.from_offset for r in store._table(2).collect()} == {0: 15, 1: 11}
    assert offsets_of(store) == {0: 17, 1: 13}
    assert total(store) == 800
    meter_batch(batch(spark, (12, 14)), store, B2)  # a replay of offsets that did arrive
    with pytest.raises(OffsetConflict):
        meter_batch(batch(spark, (10, 11)), store, B2)
    assert total(store) == 800


def test_a_batch_of_new_messages_never_reads_the_gaps(spark, store, monkeypatch):
    meter_batch(batch(spark, (12, 14)), store, B1)
    monkeypatch.setattr(TrafficStore, "gaps", None)
    meter_batch(batch(spark, (16, 17)), store, B2)
    assert offsets_of(store) == {0: 17, 1: 10}


def test_a_store_is_created_once(spark, store):
    with pytest.raises(FileExistsError):
        store.create(store.offsets())
    with pytest.raises(FileNotFoundError):
        TrafficStore(spark, run_folder(spark, "no-store")).offsets()


def test_a_backlog_of_many_batches_takes_no_more_jobs_than_one_batch(spark, store):
    backlog = batch(spark, (12, 42), (10, 15)).unionByName(messages(spark, ["bad line"], partition=1, start=15))
    jobs = {}
    for cap in (30, 1):
        own = TrafficStore(spark, run_folder(spark, "backlog-test")).create(store.offsets())
        spark.sparkContext.setJobGroup(own.root, "catch-up")
        report = run_backfill(spark, backlog, own, cap, f"{own.root}/planned", B1).orderBy("batch_no").collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs[cap] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(own.root))
        assert total(own) == 3500 and offsets_of(own) == {0: 42, 1: 16}
        assert [r.reason for r in own.rejects().collect()] == ["field_count"]
    assert jobs[1] <= jobs[30] + 10
    assert [tuple(r) for r in report] == [(k, 1 + (k <= 6), 1) for k in range(1, 31)]
    assert {r.partition_num: r.from_offset for r in own._table(3).collect()} == {0: 15, 1: 13}
    assert [tuple(r) for r in own.gaps().collect()] == [("edge_access", 0, 10, 12)]


def test_each_batch_of_a_series_becomes_visible_with_its_own_record(spark, store, monkeypatch):
    mover = store._mover

    def rival():
        move = mover()
        return lambda pending, target: not target.endswith("n=3") and move(pending, target)

    monkeypatch.setattr(store, "_mover", rival)
    with pytest.raises(OffsetConflict):
        run_backfill(spark, batch(spark, (10, 14)), store, 1, f"{store.root}/planned", B1)
    assert total(store) == 200 and offsets_of(store) == {0: 12, 1: 10}
