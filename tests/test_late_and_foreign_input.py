"""Messages as Kafka delivers them, late messages, odd times and invalid JSON, all made up."""

import pytest
from pyspark.sql import functions as F

from edgemeter.functions.buckets import record_time
from edgemeter.functions.ids import batch_ms_of, sequence_of
from edgemeter.operators import samples
from edgemeter.operators.offsets import OffsetConflict
from edgemeter.schemas import OFFSETS_SCHEMA
from edgemeter.session import run_folder
from edgemeter.sinks.store import TrafficStore
from edgemeter.streaming.bandwidth import run_bandwidth_stream
from edgemeter.streaming.metering import meter_batch, run_traffic_stream
from lines import line, messages

KAFKA = "topic string, partition_num int, msg_offset long, msg_key string, msg_ts timestamp, value string"


def kafka_stream(spark, topic, values):
    """A file stream with exactly the columns of the Kafka reader."""
    path = run_folder(spark, "kafka-like")
    rows = [(topic, 0, i, None, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, KAFKA).write.parquet(path)
    return spark.readStream.schema(KAFKA).parquet(path)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def new_store(spark):
    offsets = spark.createDataFrame([("edge_access", 0, 0)], OFFSETS_SCHEMA)
    return TrafficStore(spark, run_folder(spark, "late-test")).create(offsets)


def test_metering_stream_takes_kafka_messages(spark):
    store = new_store(spark)
    stream = kafka_stream(spark, "edge_access", [line(), "broken", line()])
    finish(run_traffic_stream(stream, store, run_folder(spark, "cp"), trigger={"availableNow": True}))
    assert [int(r.traffic) for r in store.traffic().collect()] == [200]
    assert [(r.msg_offset, r.batch_ms > 0) for r in store.rejects().collect()] == [(1, True)]


def test_bandwidth_stream_takes_kafka_messages(spark):
    stream = kafka_stream(spark, "bw_samples", ['{"uuid":"u","bandwidth":1}', '{"uuid":"u","bandwidth":2}', "broken"])
    report, rejects = run_folder(spark, "report"), run_folder(spark, "rejects")
    finish(run_bandwidth_stream(stream, report, rejects, run_folder(spark, "cp"), trigger={"availableNow": True}))
    assert [r.bandwidth for r in spark.read.parquet(report).collect()] == [3.0]
    assert spark.read.parquet(rejects).count() == 1


def test_sample_delivered_again_in_a_later_batch_counts_once(spark):
    """Made-up samples: offset 1 comes again with the second arrival, after a restart."""
    landing, report, rejects, checkpoint = (run_folder(spark, name) for name in ("landing", "report", "rejects", "cp"))
    for offsets in ([0, 1, 1], [1, 2]):
        rows = [("bw_samples", 0, i, None, None, f'{{"uuid":"u","bandwidth":{10**i}}}') for i in offsets]
        spark.createDataFrame(rows, KAFKA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(KAFKA).parquet(landing)
        finish(run_bandwidth_stream(stream, report, rejects, checkpoint, trigger={"availableNow": True}))
    assert sorted(r.bandwidth for r in spark.read.parquet(report).collect()) == [11.0, 100.0]


def test_late_message_of_a_committed_gap_fails(spark):
    store = new_store(spark)
    meter_batch(messages(spark, [line()] * 5, start=5), store, 1704067210000)
    with pytest.raises(OffsetConflict, match="after its range"):
        meter_batch(messages(spark, [line()] * 5, start=0), store, 1704067220000)
    meter_batch(messages(spark, [line()], start=12), store, 1704067230000)  # offsets 10 and 11 never existed
    assert int(store.traffic().agg(F.sum("traffic")).first()[0]) == 600


def test_times_that_no_date_can_name_count_as_missing(spark):
    times = [1704067200.0, 1704067200000.0, 1704067200000000000.0, 1e300, -1e300, -1.5, None]
    got = spark.createDataFrame([(t,) for t in times], "msec double").select(record_time(F.col("msec"))).collect()
    epoch = "1970-01-01 00:00:00"
    assert [r[0] for r in got] == ["2024-01-01 00:00:00", epoch, epoch, epoch, epoch, epoch, None]


@pytest.mark.parametrize(
    "value", ['{"bandwidth":1}xyz', '{"bandwidth":1}}', '{"bandwidth":1}]', '{"bandwidth":1}{"bandwidth":2}', "{'bandwidth':1}", '{"bandwidth":1e400}', "[1]", "null", ""]
)
def test_text_that_is_no_valid_sample_is_rejected(spark, value):
    df = spark.createDataFrame([(value,), (' {"bandwidth":1} ',)], "value string")
    assert [r.value for r in samples.rejected_samples(df).collect()] == [value]


def test_submit_id_decodes(spark):
    ids = spark.createDataFrame([(((1704067210000 - 1288834974657) << 17) + 1 + s,) for s in (0, 131071)], "id long")
    rows = ids.select(batch_ms_of(F.col("id")), sequence_of(F.col("id"))).collect()
    assert [tuple(r) for r in rows] == [(1704067210000, 0), (1704067210000, 131071)]
