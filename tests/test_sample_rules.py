"""Sample JSON parsing, totals, rendering and submit ids on made-up messages."""

import json

from pyspark.sql import functions as F

from edgemeter.functions.ids import batch_ms_of, sequence_of, submit_id, submit_id_value
from edgemeter.operators import samples
from edgemeter.schemas import SAMPLE_MESSAGES_SCHEMA


def sample_df(spark, values):
    rows = [("bw_samples", 0, i, None, 1704067260000, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SAMPLE_MESSAGES_SCHEMA)


def test_json_cases(spark):
    values = [
        '{"uuid":"u1","sp":"a","bandwidth":1.5,"location":[0,0]}',
        '{"location": [0, 0], "bandwidth": 2.5, "sp": "a", "uuid": "u1"}',
        '{"uuid":7,"sp":"a","bandwidth":"12.5","location":[1,2],"extra":true}',
        '{"uuid":"u2","bandwidth":3,"location":[1,2]}',
    ]
    parsed = samples.parse_samples(sample_df(spark, values)).orderBy("msg_offset").collect()
    assert [(r.uuid, r.sp, r.bandwidth, r.location) for r in parsed] == [
        ("u1", "a", 1.5, "[0,0]"),
        ("u1", "a", 2.5, "[0,0]"),
        ("7", "a", 12.5, "[1,2]"),
        ("u2", None, 3.0, "[1,2]"),
    ]
    totals = samples.bandwidth_totals(samples.parse_samples(sample_df(spark, values)))
    rows = {(r.uuid, r.sp, r.location): (r.bandwidth, r.n_samples) for r in totals.collect()}
    assert rows[("u1", "a", "[0,0]")] == (4.0, 2)


def test_rejected_samples(spark):
    values = ['{"uuid":"u1"}', '{"uuid":"u1","bandwidth":null}', '{"bandwidth":"abc"}', "{bad", "[1]", "null", "", None]
    got = samples.rejected_samples(sample_df(spark, values)).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == ["bad_number"] * 3 + ["bad_json"] * 5


def test_json_lines_omit_null_keys_and_read_back(spark):
    values = ['{"uuid":"u2","bandwidth":3,"location":[1,2]}', '{"uuid":"u1","sp":"b","bandwidth":0.1}']
    totals = samples.bandwidth_totals(samples.parse_samples(sample_df(spark, values)))
    lines = {r.uuid: r.value for r in samples.to_json_lines(totals).collect()}
    assert lines["u2"] == '{"uuid":"u2","bandwidth":3.0,"location":"[1,2]"}'
    assert list(json.loads(lines["u1"])) == ["uuid", "sp", "bandwidth"]


def test_republished_messages_parse_back(spark):
    values = [
        '{"uuid":"u1","sp":"a","bandwidth":1.25,"location":[3, 17]}',
        '{"uuid":"u2","bandwidth":2,"location":"x\\"y"}',
        '{"uuid":"u3","sp":"c","bandwidth":4}',
    ]
    parsed = samples.parse_samples(sample_df(spark, values))
    out = samples.republish_samples(parsed)
    again = samples.parse_samples(out.withColumn("batch_ms", F.lit(0).cast("bigint")))
    cols = ["uuid", "sp", "bandwidth", "location"]
    assert sorted(again.select(cols).collect()) == sorted(parsed.select(cols).collect())
    first = json.loads(out.where("msg_offset = 0").first().value)
    assert first["location"] == [3, 17]


def test_submit_ids(spark):
    assert submit_id_value(1704067200000) == 54425318240157697
    assert submit_id_value(1704067210000) == 54425319550877697
    df = spark.createDataFrame([(1704067200000,), (1704067210000,)], "batch_ms bigint")
    ids = df.select(submit_id(F.col("batch_ms")).alias("id")).withColumn("back", batch_ms_of(F.col("id")))
    got = ids.withColumn("seq", sequence_of(F.col("id"))).orderBy("id").collect()
    assert [(r.id, r.back, r.seq) for r in got] == [
        (54425318240157697, 1704067200000, 0),
        (54425319550877697, 1704067210000, 0),
    ]
