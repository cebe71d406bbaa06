"""Properties over generated (made-up) log lines and batchings."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgemeter.operators import logs, offsets, traffic
from lines import line, messages

FIELD_TEXT = st.text(alphabet=string.ascii_letters + string.digits + " .-+|", max_size=6)
NUMERIC = st.sampled_from(["-", "0", "12", "+3", "-4", " 5", "1.5", "abc", "", "2147483648", "NaN", "1e3"])

LINES = st.one_of(
    st.builds(
        lambda status, seg, method, typ, ms: line(
            status=status, segment_bytes_sent=seg, request_method=method, segment_type=typ, msec=ms
        ),
        NUMERIC,
        NUMERIC,
        st.sampled_from(["GET", "HEAD", "head", "PURGE", "-"]),
        st.sampled_from(["0", "1", "2", "-", "3"]),
        st.sampled_from(["1704067200.5", "-", "-1.5", "1.7E9", "NaN"]),
    ),
    st.lists(FIELD_TEXT, max_size=45).map("|".join),
    st.none(),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(LINES, min_size=1, max_size=40))
def test_parsed_plus_rejected_is_every_message(spark, values):
    df = messages(spark, values)
    parsed = {r.msg_offset for r in logs.parse_logs(df).select("msg_offset").collect()}
    rejected = {r.msg_offset for r in logs.rejected_lines(df).select("msg_offset").collect()}
    assert parsed.isdisjoint(rejected)
    assert parsed | rejected == set(range(len(values)))


@SETTINGS
@given(st.lists(LINES, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_partials_over_any_batching_merge_to_the_total(spark, values, n_batches):
    df = messages(spark, values).withColumn("batch_ms", (F.col("msg_offset") % n_batches) * 10000 + 1704067200000)
    lines = traffic.metered(df)
    merged = traffic.merge_partials(traffic.node_traffic_partials(lines)).drop("n_partials")
    whole = traffic.node_traffic(lines)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(min_value=0, max_value=1), st.integers(min_value=0, max_value=60)), min_size=1, max_size=40),
    st.sampled_from([1, 3, 8, 1 << 20]),
)
def test_gaps_tile_each_partition_span_for_any_block_size(spark, present, block):
    rows = spark.createDataFrame([("t", p, o) for p, o in present], "topic string, partition_num int, msg_offset bigint")
    gaps = offsets.offset_gaps(rows, block=block).collect()
    for part in {p for p, _ in present}:
        offs = {o for p, o in present if p == part}
        mine = [g for g in gaps if g.partition_num == part]
        missing = [o for g in mine for o in range(g.gap_start, g.gap_end)]
        assert len(missing) == len(set(missing))
        assert set(missing) == set(range(min(offs), max(offs) + 1)) - offs
        assert all(g.n_missing == g.gap_end - g.gap_start for g in mine)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(min_value=0, max_value=30), st.sampled_from(["a", "b", None])), min_size=1, max_size=40),
    st.sampled_from([1, 2, 5, 1 << 20]),
)
def test_duplicate_deliveries_match_brute_force(spark, landed, block):
    from edgemeter.operators.audit import duplicate_deliveries

    # Copies of one offset carry the same value: the first value drawn for it.
    value_of = {}
    for o, v in landed:
        value_of.setdefault(o, v)
    rows = [("t", 0, o, None, None, 0, value_of[o]) for o, _ in landed]
    df = spark.createDataFrame(rows, "topic string, partition_num int, msg_offset bigint, msg_key string, msg_ts timestamp, batch_ms bigint, value string")
    got = duplicate_deliveries(df, block=block).collect()
    counts = {}
    for o, _ in landed:
        counts[o] = counts.get(o, 0) + 1
    ordered = sorted(counts)
    twice = sum(1 for o in ordered if counts[o] > 1)
    extra = sum(counts[o] - 1 for o in ordered)
    resent = sum(
        1 for prev, o in zip(ordered, ordered[1:]) if value_of[o] is not None and value_of[o] == value_of[prev]
    )
    if twice == 0 and resent == 0:
        assert got == []
    else:
        (row,) = got
        assert (row.n_landed_twice, row.n_extra_rows, row.n_resent) == (twice, extra, resent)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(min_value=0, max_value=2), st.integers(min_value=0, max_value=40)), min_size=1, max_size=40),
    st.integers(min_value=1, max_value=6),
    st.sampled_from([1, 4, 1 << 20]),
)
def test_capped_batches_number_offsets_in_order(spark, landed, cap, block):
    from edgemeter.schemas import OFFSETS_SCHEMA
    from edgemeter.streaming.metering import capped_batches

    df = spark.createDataFrame(
        [("edge_access", p, o, None, None, 0, "x") for p, o in landed],
        "topic string, partition_num int, msg_offset bigint, msg_key string, msg_ts timestamp, batch_ms bigint, value string",
    )
    stored = spark.createDataFrame([("edge_access", 0, 5), ("edge_access", 1, 0)], OFFSETS_SCHEMA)
    got = {(r.partition_num, r.msg_offset): r.batch_no for r in capped_batches(df, stored, cap, block=block).collect()}
    expected = {}
    for part, start in ((0, 5), (1, 0)):
        offs = sorted({o for p, o in landed if p == part and o >= start})
        for rank, o in enumerate(offs):
            expected[(part, o)] = rank // cap + 1
    assert got == expected


def test_approximate_p95_lies_within_the_rank_window(spark, data_dir):
    import os

    from edgemeter.operators.traffic import _daily_rates, channel_p95_bandwidth_approx
    from edgemeter.plans import batch

    channel_rows = batch.channel_traffic_5min(spark, os.path.join(data_dir, "sf0.01")).persist()
    exact = {(r.sp_channel, r.record_date): r.rates for r in _daily_rates(channel_rows).collect()}
    approx = channel_p95_bandwidth_approx(channel_rows).collect()
    assert {(r.sp_channel, r.record_date) for r in approx} == set(exact)
    for r in approx:
        rates = exact[(r.sp_channel, r.record_date)]
        assert len(rates) == 288
        assert rates[270] <= r.p95_bps <= rates[276]
