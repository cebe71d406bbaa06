"""Parsing, validation, billing and bucketing rules on made-up log lines."""

from decimal import Decimal

import pytest

from edgemeter.operators import logs, traffic
from lines import BASE, line, messages


def metered_one(spark, value):
    df = messages(spark, [value])
    rows = traffic.node_traffic(traffic.metered(df)).collect()
    return [(r.sp_channel, r.node_tag, r.record_time, r.traffic) for r in rows]


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"segment_type": "2"}, [("ch.example", "node1", "2024-01-01 00:00:00", 107)]),
        ({"segment_type": "3"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"segment_type": "-1"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"segment_type": "0"}, []),
        ({"segment_type": "-"}, []),
        ({"request_method": "HEAD"}, []),
        ({"request_method": "PURGE"}, []),
        ({"request_method": "head"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"status": "502"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"segment_bytes_sent": "-"}, [("ch.example", "node1", "2024-01-01 00:00:00", 0)]),
        ({"msec": "1704067499.999"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"msec": "1704067500.000"}, [("ch.example", "node1", "2024-01-01 00:05:00", 100)]),
        ({"msec": "-"}, [("ch.example", "node1", "1970-01-01 00:00:00", 100)]),
        ({"msec": "-1.5"}, [("ch.example", "node1", "1970-01-01 00:00:00", 100)]),
        ({"msec": "-300.5"}, [("ch.example", "node1", "1969-12-31 23:55:00", 100)]),
        ({"msec": "1.7040672E9"}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
        ({"sp_channel": ""}, [("", "node1", "2024-01-01 00:00:00", 100)]),
        ({"http_user_agent": 'agent "1.0'}, [("ch.example", "node1", "2024-01-01 00:00:00", 100)]),
    ],
)
def test_billing_rules(spark, changes, expected):
    got = metered_one(spark, line(**changes))
    assert [(a, b, c, int(d)) for a, b, c, d in got] == expected


def test_extra_trailing_pipes_are_dropped(spark):
    assert [int(r[3]) for r in metered_one(spark, line() + "||")] == [100]


def reasons(spark, values):
    df = logs.rejected_lines(messages(spark, values))
    return sorted((r.msg_offset, r.reason, r.n_fields) for r in df.collect())


def test_field_count_rejects(spark):
    no_last = line(unknown="")
    short = "|".join(line().split("|")[:38])
    long = line() + "|extra"
    got = reasons(spark, [no_last, short, long, "", None])
    assert got == [
        (0, "field_count", 38),
        (1, "field_count", 38),
        (2, "field_count", 40),
        (3, "field_count", 1),
        (4, "field_count", None),
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"status": "abc"},
        {"status": ""},
        {"status": "1.5"},
        {"status": "2147483648"},
        {"status": " 200"},
        {"upstream_response_time": "0.1, 0.2"},
        {"request_method": "HEAD", "status": "abc"},
        {"msec": "NaN"},
        {"msec": "Infinity"},
        {"msec": "1e400"},
        {"segment_bytes_sent": "9223372036854775808"},
    ],
)
def test_bad_numbers_reject_the_line(spark, changes):
    assert reasons(spark, [line(**changes)]) == [(0, "bad_number", 39)]


@pytest.mark.parametrize(
    "changes",
    [
        {"response_time": " 1.5 "},
        {"response_time": "NaN"},
        {"response_time": "-Infinity"},
        {"response_time": "1e400"},
        {"status": "+200"},
        {"request_length": "-7"},
    ],
)
def test_numbers_java_accepts_are_valid(spark, changes):
    assert reasons(spark, [line(**changes)]) == []


def test_large_byte_counts_sum_exactly(spark):
    big = line(segment_bytes_sent="9223372036854775807")
    df = messages(spark, [big, big])
    (row,) = traffic.node_traffic(traffic.metered(df)).collect()
    assert row.traffic == Decimal("18446744073709551614")


def test_text_fields_keep_dash_and_numbers_become_zero(spark):
    (row,) = logs.parse_logs(messages(spark, [line()])).collect()
    assert row.http_referer == "-"
    assert row.upstream_response_time == 0.0
    assert row.msec_first == 0.0
    assert all(row[c] is not None for c in row.__fields__)


def test_split_law_and_special_values(spark):
    values = ["a|b||", "|a", "", "|||", None, line()]
    got = logs.split_log_fields(messages(spark, values)).orderBy("msg_offset").collect()
    assert [r.fields for r in got[:5]] == [["a", "b"], ["", "a"], [""], [], None]
    assert [r.n_fields for r in got] == [2, 2, 1, 0, None, 39]
    for r, v in zip(got, values):
        if v is not None:
            assert "|".join(r.fields) == v.rstrip("|")


def test_duplicate_landings_count_once_but_resent_lines_twice(spark):
    df = messages(spark, [line(), line()])  # the same line at offsets 0 and 1
    landed_twice = df.unionByName(df.where("msg_offset = 0"))
    (row,) = traffic.node_traffic(traffic.metered(landed_twice)).collect()
    assert int(row.traffic) == 200


def test_base_line_has_every_field():
    assert len(line().split("|")) == len(BASE) == 39


def test_fail_mode_raises_on_a_bad_line(spark):
    df = messages(spark, [line(), line(status="abc")])
    with pytest.raises(logs.RejectedRecord):
        logs.parse_logs(df, on_error="fail")
    assert logs.parse_logs(messages(spark, [line()]), on_error="fail").count() == 1
