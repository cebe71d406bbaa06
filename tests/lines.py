"""Builders for made-up access-log lines and message envelopes used by the tests."""

from __future__ import annotations

from edgemeter.schemas import LOG_FIELD_NAMES, LOG_MESSAGES_SCHEMA

# A made-up valid line: every field filled, bucket 2024-01-01 00:00:00, 100 billable bytes.
BASE = {name: "-" for name in LOG_FIELD_NAMES}
BASE.update(
    {
        "http_x_session_id": "s1",
        "sp_channel": "ch.example",
        "msec": "1704067200.000",
        "request_method": "GET",
        "request_uri": "/a",
        "status": "200",
        "response_time": "0.25",
        "response_header_length": "310",
        "segment_bytes_sent": "100",
        "is_hit": "HIT",
        "remote_port": "40000",
        "remote_addr": "192.0.2.1",
        "device_id": "dev1",
        "device_node": "node1",
        "request_length": "7",
        "http_user_agent": "agent 1.0",
        "segment_type": "1",
        "unknown": "x",
    }
)


def line(**changes: str) -> str:
    fields = dict(BASE)
    fields.update(changes)
    return "|".join(fields[name] for name in LOG_FIELD_NAMES)


def messages(spark, values, partition=0, start=0, batch_ms=1704067210000, topic="edge_access"):
    rows = [
        (topic, partition, start + i, None, None, batch_ms, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LOG_MESSAGES_SCHEMA)
