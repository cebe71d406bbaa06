"""Record layouts shared by every job.

The access-log line is a fixed, positional, pipe-delimited record of 39 fields.
The tuple below lists every field in line order with its storage type; the
numeric positions are the ones validated and typed by the log parser.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 access-log fields in line order (position 0 first) with their types.
LOG_FIELDS: tuple[tuple[str, str], ...] = (
    ("http_x_session_id", "string"),
    ("sp_channel", "string"),
    ("msec", "double"),
    ("request_method", "string"),
    ("request_uri", "string"),
    ("status", "int"),
    ("response_time", "double"),
    ("response_header_length", "int"),
    ("segment_bytes_sent", "bigint"),
    ("is_hit", "string"),
    ("remote_port", "int"),
    ("remote_addr", "string"),
    ("device_id", "string"),
    ("device_node", "string"),
    ("http_referer", "string"),
    ("upstream_response_time", "double"),
    ("request_length", "int"),
    ("http_user_agent", "string"),
    ("host", "string"),
    ("upstream_connect_time", "double"),
    ("scheme", "string"),
    ("duration", "double"),
    ("remote_user", "string"),
    ("server_addr", "string"),
    ("server_port", "string"),
    ("msec_first", "double"),
    ("bytes_sent", "bigint"),
    ("segment_type", "int"),
    ("upstream_addr", "string"),
    ("status_auth", "string"),
    ("http_range", "string"),
    ("server_protocol", "string"),
    ("body_bytes_sent", "bigint"),
    ("request_time", "double"),
    ("ant_auth_info", "string"),
    ("content_type", "string"),
    ("cache_control", "string"),
    ("ant_log_append", "string"),
    ("unknown", "string"),
)

N_LOG_FIELDS = len(LOG_FIELDS)
LOG_FIELD_NAMES = tuple(name for name, _ in LOG_FIELDS)
NUMERIC_POSITIONS = tuple(i for i, (_, t) in enumerate(LOG_FIELDS) if t != "string")

# Envelope columns every landed message carries ahead of the parsed fields.
ENVELOPE = ("topic", "partition_num", "msg_offset", "batch_ms")
MESSAGE_KEY = ("topic", "partition_num", "msg_offset")
TRAFFIC_KEY = ("sp_channel", "node_tag", "record_time")

LOG_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("batch_ms", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SAMPLE_MESSAGES_SCHEMA = T.StructType(
    [f for f in LOG_MESSAGES_SCHEMA.fields if f.name != "msg_key"]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
    ]
)

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("submit_id", T.LongType()),
        T.StructField("sp_channel", T.StringType()),
        T.StructField("node_tag", T.StringType()),
        T.StructField("record_time", T.StringType()),
        T.StructField("traffic", T.DecimalType(38, 0)),
    ]
)

# Topic names the metering jobs read by default.
LOG_TOPIC = "edge_access"
SAMPLE_TOPIC = "bw_samples"
