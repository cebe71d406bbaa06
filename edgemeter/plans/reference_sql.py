"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``log_messages``, ``sample_messages``,
``consumer_offsets``, ``node_traffic``). The tests run them in DuckDB and
compare with the Spark jobs of the same name; they are never on the Spark
execution path. DuckDB lists start at 1.
"""

from __future__ import annotations

from edgemeter.schemas import LOG_FIELDS, N_LOG_FIELDS

_INT = r"[+-]?[0-9]+"
_DOUBLE = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*"
_FINITE = r"[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*"
_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}


def _typed(i: int, name: str, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "string":
        return f"{f} AS {name}"
    if kind in ("int", "bigint"):
        value = f"CASE WHEN regexp_full_match({f}, '{_INT}') THEN TRY_CAST({f} AS {_DUCK_TYPES[kind]}) END"
    elif name == "msec":
        value = (
            f"CASE WHEN regexp_full_match({f}, '{_FINITE}') AND isfinite(TRY_CAST(trim({f}) AS DOUBLE))"
            f" THEN TRY_CAST(trim({f}) AS DOUBLE) END"
        )
    else:
        value = f"CASE WHEN regexp_full_match({f}, '{_DOUBLE}') THEN TRY_CAST(trim({f}) AS DOUBLE) END"
    return f"CASE WHEN {f} = '-' THEN CAST(0 AS {_DUCK_TYPES[kind]}) ELSE {value} END AS {name}"


_TYPED_COLUMNS = ",\n    ".join(_typed(i, n, k) for i, (n, k) in enumerate(LOG_FIELDS))
_NUMERIC_OK = " AND ".join(f"{n} IS NOT NULL" for n, k in LOG_FIELDS if k != "string")
_FIELD_LIST = ", ".join(n for n, _ in LOG_FIELDS)

_SPLIT = """CASE WHEN value IS NULL THEN NULL
       WHEN value <> '' AND rtrim(value, '|') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, '|'), '|') END"""

# Every edge_access offset once.
_TOPIC_MESSAGES = """msgs AS (
  SELECT DISTINCT ON (topic, partition_num, msg_offset) *
  FROM log_messages WHERE topic = 'edge_access')"""

# Readable messages: listed partitions from their stored offset, every offset once.
_READABLE_MESSAGES = """msgs AS (
  SELECT DISTINCT ON (m.topic, m.partition_num, m.msg_offset) m.*
  FROM log_messages m JOIN consumer_offsets o
    ON m.topic = o.topic AND m.partition_num = o.partition_num
  WHERE m.topic = 'edge_access' AND m.msg_offset >= o.from_offset)"""

_PARSE_CTES = f"""split AS (
  SELECT topic, partition_num, msg_offset, batch_ms, value, {_SPLIT} AS f FROM msgs),
typed AS (
  SELECT topic, partition_num, msg_offset, batch_ms, value, len(f) AS n_fields,
    {_TYPED_COLUMNS}
  FROM split),
parsed AS (
  SELECT topic, partition_num, msg_offset, batch_ms, {_FIELD_LIST}
  FROM typed WHERE n_fields = {N_LOG_FIELDS} AND {_NUMERIC_OK}),
timed AS (
  SELECT *, CAST(trunc(msec) AS BIGINT) - CAST(trunc(msec) AS BIGINT) % 300 AS bucket FROM parsed),
dated AS (
  SELECT *, strftime(make_timestamp(bucket * 1000000), '%Y-%m-%d %H:%M:%S') AS record_time FROM timed),
lines AS (
  SELECT *, CAST(segment_bytes_sent AS DECIMAL(38,0))
            + CASE WHEN segment_type = 2 THEN request_length ELSE 0 END AS bytes,
         request_method NOT IN ('HEAD', 'PURGE') AND segment_type <> 0 AS billable
  FROM dated)"""

_READABLE = f"WITH {_READABLE_MESSAGES},\n{_PARSE_CTES}\n"
_TOPIC = f"WITH {_TOPIC_MESSAGES},\n{_PARSE_CTES}\n"

NODE_TRAFFIC_5MIN_SQL = _READABLE + """
SELECT sp_channel, device_node AS node_tag, record_time, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
FROM lines WHERE billable GROUP BY ALL"""

CHANNEL_TRAFFIC_5MIN_SQL = _READABLE + """
SELECT sp_channel, record_time, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic, count(DISTINCT device_node) AS n_nodes
FROM lines WHERE billable GROUP BY ALL"""

NODE_TRAFFIC_HOURLY_SQL = _READABLE + """
SELECT sp_channel, device_node AS node_tag, substr(record_time, 1, 13) || ':00:00' AS hour,
       CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
FROM lines WHERE billable GROUP BY ALL"""

CHANNEL_DAILY_TRAFFIC_SQL = _READABLE + """
SELECT sp_channel, substr(record_time, 1, 10) AS record_date, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic,
       count(*) AS n_lines
FROM lines WHERE billable GROUP BY ALL"""

CHANNEL_TRAFFIC_SHARE_DAILY_SQL = _READABLE + """
, daily AS (
  SELECT substr(record_time, 1, 10) AS record_date, sp_channel, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
  FROM lines WHERE billable GROUP BY ALL)
SELECT record_date, sp_channel, traffic,
       CASE WHEN sum(traffic) OVER (PARTITION BY record_date) <> 0
            THEN CAST(traffic AS DOUBLE) / CAST(sum(traffic) OVER (PARTITION BY record_date) AS DOUBLE) END AS share
FROM daily"""

TOP_NODES_PER_CHANNEL_DAILY_SQL = _READABLE + """
, per_node AS (
  SELECT sp_channel, substr(record_time, 1, 10) AS record_date, device_node AS node_tag,
         CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
  FROM lines WHERE billable GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sp_channel, record_date
                                    ORDER BY traffic DESC, node_tag COLLATE "C" ASC) AS INTEGER) AS rank
  FROM per_node)
SELECT sp_channel, record_date, rank, node_tag, traffic FROM ranked WHERE rank <= 10"""

NODE_TRAFFIC_PARTIALS_SQL = _READABLE + """
SELECT ((batch_ms - 1288834974657) << 17) + 1 AS submit_id, sp_channel, device_node AS node_tag, record_time,
       CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
FROM lines WHERE billable GROUP BY batch_ms, sp_channel, device_node, record_time"""

NODE_BANDWIDTH_BPS_SQL = _READABLE + """
SELECT sp_channel, device_node AS node_tag, record_time, CAST(sum(bytes) AS DOUBLE) * 8.0 / 300.0 AS bps
FROM lines WHERE billable GROUP BY ALL"""

CHANNEL_PEAK_BANDWIDTH_DAILY_SQL = _READABLE + """
, five AS (
  SELECT sp_channel, record_time, sum(bytes) AS traffic FROM lines WHERE billable GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sp_channel, substr(record_time, 1, 10)
                               ORDER BY traffic DESC, record_time ASC) AS rn
  FROM five)
SELECT sp_channel, substr(record_time, 1, 10) AS record_date, CAST(traffic AS DOUBLE) * 8.0 / 300.0 AS peak_bps,
       record_time AS peak_time
FROM ranked WHERE rn = 1"""

CHANNEL_P95_BANDWIDTH_SQL = _READABLE + """
, five AS (
  SELECT sp_channel, substr(record_time, 1, 10) AS record_date, CAST(sum(bytes) AS DOUBLE) * 8.0 / 300.0 AS rate
  FROM lines WHERE billable GROUP BY sp_channel, record_time),
padded AS (
  SELECT sp_channel, record_date, list(rate) || list_resize([]::DOUBLE[], 288 - count(*)::INTEGER, 0.0) AS rates
  FROM five GROUP BY ALL)
SELECT sp_channel, record_date, list_sort(rates)[274] AS p95_bps FROM padded"""

NODE_MISSING_BUCKETS_SQL = _READABLE + """
, active AS (
  SELECT DISTINCT device_node AS node_tag, bucket FROM lines WHERE billable AND bucket > 0),
span AS (SELECT node_tag, min(bucket) AS lo, max(bucket) AS hi FROM active GROUP BY ALL),
every_bucket AS (
  SELECT node_tag, unnest(range(lo + 300, hi, 300)) AS bucket FROM span)
SELECT e.node_tag, strftime(make_timestamp(e.bucket * 1000000), '%Y-%m-%d %H:%M:%S') AS record_time
FROM every_bucket e ANTI JOIN active a ON e.node_tag = a.node_tag AND e.bucket = a.bucket"""

LATE_PARTIAL_BUCKETS_SQL = _READABLE + """
SELECT sp_channel, device_node AS node_tag, record_time, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic,
       count(DISTINCT batch_ms) AS n_batches, min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms
FROM lines WHERE billable GROUP BY ALL HAVING count(DISTINCT batch_ms) > 1"""

EPOCH_BUCKET_LINES_SQL = _READABLE + """
SELECT sp_channel, device_node AS node_tag, count(*) AS n_lines, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
FROM lines WHERE billable AND record_time = '1970-01-01 00:00:00' GROUP BY ALL"""

CHANNEL_NODE_COUNTS_SQL = _READABLE + """
SELECT sp_channel, substr(record_time, 1, 10) AS record_date, count(DISTINCT device_node) AS n_nodes,
       count(*) AS n_lines
FROM lines WHERE billable GROUP BY ALL"""

UNBILLED_TRAFFIC_SQL = _READABLE + """
SELECT sp_channel, CASE WHEN request_method IN ('HEAD', 'PURGE') THEN 'method' ELSE 'segment_type_0' END AS cause,
       count(*) AS n_lines, CAST(sum(bytes) AS DECIMAL(38,0)) AS bytes
FROM lines WHERE NOT billable GROUP BY ALL"""

FUTURE_LINES_SQL = _READABLE + """
SELECT topic, partition_num, msg_offset, device_node, msec, batch_ms, msec - batch_ms / 1000.0 AS ahead_s
FROM lines WHERE msec * 1000 > batch_ms"""

LATE_LINES_SQL = _READABLE + """
SELECT topic, partition_num, msg_offset, record_time, batch_ms, batch_ms // 1000 - (bucket + 300) AS lateness_s
FROM lines WHERE batch_ms > (bucket + 300 + 1800) * 1000"""

CUSTOMER_LOG_DELIVERY_SQL = _TOPIC + """
SELECT sp_channel, substr(record_time, 1, 13) || ':00:00' AS hour, count(*) AS n_lines,
       CAST(sum(strlen(value)) AS BIGINT) AS n_bytes
FROM lines JOIN msgs USING (topic, partition_num, msg_offset) GROUP BY ALL"""

HOT_CHANNELS_SQL = _READABLE + """
, per AS (SELECT sp_channel, count(*) AS n_lines FROM lines GROUP BY ALL)
SELECT sp_channel, n_lines, n_lines / sum(n_lines) OVER () AS share FROM per
QUALIFY n_lines / sum(n_lines) OVER () >= 0.05"""

CHANNEL_NAME_VARIANTS_SQL = _READABLE + """
, per AS (
  SELECT lower(regexp_replace(sp_channel, '^\\s+|\\s+$', '', 'g')) AS norm, sp_channel, count(*) AS n_lines
  FROM lines GROUP BY ALL)
SELECT * FROM per QUALIFY count(*) OVER (PARTITION BY norm) > 1"""

EXACT_DISTINCT_CLIENTS_PER_NODE_SQL = _READABLE + """
SELECT device_node AS node_tag, substr(record_time, 1, 10) AS record_date,
       CAST(count(DISTINCT remote_addr) AS DOUBLE) AS clients
FROM lines GROUP BY ALL"""

PARSE_ACCESS_LOGS_SQL = _TOPIC + """
SELECT * FROM parsed"""

BILLABLE_LOGS_SQL = _TOPIC + """
SELECT * FROM parsed WHERE request_method NOT IN ('HEAD', 'PURGE') AND segment_type <> 0"""

BILLABLE_BYTES_SQL = _TOPIC + """
SELECT topic, partition_num, msg_offset, sp_channel, device_node, segment_type, bytes FROM lines WHERE billable"""

RECORD_TIME_BUCKETS_SQL = _TOPIC + """
SELECT topic, partition_num, msg_offset, msec, record_time FROM lines"""

RECORD_DATES_SQL = _TOPIC + """
SELECT topic, partition_num, msg_offset, record_time, substr(record_time, 1, 10) AS record_date FROM lines"""

REJECTED_LOG_LINES_SQL = _TOPIC + f"""
SELECT topic, partition_num, msg_offset, batch_ms, value,
       CASE WHEN n_fields IS NULL OR n_fields <> {N_LOG_FIELDS} THEN 'field_count' ELSE 'bad_number' END AS reason,
       CAST(n_fields AS INTEGER) AS n_fields
FROM typed WHERE NOT (n_fields = {N_LOG_FIELDS} AND {_NUMERIC_OK}) OR n_fields IS NULL"""

BAD_NUMBER_FIELDS_SQL = _TOPIC + ", failures AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT {i} AS position, '{n}' AS field_name, f[{i + 1}] AS text FROM typed "
    f"JOIN split USING (topic, partition_num, msg_offset) WHERE n_fields = {N_LOG_FIELDS} AND typed.{n} IS NULL"
    for i, (n, k) in enumerate(LOG_FIELDS)
    if k != "string"
) + """)
SELECT position, field_name, count(*) AS n_lines, min(text COLLATE "C") AS example FROM failures GROUP BY ALL"""

SPLIT_LOG_FIELDS_SQL = f"""
SELECT topic, partition_num, msg_offset, batch_ms, {_SPLIT} AS fields,
       CAST(len({_SPLIT}) AS INTEGER) AS n_fields
FROM log_messages"""

WELL_FORMED_LINES_SQL = f"""
SELECT * FROM log_messages WHERE value IS NOT NULL AND len({_SPLIT}) = {N_LOG_FIELDS}"""

DEDUP_MESSAGES_SQL = """
SELECT DISTINCT * FROM log_messages"""

ASSIGNED_MESSAGES_SQL = "WITH " + _READABLE_MESSAGES + "\nSELECT * FROM msgs"

SUBSCRIBED_MESSAGES_SQL = """
SELECT DISTINCT * FROM sample_messages WHERE topic IN ('bw_samples')"""

STORED_OFFSETS_SQL = """
SELECT topic, partition_num, from_offset FROM consumer_offsets WHERE topic = 'edge_access'"""

OFFSET_RANGES_SQL = "WITH " + _READABLE_MESSAGES + """
SELECT m.topic, m.partition_num, any_value(o.from_offset) AS from_offset, max(m.msg_offset) + 1 AS until_offset,
       count(DISTINCT m.msg_offset) AS n_messages
FROM msgs m JOIN consumer_offsets o USING (topic, partition_num) GROUP BY m.topic, m.partition_num"""

OFFSET_ADVANCE_SQL = "WITH " + _READABLE_MESSAGES + """
, ranges AS (SELECT topic, partition_num, max(msg_offset) + 1 AS until_offset FROM msgs GROUP BY ALL)
SELECT o.topic, o.partition_num, coalesce(r.until_offset, o.from_offset) AS from_offset
FROM consumer_offsets o LEFT JOIN ranges r USING (topic, partition_num)"""

SEED_OFFSETS_SQL = """
WITH stored AS (SELECT topic, partition_num, from_offset FROM consumer_offsets WHERE topic = 'edge_access')
SELECT *, false AS seeded FROM stored
UNION ALL
SELECT topic, partition_num, min(msg_offset) AS from_offset, true AS seeded
FROM log_messages m WHERE topic = 'edge_access'
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.topic = m.topic AND s.partition_num = m.partition_num)
GROUP BY ALL"""

UNSEEDED_PARTITIONS_SQL = """
SELECT topic, partition_num, count(DISTINCT msg_offset) AS n_messages, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset
FROM log_messages m
WHERE NOT EXISTS (SELECT 1 FROM consumer_offsets o WHERE o.topic = m.topic AND o.partition_num = m.partition_num)
GROUP BY ALL"""

CONSUMER_LAG_SQL = """
WITH per AS (
  SELECT o.topic, o.partition_num, max(m.msg_offset) + 1 AS end_offset,
         count(DISTINCT m.msg_offset) FILTER (WHERE m.msg_offset >= o.from_offset) AS lag
  FROM consumer_offsets o JOIN log_messages m USING (topic, partition_num) GROUP BY ALL)
SELECT o.topic, o.partition_num, o.from_offset, p.end_offset, coalesce(p.lag, 0) AS lag,
       coalesce(p.lag, 0) = 0 AS caught_up
FROM consumer_offsets o LEFT JOIN per p USING (topic, partition_num)"""

COMMITTED_REPLAYS_SQL = """
SELECT o.topic, o.partition_num, count(DISTINCT m.msg_offset) AS n_skipped, max(m.msg_offset) AS last_committed
FROM consumer_offsets o JOIN log_messages m USING (topic, partition_num)
WHERE m.msg_offset < o.from_offset GROUP BY ALL"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, partition_num, msg_offset FROM log_messages
  UNION SELECT DISTINCT topic, partition_num, msg_offset FROM sample_messages),
w AS (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_num ORDER BY msg_offset) AS prev FROM o)
SELECT topic, partition_num, prev + 1 AS gap_start, msg_offset AS gap_end, msg_offset - prev - 1 AS n_missing
FROM w WHERE msg_offset - prev > 1"""

DUPLICATE_DELIVERIES_SQL = """
WITH per AS (
  SELECT topic, partition_num, msg_offset, count(*) AS n, any_value(value) AS value
  FROM log_messages GROUP BY ALL),
w AS (SELECT *, lag(value) OVER (PARTITION BY topic, partition_num ORDER BY msg_offset) AS prev FROM per),
agg AS (
  SELECT topic, partition_num, count(*) FILTER (WHERE n > 1) AS n_landed_twice, sum(n - 1) AS n_extra_rows,
         count(*) FILTER (WHERE value IS NOT NULL AND value = prev) AS n_resent
  FROM w GROUP BY ALL)
SELECT * FROM agg WHERE n_landed_twice > 0 OR n_resent > 0"""

MESSAGE_THROUGHPUT_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, partition_num, msg_offset) topic, partition_num, msg_offset, batch_ms, value
  FROM (SELECT topic, partition_num, msg_offset, batch_ms, value FROM log_messages
        UNION ALL SELECT topic, partition_num, msg_offset, batch_ms, value FROM sample_messages))
SELECT topic, partition_num, batch_ms, count(*) AS n_messages, coalesce(sum(octet_length(encode(value))), 0) AS n_bytes,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM m GROUP BY ALL"""

MERGE_PARTIALS_SQL = """
SELECT sp_channel, node_tag, record_time, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic, count(*) AS n_partials
FROM node_traffic GROUP BY ALL"""

REPLAYED_BATCHES_SQL = """
SELECT submit_id, sp_channel, node_tag, record_time, traffic, count(*) AS copies
FROM node_traffic GROUP BY ALL HAVING count(*) > 1"""

TRAFFIC_BY_SUBMIT_SQL = """
SELECT submit_id, count(*) AS n_rows, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic,
       min(record_time) AS first_bucket, max(record_time) AS last_bucket, count(DISTINCT sp_channel) AS n_channels
FROM node_traffic GROUP BY ALL"""

SUBMIT_IDS_SQL = """
SELECT DISTINCT batch_ms, ((batch_ms - 1288834974657) << 17) + 1 AS submit_id
FROM log_messages WHERE topic = 'edge_access'"""

TRAFFIC_RECONCILIATION_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (m.topic, m.partition_num, m.msg_offset) m.*
  FROM log_messages m JOIN consumer_offsets o
    ON m.topic = o.topic AND m.partition_num = o.partition_num
  WHERE m.topic = 'edge_access' AND m.msg_offset < o.from_offset),
""" + _PARSE_CTES + """
, recount AS (
  SELECT sp_channel, device_node AS node_tag, record_time, sum(bytes) AS recount
  FROM lines WHERE billable GROUP BY ALL),
stored AS (SELECT sp_channel, node_tag, record_time, sum(traffic) AS stored FROM node_traffic GROUP BY ALL),
both_sides AS (
  SELECT sp_channel, node_tag, record_time, CAST(coalesce(stored, 0) AS DECIMAL(38,0)) AS stored,
         CAST(coalesce(recount, 0) AS DECIMAL(38,0)) AS recount
  FROM stored FULL OUTER JOIN recount USING (sp_channel, node_tag, record_time))
SELECT *, CAST(stored - recount AS DECIMAL(38,0)) AS diff FROM both_sides WHERE stored <> recount"""

TRAFFIC_HISTORY_MERGE_SQL = _READABLE + """
, new_rows AS (
  SELECT sp_channel, device_node AS node_tag, record_time, sum(bytes) AS traffic
  FROM lines WHERE billable GROUP BY ALL),
all_rows AS (
  SELECT sp_channel, node_tag, record_time, traffic FROM node_traffic
  UNION ALL SELECT * FROM new_rows)
SELECT sp_channel, node_tag, record_time, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic FROM all_rows GROUP BY ALL"""

CHANNEL_TRAFFIC_DAY_OVER_DAY_SQL = f"""
WITH totals AS ({TRAFFIC_HISTORY_MERGE_SQL}),
hourly AS (
  SELECT sp_channel, date_trunc('hour', CAST(record_time AS TIMESTAMP)) AS h, sum(traffic) AS t
  FROM totals WHERE record_time >= '1970-01-02' GROUP BY ALL),
span AS (SELECT min(h) + INTERVAL 24 HOUR AS first, max(h) AS last FROM hourly),
hours AS (SELECT sp_channel, h FROM hourly UNION SELECT sp_channel, h + INTERVAL 24 HOUR FROM hourly),
both_days AS (
  SELECT k.sp_channel, strftime(k.h, '%Y-%m-%d %H:%M:%S') AS hour,
         CAST(coalesce(a.t, 0) AS DECIMAL(38,0)) AS traffic, CAST(coalesce(b.t, 0) AS DECIMAL(38,0)) AS previous
  FROM hours k JOIN span ON k.h BETWEEN first AND last
  LEFT JOIN hourly a ON a.sp_channel IS NOT DISTINCT FROM k.sp_channel AND a.h = k.h
  LEFT JOIN hourly b ON b.sp_channel IS NOT DISTINCT FROM k.sp_channel AND b.h = k.h - INTERVAL 24 HOUR)
SELECT *, CAST(traffic - previous AS DECIMAL(38,0)) AS change FROM both_days"""

NODE_TRAFFIC_COMPACTION_SQL = """
SELECT min(submit_id) AS submit_id, sp_channel, node_tag, record_time, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic
FROM node_traffic GROUP BY sp_channel, node_tag, record_time"""

TRAFFIC_DAY_REBUILD_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (m.topic, m.partition_num, m.msg_offset) m.*
  FROM log_messages m JOIN consumer_offsets o
    ON m.topic = o.topic AND m.partition_num = o.partition_num
  WHERE m.topic = 'edge_access' AND m.msg_offset < o.from_offset),
""" + _PARSE_CTES + """
, kept AS (
  SELECT sp_channel, node_tag, record_time, traffic FROM node_traffic WHERE record_time NOT LIKE '2026-03-02%'
  UNION ALL
  SELECT sp_channel, device_node, record_time, bytes FROM lines WHERE billable AND record_time LIKE '2026-03-02%')
SELECT sp_channel, node_tag, record_time, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic FROM kept GROUP BY ALL"""

# Samples: a valid message is a JSON object whose bandwidth is a decimal number or a string holding one.
_SAMPLE_CTES = f"""sm AS (SELECT DISTINCT ON (topic, partition_num, msg_offset) * FROM sample_messages),
valid_json AS (SELECT * FROM sm WHERE json_valid(value)),
fields AS (
  SELECT topic, partition_num, msg_offset, batch_ms, value, json_type(value) = 'OBJECT' AS is_object,
         json_extract_string(value, '$.uuid') AS uuid,
         json_extract_string(value, '$.sp') AS sp,
         json_extract_string(value, '$.bandwidth') AS bw_text,
         CASE WHEN json_type(value, '$.location') <> 'NULL'
              THEN CAST(json_extract(value, '$.location') AS VARCHAR) END AS location
  FROM valid_json
  UNION ALL
  SELECT topic, partition_num, msg_offset, batch_ms, value, false, NULL, NULL, NULL, NULL
  FROM sm WHERE NOT coalesce(json_valid(value), false)),
checked AS (
  SELECT *, CASE WHEN regexp_full_match(bw_text, '{_FINITE}') THEN TRY_CAST(trim(bw_text) AS DOUBLE) END AS bandwidth
  FROM fields),
samples AS (
  SELECT topic, partition_num, msg_offset, batch_ms, uuid, sp, bandwidth, location
  FROM checked WHERE is_object AND bandwidth IS NOT NULL)"""

PARSE_SAMPLES_SQL = f"WITH {_SAMPLE_CTES}\nSELECT * FROM samples"

REJECTED_SAMPLES_SQL = f"""WITH {_SAMPLE_CTES}
SELECT topic, partition_num, msg_offset, batch_ms, value,
       CASE WHEN NOT is_object THEN 'bad_json' ELSE 'bad_number' END AS reason
FROM checked WHERE NOT is_object OR bandwidth IS NULL"""

BANDWIDTH_TOTALS_SQL = f"""WITH {_SAMPLE_CTES}
SELECT uuid, sp, location, sum(bandwidth) AS bandwidth, count(*) AS n_samples FROM samples GROUP BY ALL"""

BANDWIDTH_BY_LOCATION_SQL = f"""WITH {_SAMPLE_CTES}
SELECT location, sum(bandwidth) AS bandwidth, count(DISTINCT uuid) AS n_uuids, count(*) AS n_samples
FROM samples GROUP BY ALL"""

PROVIDER_BANDWIDTH_PER_BATCH_SQL = f"""WITH {_SAMPLE_CTES}
SELECT batch_ms, sp, sum(bandwidth) AS bandwidth, count(DISTINCT uuid) AS n_uuids FROM samples GROUP BY ALL"""

PROVIDER_NAME_VARIANTS_SQL = f"""WITH {_SAMPLE_CTES}
, per AS (
  SELECT lower(regexp_replace(sp, '\\s+', '', 'g')) AS norm, sp, count(*) AS n_samples, sum(bandwidth) AS bandwidth
  FROM samples WHERE sp IS NOT NULL GROUP BY ALL)
SELECT * FROM per QUALIFY count(*) OVER (PARTITION BY norm) > 1"""

RAW_LOG_ARCHIVE_SQL = _TOPIC + """
SELECT * EXCLUDE (bucket, record_time, bytes, billable), substr(record_time, 1, 10) AS record_date FROM lines"""

_REJECTED_SAMPLE_ROWS = """SELECT topic, partition_num, msg_offset, batch_ms, value,
       CASE WHEN NOT is_object THEN 'bad_json' ELSE 'bad_number' END AS reason, CAST(NULL AS INTEGER) AS n_fields
FROM checked WHERE NOT is_object OR bandwidth IS NULL"""

REJECT_QUARANTINE_SQL = (
    _TOPIC
    + ", "
    + _SAMPLE_CTES
    + f"""
SELECT topic, partition_num, msg_offset, batch_ms, value,
       CASE WHEN n_fields IS NULL OR n_fields <> {N_LOG_FIELDS} THEN 'field_count' ELSE 'bad_number' END AS reason,
       CAST(n_fields AS INTEGER) AS n_fields
FROM typed WHERE NOT (n_fields = {N_LOG_FIELDS} AND {_NUMERIC_OK}) OR n_fields IS NULL
UNION ALL
"""
    + _REJECTED_SAMPLE_ROWS
)

REJECT_SUMMARY_SQL = (
    _TOPIC
    + ", "
    + _SAMPLE_CTES
    + f""",
rejects AS (
  SELECT topic, partition_num, msg_offset, batch_ms,
         CASE WHEN n_fields IS NULL OR n_fields <> {N_LOG_FIELDS} THEN 'field_count' ELSE 'bad_number' END AS reason
  FROM typed WHERE NOT (n_fields = {N_LOG_FIELDS} AND {_NUMERIC_OK}) OR n_fields IS NULL
  UNION ALL
  SELECT topic, partition_num, msg_offset, batch_ms, CASE WHEN NOT is_object THEN 'bad_json' ELSE 'bad_number' END
  FROM checked WHERE NOT is_object OR bandwidth IS NULL),
totals AS (
  SELECT topic, partition_num, batch_ms, count(*) AS n_messages
  FROM (SELECT topic, partition_num, msg_offset, batch_ms FROM msgs UNION ALL
        SELECT topic, partition_num, msg_offset, batch_ms FROM sm)
  GROUP BY ALL)
SELECT r.topic, r.partition_num, r.batch_ms, r.reason, count(DISTINCT r.msg_offset) AS n_rejects, t.n_messages,
       count(DISTINCT r.msg_offset) / t.n_messages AS reject_rate
FROM rejects r JOIN totals t USING (topic, partition_num, batch_ms)
GROUP BY r.topic, r.partition_num, r.batch_ms, r.reason, t.n_messages"""
)

# One batch stamped with the tick after the last landed batch time.
TRAFFIC_METERING_BACKFILL_SQL = _READABLE + """
SELECT (((SELECT max(batch_ms) FROM log_messages) + 10000 - 1288834974657) << 17) + 1 AS submit_id,
       sp_channel, device_node AS node_tag, record_time, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic
FROM lines WHERE billable GROUP BY ALL"""

CACHE_HIT_RATIO_HOURLY_SQL = _READABLE + """
SELECT device_node AS node_tag, substr(record_time, 1, 13) || ':00:00' AS hour, count(*) AS n_lines,
       count(*) FILTER (WHERE is_hit = 'HIT') AS n_hits, CAST(sum(bytes) AS DECIMAL(38,0)) AS bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE is_hit = 'HIT'), 0) AS DECIMAL(38,0)) AS hit_bytes,
       CASE WHEN sum(bytes) <> 0
            THEN CAST(coalesce(sum(bytes) FILTER (WHERE is_hit = 'HIT'), 0) AS DOUBLE) / CAST(sum(bytes) AS DOUBLE) END
         AS byte_hit_ratio
FROM lines WHERE billable GROUP BY ALL"""

STATUS_CLASS_MIX_SQL = _READABLE + """
SELECT sp_channel, record_time, count(*) AS n_lines,
       count(*) FILTER (WHERE status // 100 = 2) AS n_2xx, count(*) FILTER (WHERE status // 100 = 3) AS n_3xx,
       count(*) FILTER (WHERE status // 100 = 4) AS n_4xx, count(*) FILTER (WHERE status // 100 = 5) AS n_5xx,
       count(*) FILTER (WHERE NOT (floor(status / 100) BETWEEN 2 AND 5)) AS n_other,
       count(*) FILTER (WHERE status // 100 = 5) / count(*) AS error_rate
FROM lines GROUP BY ALL"""


CHANNEL_CONTENT_TRAFFIC_SQL = _READABLE + """
, paths AS (SELECT sp_channel, string_split(request_uri, '?')[1] AS path, bytes FROM lines WHERE billable),
counted AS (
  SELECT *, unnest(list_distinct([''] || [path[:i] FOR i IN range(1, length(path) + 1) IF path[i] = '/'])) AS directory
  FROM paths)
SELECT sp_channel, directory, CAST(sum(bytes) AS DECIMAL(38,0)) AS traffic, count(*) AS n_lines,
       count(DISTINCT path) AS n_paths
FROM counted GROUP BY ALL"""

CLIENT_VISITS_SQL = _TOPIC + """
, gaps AS (
  SELECT *, coalesce(msec - lag(msec) OVER (PARTITION BY sp_channel, remote_addr ORDER BY msec) > 1800, true) AS starts
  FROM lines WHERE msec > 0 AND remote_addr <> '-'),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY sp_channel, remote_addr ORDER BY msec) AS visit FROM gaps)
SELECT sp_channel, remote_addr, min(msec) AS first_msec, max(msec) AS last_msec, count(*) AS n_lines,
       CAST(sum(bytes_sent) AS DECIMAL(38,0)) AS bytes
FROM numbered GROUP BY sp_channel, remote_addr, visit"""

NODE_RESPONSE_TIMES_HOURLY_SQL = _TOPIC + """
, measured AS (
  SELECT device_node AS node_tag, substr(record_time, 1, 13) || ':00:00' AS hour, list_sort(list(response_time)) AS t
  FROM lines JOIN split USING (topic, partition_num, msg_offset)
  WHERE isfinite(response_time) AND f[7] <> '-' GROUP BY ALL)
SELECT node_tag, hour, len(t) AS n_lines, t[(len(t) * 50 + 99) // 100] AS p50, t[(len(t) * 95 + 99) // 100] AS p95,
       t[(len(t) * 99 + 99) // 100] AS p99
FROM measured"""

STALE_AFTER_PURGE_SQL = _TOPIC + """
, events AS (
  SELECT *, request_method = 'PURGE' AS purge FROM lines
  WHERE msec > 0 AND (request_method = 'PURGE' AND status BETWEEN 200 AND 299 OR billable AND is_hit <> '-')),
seen AS (
  SELECT *, max((msec, partition_num, msg_offset)) FILTER (WHERE purge) OVER earlier AS purged,
         max((msec, partition_num, msg_offset)) FILTER (WHERE NOT purge AND is_hit <> 'HIT') OVER earlier AS fetched
  FROM events
  WINDOW earlier AS (PARTITION BY device_node, sp_channel, request_uri ORDER BY msec, partition_num, msg_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT topic, partition_num, msg_offset, device_node AS node_tag, sp_channel, request_uri, msec, purged[1] AS purge_msec
FROM seen WHERE NOT purge AND is_hit = 'HIT' AND purged IS NOT NULL AND (fetched IS NULL OR fetched < purged)"""

EXACT_NODE_CLIENTS_MONTHLY_SQL = _READABLE + """
SELECT device_node AS node_tag, substr(record_time, 1, 7) AS month, CAST(count(DISTINCT remote_addr) AS DOUBLE) AS clients
FROM lines GROUP BY ALL"""

CHANNEL_BILLING_RUNS_SQL = f"""
WITH stored AS (
  SELECT submit_id, sp_channel, node_tag, record_time, traffic FROM node_traffic
  UNION SELECT * FROM ({NODE_TRAFFIC_PARTIALS_SQL})),
billed AS (
  SELECT strftime(make_timestamp((((submit_id - 1) >> 17) + 1288834974657) * 1000), '%Y-%m-%d') AS run_date, sp_channel,
         substr(record_time, 1, 10) AS record_date, traffic
  FROM stored)
SELECT run_date, sp_channel, record_date, CAST(sum(traffic) AS DECIMAL(38,0)) AS traffic, record_date < run_date AS adjustment
FROM billed GROUP BY ALL"""
