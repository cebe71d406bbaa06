"""Write web captures as WARC archives, read archives, and put each transaction together again.

A capture becomes three records: the request, the response (or a revisit, when a response with the same
payload is archived already) and metadata. Request and metadata name the response they belong to in
``WARC-Concurrent-To``. Other archives link records differently; ``assembled`` follows these links in both
directions and over any number of steps, and returns one nested row per capture.

Archives are gzipped text files of Spark's own writer with the record end as line separator, so they are
committed like any table and work on every file system. Reading streams each file through one task,
cutting at record starts; ``Content-Length`` decides where a record ends, so payloads may hold anything.
Versions 1.0 and 1.1 are read.

Defined results: a null payload counts as empty; a null address leaves its header out, and line breaks in
one are dropped; captures with equal keys are archived each for itself; an archive without records gives
no rows; a request or metadata record without its response gives a row whose response is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm.common import written

MIN_REVISIT_BYTES = 1000
_START = b"WARC/1."
_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_BATCH_BYTES = 4 << 20


def with_revisits(captures: DataFrame, key: str, payload: str = "payload", min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-1) and ``refers_to``: the largest key with the same payload, where that is another row.

    Only digests that occur more than once are joined; a digest of very many rows is split by Spark's
    skew handling, as both sides are read from storage.
    """
    full = F.coalesce(F.col(payload), F.lit(b""))
    captures = captures.withColumn(payload, full).withColumn("digest", F.sha1(payload))
    large = captures.where(F.length(payload) >= min_bytes).select(F.col("digest").alias("_digest"), F.col(key).alias("_key"))
    again = large.groupBy("_digest").agg(F.max("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = written(again.select("_digest", "_first"), "warc-repeats")
    joined = captures.join(again, F.col("digest") == F.col("_digest"), "left")
    refers = F.when(F.col("_first") != F.col(key), F.col("_first"))
    return joined.withColumn("refers_to", refers).drop("_digest", "_first")


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]", ""), F.lit("\r\n")), F.lit(""))


def _record(kind: Column, block: Column, *headers: Column) -> Column:
    """A whole record but for its end, as bytes in a string column."""
    size = _header("Content-Length", F.octet_length(block))
    return F.concat(F.lit(_VERSION), _header("WARC-Type", kind), *headers, size, F.lit("\r\n"), block)


def write_archives(captures: DataFrame, path: str) -> None:
    """Archive captures with ``url``, ``date``, ``request``, ``head``, ``payload``, ``digest``, ``refers_to`` and ``fields``.

    ``request`` and ``head`` are HTTP headers without the blank line; ``fields`` is a map of metadata. A
    capture with ``refers_to`` is archived as a revisit, without its payload.
    """
    captures = captures.withColumn("_id", F.uuid())
    name = lambda part: F.concat(F.lit("<urn:uuid:"), F.col("_id"), F.lit(f"{part}>"))
    common = [_header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.col("date"))]
    belongs = _header("WARC-Concurrent-To", name(""))
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    profile = F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    http = lambda kind: _header("Content-Type", F.lit(f"application/http; msgtype={kind}"))
    fields = F.array_join(F.transform(F.map_entries("fields"), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    records = F.array(
        _record(F.lit("request"), F.concat("request", F.lit(_END)), _header("WARC-Record-ID", name("#request")), belongs, *common, http("request")),
        _record(
            F.when(again, F.lit("revisit")).otherwise(F.lit("response")), F.concat(F.col("head"), F.lit(_END), body),
            _header("WARC-Record-ID", name("")), *common, _header("WARC-Profile", profile),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), http("response"),
        ),
        _record(
            F.lit("metadata"), fields, _header("WARC-Record-ID", name("#metadata")), belongs, *common,
            _header("Content-Type", F.lit("application/warc-fields")),
        ),
    )
    captures.select(F.explode(records).alias("value")).write.text(path, compression="gzip", lineSep=_END)


RECORD = "record_id string, kind string, concurrent_to array<string>, headers map<string,array<string>>, head string, payload binary"


def _parsed(data: bytes) -> tuple | None:
    """The columns of one record, or None while part of its block is missing; ``data`` starts within the version."""
    top, _, rest = data.partition(_END.encode())
    headers: dict[str, list[str]] = {}
    lines = re.sub(r"\r\n[ \t]+", " ", top.decode("utf-8", "replace")).split("\r\n")
    for line in lines[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name, default=None: headers.get(name, [default])[0]
    size = int(one("content-length", 0))
    if len(rest) < size:
        return None
    block = rest[:size]
    head, payload = "", block
    if one("content-type", "").startswith("application/http"):
        start, _, payload = block.partition(_END.encode())
        head = start.decode("utf-8", "replace")
    return (one("warc-record-id"), one("warc-type"), headers.get("warc-concurrent-to", []), list(headers.items()), head, payload)


def _records(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    kinds = [pa.string(), pa.string(), texts, pa.map_(pa.string(), texts), pa.string(), pa.binary()]
    names = ["record_id", "kind", "concurrent_to", "headers", "head", "payload"]
    out, size, open_data = [], 0, b""

    def batch() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for piece in (p.as_py() for b in pieces for p in b["value"]):
        data = open_data + piece
        if not data.strip():
            continue
        record = _parsed(data)
        open_data = b"" if record else data + _START  # the payload itself holds a record start
        if record:
            out.append(record)
            size += len(data)
        if size >= _BATCH_BYTES:
            yield batch()
            out, size = [], 0
    yield batch()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, gzipped or not; ``headers`` has all values of each header."""
    pieces = spark.read.text(path, lineSep=_START.decode()).select(F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(_records, RECORD)


def capture_ids(links: DataFrame) -> DataFrame:
    """(record_id, capture_id): the smallest id that the links (record_id, other) connect a record with."""
    back = links.select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))
    links = written(links.unionByName(back), "warc-links")
    at = links.groupBy("record_id").agg(F.least("record_id", F.min("other")).alias("capture_id"))
    while True:
        heard = links.join(at.select(F.col("record_id").alias("other"), "capture_id"), "other").groupBy("record_id").agg(F.min("capture_id").alias("near"))
        step = at.join(heard, "record_id").select("record_id", F.least("capture_id", "near").alias("capture_id"), (F.col("near") < F.col("capture_id")).alias("moved"))
        step = written(step, "warc-captures")
        at = step.drop("moved")
        if step.where("moved").isEmpty():
            return at


def assembled(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata`` records that belong together.

    Where every link leads straight to a record without links, as in the archives written here, its target names
    the capture, and payloads are shuffled once. Otherwise the connected records are found first.
    """
    links = written(records.where(F.size("concurrent_to") > 0).select("record_id", "concurrent_to"), "warc-concurrent")
    pairs = links.select("record_id", F.explode("concurrent_to").alias("other"))
    chained = pairs.join(links.select(F.col("record_id").alias("other")), "other", "left_semi")
    if links.where(F.size("concurrent_to") > 1).isEmpty() and chained.isEmpty():
        named = records.withColumn("capture_id", F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id"))
    else:
        named = records.join(capture_ids(pairs), "record_id", "left").withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    own = F.struct("record_id", "kind", "headers", "head", "payload")
    of = lambda *kinds: F.min_by(F.when(F.col("kind").isin(*kinds), own), F.when(F.col("kind").isin(*kinds), F.col("record_id")))
    return named.groupBy("capture_id").agg(of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
