"""Kafka topics as message envelopes, through Spark's built-in ``kafka`` source.

The envelope columns match the landed tables: ``topic``, ``partition_num``,
``msg_offset``, ``msg_key``, ``msg_ts`` and ``value`` as text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def assign_options(offsets: Iterable[Row]) -> dict[str, str]:
    """``assign`` and ``startingOffsets`` options reading exactly the stored partitions.

    Each partition starts at its stored next offset (inclusive); unlisted
    partitions are not read, and a missing offset fails instead of skipping.
    """
    assign: dict[str, list[int]] = {}
    starting: dict[str, dict[str, int]] = {}
    for r in offsets:
        assign.setdefault(r["topic"], []).append(int(r["partition_num"]))
        starting.setdefault(r["topic"], {})[str(int(r["partition_num"]))] = int(r["from_offset"])
    if not assign:
        raise ValueError("no stored offsets: seed the offset table before reading")
    return {
        "assign": json.dumps({t: sorted(ps) for t, ps in assign.items()}),
        "startingOffsets": json.dumps(starting),
        "failOnDataLoss": "true",
    }


def envelope(raw: DataFrame) -> DataFrame:
    """Map Kafka's record columns to the message envelope."""
    return raw.select(
        "topic",
        F.col("partition").alias("partition_num"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_assigned_stream(
    spark: SparkSession,
    servers: str,
    offsets: DataFrame,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream the partitions listed in ``offsets`` from their stored offsets.

    The offset table has one row per partition, so collecting it is bounded.
    ``min_partitions`` (default: the cluster's parallelism) lets Spark split
    large offset ranges, so a hot topic partition is parsed by several tasks
    instead of one.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(**assign_options(offsets.collect()))
    reader = reader.option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return envelope(reader.load())


def read_subscribed_stream(
    spark: SparkSession, servers: str, topics: Iterable[str], min_partitions: int | None = None
) -> DataFrame:
    """Stream every partition of the named topics, splitting large offset ranges over tasks."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "latest")
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    )
    return envelope(reader.load())
