"""Deliver each customer's access-log lines as hourly sets in time order, with a manifest.

A set holds the lines of one channel and hour. Channels are told apart byte for byte, also in storage: folders are
named by a hash of the channel, as file systems may ignore case, drop blanks or refuse an empty name.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.functions.buckets import record_time
from edgemeter.operators.logs import typed_lines
from edgemeter.schemas import MESSAGE_KEY
from edgemeter.session import run_folder

ORDER = ("msec", "partition_num", "msg_offset", "topic")
DELIVERED = (
    "sp_channel string, msec double, topic string, partition_num int, msg_offset bigint, n_bytes bigint, value string, "
    "channel string, hour string"
)
COUNTS = "sp_channel string, hour string, n_lines bigint, n_bytes bigint"


def hourly_lines(messages: DataFrame) -> DataFrame:
    """Every valid line once, unchanged, with its channel, the channel's folder name and its hour."""
    valid = typed_lines(messages).where("reason is null")
    hour = F.concat(F.substring(record_time(F.col("msec")), 1, 13), F.lit(":00:00"))
    columns = ["sp_channel", "msec", *MESSAGE_KEY, F.octet_length("value").cast("bigint").alias("n_bytes"), "value"]
    return valid.select(*columns, F.sha2(F.col("sp_channel"), 256).alias("channel"), hour.alias("hour")).distinct()


def delivered(spark: SparkSession, target: str) -> DataFrame:
    """All lines below ``target``."""
    return spark.read.schema(DELIVERED).parquet(f"{target}/sets")


def _set_files(folder: str, run: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a task's sorted lines to one file per set below ``folder``; return the counts of every file.

    A file is written under a hidden name and moved into place when it is complete. A task that is repeated writes the
    same lines to the same names, so none is delivered twice. Executors need not have this package installed, as all
    that tasks call is defined in here.
    """

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], pa.RecordBatch]]:
        """Cut the lines wherever the channel or the hour changes."""
        for batch in batches:
            if not batch.num_rows:
                continue
            channel, hour = batch["channel"], batch["hour"]
            new = pc.or_(pc.not_equal(channel[1:], channel[:-1]), pc.not_equal(hour[1:], hour[:-1]))
            cuts = np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield (channel[start].as_py(), hour[start].as_py()), batch.slice(start, end - start)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.parquet"
        for (channel, hour), pieces in groupby(slices(batches), key=lambda found: found[0]):
            place = os.path.join(folder, f"channel={channel}", f"hour={hour.replace(':', '%3A')}")
            os.makedirs(place, exist_ok=True)
            hidden = os.path.join(place, f"_{task.taskAttemptId()}-{name}")
            writer, n_lines, n_bytes = None, 0, 0
            for _, piece in pieces:
                lines = piece.drop_columns(["channel", "hour"])
                writer = writer or pq.ParquetWriter(hidden, lines.schema, write_page_checksum=True)
                writer.write_batch(lines)
                n_lines, n_bytes = n_lines + lines.num_rows, n_bytes + pc.sum(lines["n_bytes"]).as_py()
            writer.close()
            os.replace(hidden, os.path.join(place, name))
            yield pa.RecordBatch.from_pydict(
                {"sp_channel": [lines["sp_channel"][0].as_py()], "hour": [hour], "n_lines": [n_lines], "n_bytes": [n_bytes]}
            )

    return write


def _line_counts(stored: DataFrame) -> DataFrame:
    return stored.select("sp_channel", "hour", F.lit(1).cast("bigint").alias("n_lines"), "n_bytes")


def deliver(messages: DataFrame, target: str) -> DataFrame:
    """Add the lines of ``messages`` that were not delivered yet to the sets below ``target``; return the manifest.

    Sets lie in ``target/sets/channel=<hash>/hour=<hour>``. Lines are dealt to tasks by ranges of channel, hour and time,
    so a busy channel is split over several files, whose names follow the time order. Lines that arrive in a later run
    get files of their own. The manifest has one row per set and is written to ``target/manifest``, one folder per run.
    It counts new lines as they are written and earlier ones from the stored sets.

    Most sets are small, so the cost of creating a file counts. For a folder that all executors mount, Hadoop starts
    several processes per file to set its permissions; there, tasks write the files themselves. Other stores get them
    through Spark's writer.
    """
    spark = messages.sparkSession
    # Ranges take a first look at the rows, so these are parsed into a table before.
    staged = run_folder(spark, "delivery")
    hourly_lines(messages).write.parquet(staged)
    lines = spark.read.schema(DELIVERED).parquet(staged)
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/sets")
    store = files.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    earlier = delivered(spark, target) if store.exists(files) else None
    if earlier is not None:
        key = ["channel", "hour", *MESSAGE_KEY]
        hours = [r.hour for r in lines.select("hour").distinct().collect()]
        lines = lines.join(earlier.where(F.col("hour").isin(hours)).select(*key), key, "left_anti")
    place = ("channel", "hour", *ORDER)
    lines = lines.repartitionByRange(*place).sortWithinPartitions(*place)
    if store.getUri().getScheme() == "file":
        store.mkdirs(files)
        counts = lines.mapInArrow(_set_files(store.makeQualified(files).toUri().getPath(), uuid.uuid4().hex), COUNTS)
        if earlier is not None:
            # Its files were listed before this run added any.
            counts = counts.unionByName(_line_counts(earlier))
    else:
        lines.write.mode("append").partitionBy("channel", "hour").parquet(f"{target}/sets")
        counts = _line_counts(delivered(spark, target))

    sets = counts.groupBy("sp_channel", "hour").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_bytes").alias("n_bytes"))
    manifest = f"{target}/manifest/{uuid.uuid4().hex}"
    sets.write.parquet(manifest)
    return spark.read.schema(sets.schema).parquet(manifest)
