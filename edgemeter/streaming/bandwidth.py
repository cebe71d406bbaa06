"""Bandwidth report: per micro-batch sums of samples, emitted as JSON lines.

Sums start from zero in every batch (a tumbling processing-time window), so
there is no state store. Each batch writes its report and its dead-letter
rows to folders named by the batch id with overwrite, so a replayed batch
replaces its own output instead of adding to it.

With its report, each batch keeps the next offset of every partition. The
following batch drops messages below it, so a message that is delivered again
later counts once. Partitions must arrive in offset order, as a broker delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgemeter.operators.samples import bandwidth_totals, parse_samples, rejected_samples, to_json_lines
from edgemeter.schemas import SAMPLE_TOPIC
from edgemeter.sources.messages import dedup_messages
from edgemeter.sources.offsets import small_side

POSITIONS = "topic string, partition_num int, next_offset bigint"


def unread(batch: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages that do not lie below the position of their partition."""
    joined = batch.join(small_side(positions), ["topic", "partition_num"], "left")
    return joined.where("next_offset is null or msg_offset >= next_offset").drop("next_offset")


def moved(positions: DataFrame, batch: DataFrame) -> DataFrame:
    """The positions after ``batch``."""
    read = batch.select("topic", "partition_num", (F.col("msg_offset") + 1).alias("next_offset"))
    return positions.unionByName(read).groupBy("topic", "partition_num").agg(F.max("next_offset").alias("next_offset"))


def report_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The JSON report rows and dead-letter rows of one batch of sample messages."""
    msgs = dedup_messages(batch.select("topic", "partition_num", "msg_offset", "batch_ms", "value"))
    totals = bandwidth_totals(parse_samples(msgs), by=("batch_ms",))
    report = to_json_lines(totals).select("batch_ms", "uuid", "sp", "location", "bandwidth", "value")
    return report, rejected_samples(msgs)


def run_bandwidth_stream(
    messages: DataFrame,
    report_dir: str,
    rejects_dir: str,
    checkpoint: str,
    topics: tuple[str, ...] = (SAMPLE_TOPIC,),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the report stream; each batch writes ``report_dir/batch_id=N`` and ``rejects_dir/batch_id=N``.

    Positions go to ``<report_dir>-positions``.

    Messages without ``batch_ms``, as Kafka delivers them, get the time of their micro-batch.
    """
    if "batch_ms" not in messages.columns:
        messages = messages.withColumn("batch_ms", F.unix_millis(F.current_timestamp()))
    subscribed = messages.where(F.col("topic").isin(list(topics)))

    def process(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        place = f"{report_dir}-positions/batch_id="
        before = spark.read.schema(POSITIONS).parquet(f"{place}{batch_id - 1}") if batch_id else spark.createDataFrame([], POSITIONS)
        batch_df = unread(batch_df, before).persist()
        try:
            report, rejects = report_batch(batch_df)
            report.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")
            rejects.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
            moved(before, batch_df).coalesce(1).write.mode("overwrite").parquet(f"{place}{batch_id}")
        finally:
            batch_df.unpersist()

    writer = subscribed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()
