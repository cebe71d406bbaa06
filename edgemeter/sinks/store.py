"""Exactly-once traffic store on shared files.

Layout below ``root``:

* ``commits/n=<n>``: one small record per published batch, numbered without gaps. It holds the batch's attempt id
  and the whole offset table after the batch, so the next batch reads this record alone.
* ``staged`` and ``rejects``: traffic partial rows and rejected lines written by
  executors, partitioned by ``attempt`` (one attempt id per try of a batch, or of a series
  of batches, whose rows are told apart by their submit id).
* ``pending``: records before they are moved into place.

A batch becomes visible only through its commit record. A crash between
staging and publishing leaves rows no reader sees; the retry stages them again
under a new attempt id and counts once.

Several writers may share a store. A writer takes the next free number, checks
that its ranges start at the stored offsets, and moves its record to that
number. The move fails if the number is taken, so of two writers that passed
the same check only one publishes. This needs a file system with an atomic
rename that refuses an existing target, as HDFS has.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgemeter.operators.offsets import OffsetConflict
from edgemeter.schemas import TRAFFIC_SCHEMA

#: The first row of a record describes the batch; the others give each partition's next offset, and the range before
#: the batch's first message of the partition in which no message had arrived.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.StringType()),
        T.StructField("submit_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("gap_from", T.LongType()),
        T.StructField("gap_until", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("batch_ms", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
)


class AppendCountMismatch(RuntimeError):
    """The staged row count differs from the rows the batch produced."""


class TrafficStore:
    """Append-only traffic partials plus the offsets they were computed from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths ----
    @property
    def staged_path(self) -> str:
        return f"{self.root}/staged"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    # ---- files ----
    def _files(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        return files, files.makeQualified(place)

    def _last(self) -> int:
        """The number of the last record, found by halving, so that a long history is never listed."""
        files, place = self._files(self.commits_path)
        taken = lambda n: files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(place, f"n={n}"))
        if not taken(0):
            raise FileNotFoundError(f"{self.root} holds no store; create it with its first offsets")
        low, high = 0, 1
        while taken(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if taken(middle) else (low, middle)
        return low

    def _publish(self, records: DataFrame, target: str) -> bool:
        """Write ``records`` aside and move them to ``target`` in one step; false if it exists already."""
        pending = f"{self.root}/pending/{uuid.uuid4().hex}"
        records.coalesce(1).write.parquet(pending)
        return self._mover()(pending, target)

    def _mover(self) -> Callable[[str, str], bool]:
        """A function that moves a folder in one step; it returns false if the target exists already."""
        files, place = self._files(self.commits_path)
        files.mkdirs(place)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        no_options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        context = hadoop.FileContext.getFileContext(place.toUri(), files.getConf())
        to_path = hadoop.Path

        def move(pending: str, target: str) -> bool:
            try:
                context.rename(to_path(pending), to_path(target), no_options)
            except Exception as exc:
                if "FileAlreadyExistsException" in str(exc):
                    return False
                raise
            return True

        return move

    # ---- setup ----
    def create(self, offsets: DataFrame) -> "TrafficStore":
        """Record the starting offset table; the store's offsets start from it."""
        first = offsets.select("topic", "partition_num", F.col("from_offset").cast("bigint").alias("from_offset")).collect()
        if not self._record(None, 0, 0, [(*r, None, None) for r in first], 0):
            raise FileExistsError(f"{self.root} holds a store already")
        return self

    # ---- readers ----
    def commits(self) -> DataFrame:
        """One row per published batch: its number ``n``, attempt, submit id and count of traffic rows."""
        return self._records().where("attempt is not null").select("n", "attempt", "submit_id", "n_rows")

    def _records(self) -> DataFrame:
        """All rows of all records, with the record's number ``n``."""
        schema = T.StructType([*COMMIT_SCHEMA.fields, T.StructField("n", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.commits_path)

    def gaps(self) -> DataFrame:
        """Offset ranges that a commit covered although no message of them had arrived."""
        return self._records().where("gap_from is not null").select("topic", "partition_num", "gap_from", "gap_until")

    def offsets(self) -> DataFrame:
        """Current offset table: the next offset to read of every partition."""
        return self._table(self._last())

    def _table(self, number: int) -> DataFrame:
        record = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.commits_path}/n={number}")
        return record.where("topic is not null").select("topic", "partition_num", "from_offset")

    def _visible(self, path: str, schema: T.StructType) -> DataFrame:
        """Staged rows of committed batches; rows without a submit id belong to their attempt's only batch."""
        if not self._files(path)[0].exists(self._files(path)[1]):
            return self.spark.createDataFrame([], schema)
        published = self.commits().select(F.col("attempt").alias("published"), F.col("submit_id").alias("published_id"))
        names = [T.StructField("attempt", T.StringType()), T.StructField("submit_id", T.LongType())]
        names = [f for f in names if f.name not in schema.fieldNames()]
        staged = self.spark.read.schema(T.StructType([*schema.fields, *names])).parquet(path)
        own = (F.col("attempt") == F.col("published")) & (F.col("submit_id").isNull() | (F.col("submit_id") == F.col("published_id")))
        return staged.join(published, own, "left_semi").select(*schema.fieldNames())

    def traffic(self) -> DataFrame:
        """Committed partial rows: submit id, channel, node, bucket, traffic."""
        return self._visible(self.staged_path, TRAFFIC_SCHEMA)

    def rejects(self) -> DataFrame:
        """Committed dead-letter rows with their reason."""
        return self._visible(self.rejects_path, REJECT_SCHEMA)

    # ---- writer ----
    @staticmethod
    def conflicts(ranges: Iterable[Row], current: dict[tuple[str, int], int]) -> list[str]:
        """Problems with applying ``ranges`` to the ``current`` offsets (empty when none)."""
        seen: set[tuple[str, int]] = set()
        problems = []
        for r in ranges:
            key = (r["topic"], r["partition_num"])
            if key in seen:
                problems.append(f"{key}: more than one range")
            seen.add(key)
            if key not in current:
                problems.append(f"{key}: no stored offset")
            elif current[key] != r["from_offset"]:
                problems.append(f"{key}: stored offset is {current[key]}, range starts at {r['from_offset']}")
        return problems

    def commit(
        self, traffic: DataFrame, rejects: DataFrame | None, ranges: list[Row], submit_id: int,
        firsts: dict[tuple[str, int], int] | None = None,
    ) -> int:
        """Stage ``traffic`` and ``rejects``, then publish them with ``ranges`` in one step.

        ``firsts`` gives the lowest offset read of each partition, where it may lie past the range's start.

        Returns the number of traffic rows published. Raises
        :class:`OffsetConflict` (nothing visible) when a range does not start
        at the stored offset or another writer published first, and :class:`AppendCountMismatch` when the
        staged row count differs from the batch's row count.
        """
        last = self._last()
        # The offset table holds one row per partition, so it is small enough to collect.
        offsets = {(r["topic"], r["partition_num"]): r["from_offset"] for r in self._table(last).collect()}
        problems = self.conflicts(ranges, offsets)
        if problems:
            raise OffsetConflict("; ".join(problems))
        attempt, staged = self._stage(traffic, submit_id)
        if rejects is not None:
            rejects.select(*REJECT_SCHEMA.fieldNames()).write.parquet(f"{self.rejects_path}/attempt={attempt}")
        gaps = {}
        for r in ranges:
            key = (r["topic"], r["partition_num"])
            offsets[key] = r["until_offset"]
            if (first := (firsts or {}).get(key, r["from_offset"])) > r["from_offset"]:
                gaps[key] = r["from_offset"], first
        table = [(*key, offset, *gaps.get(key, (None, None))) for key, offset in offsets.items()]
        if not self._record(attempt, submit_id, staged, table, last + 1):
            raise OffsetConflict(f"another writer published record {last + 1} first")
        return staged

    def commit_series(self, traffic: DataFrame, rejects: DataFrame, ranges: DataFrame) -> DataFrame:
        """Stage the rows of many batches together, then publish the batches one after another.

        ``ranges`` gives, for each batch (``batch_no``, from 1 without gaps, and ``submit_id``) and partition, the lowest
        offset read as ``first_offset`` and the end as ``until_offset``. Rows and rejects name their batch by submit id,
        so each batch becomes visible with its own record, together with its offsets. The number of Spark jobs doesn't
        depend on the number of batches. Returns the published traffic rows per ``submit_id``.

        Raises :class:`OffsetConflict` when messages were committed before, or when another writer publishes
        meanwhile; batches published until then stay.
        """
        last = self._last()
        partition = ["topic", "partition_num"]
        stored = self._table(last)
        starts = ranges.groupBy(*partition).agg(F.min("first_offset").alias("first_offset")).join(stored, partition, "left")
        conflict = starts.where("from_offset is null or first_offset < from_offset").first()
        if conflict:
            raise OffsetConflict(f"the series does not start at the stored offset: {conflict.asDict()}")
        n_batches, first_id = ranges.agg(F.max("batch_no"), F.min("submit_id")).first()
        attempt, _ = self._stage(traffic, first_id)
        rejects.select(*REJECT_SCHEMA.fieldNames(), "submit_id").write.parquet(f"{self.rejects_path}/attempt={attempt}")
        staged = self.spark.read.schema(TRAFFIC_SCHEMA).parquet(f"{self.staged_path}/attempt={attempt}")
        counts = staged.groupBy("submit_id").agg(F.count(F.lit(1)).alias("n_rows"))

        heads = ranges.select("batch_no", "submit_id").distinct().join(counts, "submit_id", "left")
        heads = heads.select("batch_no", F.lit(attempt).alias("attempt"), "submit_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        earlier = Window.partitionBy(*partition).orderBy("batch_no")
        until = lambda rows: F.coalesce(F.last("until_offset", ignorenulls=True).over(rows), "from_offset")
        table = self.spark.range(1, (n_batches or 0) + 1).select(F.col("id").cast("int").alias("batch_no")).crossJoin(F.broadcast(stored))
        table = table.join(ranges.drop("submit_id"), ["batch_no", *partition], "left").select(
            "batch_no", *partition, "first_offset", until(earlier).alias("from_offset"),
            until(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("start"),
        )
        gap = F.col("first_offset") > F.col("start")
        table = table.withColumns({"gap_from": F.when(gap, F.col("start")), "gap_until": F.when(gap, F.col("first_offset"))})
        records = heads.unionByName(table.drop("first_offset", "start"), allowMissingColumns=True)
        records = records.select(*COMMIT_SCHEMA.fieldNames(), (F.col("batch_no") + last).alias("n"))
        pending = f"{self.root}/pending/{uuid.uuid4().hex}"
        records.repartition(self.spark.sparkContext.defaultParallelism, "n").write.partitionBy("n").parquet(pending)
        move = self._mover()
        for n in range(last + 1, last + 1 + (n_batches or 0)):
            if not move(f"{pending}/n={n}", f"{self.commits_path}/n={n}"):
                raise OffsetConflict(f"another writer published record {n} first")
        return counts

    def _stage(self, traffic: DataFrame, submit_id: int) -> tuple[str, int]:
        """Write rows that no reader sees yet; return their attempt id and checked count."""
        attempt = f"{submit_id}-{uuid.uuid4().hex}"
        # Count the rows while the executors write them: no second pass over the batch.
        produced = Observation(f"staged-{attempt}")
        rows = traffic.select(*TRAFFIC_SCHEMA.fieldNames()).observe(produced, F.count(F.lit(1)).alias("n"))
        rows.write.parquet(f"{self.staged_path}/attempt={attempt}")
        expected = produced.get["n"]
        staged = self.spark.read.schema(TRAFFIC_SCHEMA).parquet(f"{self.staged_path}/attempt={attempt}").count()
        if staged != expected:
            raise AppendCountMismatch(f"staged {staged} rows, batch produced {expected}")
        return attempt, staged

    def _record(self, attempt: str | None, submit_id: int, n_rows: int, table: list[tuple], number: int) -> bool:
        """Publish a record under ``number``; false if the number is taken."""
        rows = [(attempt, submit_id, n_rows, None, None, None, None, None), *[(None, None, None, *r) for r in table]]
        return self._publish(self.spark.createDataFrame(rows, COMMIT_SCHEMA), f"{self.commits_path}/n={number}")
