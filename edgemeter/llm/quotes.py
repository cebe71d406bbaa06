"""Rebuild conversations from messages that quote one another.

Lines that start with ``>`` are quotes; the number of marks is their level. Quoted passages are normalised,
hashed and looked up among the own passages of earlier messages in the same folder: line by line, as a whole
and by runs of five words, so that other line breaks do no harm. The message that contributed most of the
first-level quotes is the one replied to; if none of these is found, the next level decides. Messages come out without quotes and without the line that announces them, in reply order.

A quoted line or run stands for the latest earlier message that has it, so no lookup multiplies rows. Threads are
followed by doubling the distance per step, whatever their length, and are never gathered in one task.

Defined results: a null text counts as empty; a message without a found quote starts a conversation; lines
without letters or digits are not looked up; rows with equal folder and order count as one message for
linking but all come out; a quote of a later message is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.llm.common import slices, written

_MARKS = re.compile(r"(?:[ \t]{0,3}>)+")
_WORDS = re.compile(r"[^\W_]+")
_ANNOUNCED = re.compile(r"\S.*:\s*")
RUN_WORDS = 5
RUN_EVERY = 8
PARSED = "struct<body:string,own:array<bigint>,quoted:array<struct<level:int,line:bigint,size:int>>>"


def line_key(line: str) -> str:
    """The words of a line in lower case; empty for a line without letters and digits."""
    return " ".join(_WORDS.findall(line.lower()))


def passage_keys(lines: list[str]) -> set[str]:
    """What a passage can be recognised by: its lines, the whole of it, and runs of words across line ends.

    Runs end at words that a hash picks, so both sides pick the same ones however the passage is wrapped.
    """
    whole = " ".join(lines)
    words = whole.split(" ")
    ends = [i for i in range(RUN_WORDS, len(words) + 1) if crc32(words[i - 1].encode()) % RUN_EVERY == 0]
    return {*lines, whole, *(" ".join(words[i - RUN_WORDS : i]) for i in ends)}


def parse(text: str) -> dict:
    """The message without quotes, the keys of its own passages, and those of its quoted ones with their level."""
    body, lines = [], []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        if marks and lines and not lines[-1][0] and _ANNOUNCED.fullmatch(body[-1]):
            body.pop()
            lines.pop()
        if not marks:
            body.append(line)
        lines.append((marks[0].count(">") if marks else 0, line_key(line[marks.end() :] if marks else line)))
    own, quoted = set(), []
    for (level, has_words), passage in groupby(lines, lambda x: (x[0], bool(x[1]))):
        keys = passage_keys([key for _, key in passage]) if has_words else ()
        if level:
            quoted += [{"level": level, "line": _hash(k), "size": len(k)} for k in keys]
        else:
            own.update(map(_hash, keys))
    return {"body": "\n".join(body).strip(), "own": sorted(own), "quoted": quoted}


def _hash(key: str) -> int:
    return int.from_bytes(blake2b(key.encode(), digest_size=8).digest(), "little", signed=True)


def _parser():
    @F.arrow_udf(PARSED)
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line = pa.struct([("level", pa.int32()), ("line", pa.int64()), ("size", pa.int32())])
        kind = pa.struct([("body", pa.string()), ("own", pa.list_(pa.int64())), ("quoted", pa.list_(line))])
        for batch in batches:
            yield pa.array([parse(t or "") for part in slices(batch) for t in part.to_pylist()], kind)

    return parsed


def originals(messages: DataFrame) -> DataFrame:
    """(folder, sent, level, size, parent): every quoted line with the latest earlier message that has it as its own.

    Lines are sorted into ranges, so a line that a whole folder repeats is shared out among tasks. What a range
    needs to know of those before it is one message per line that goes on.
    """
    messages = messages.where("folder is not null")
    own = messages.select("folder", "sent", F.explode("own").alias("line"), F.lit(True).alias("mine"))
    quoted = messages.select("folder", "sent", F.explode("quoted").alias("q")).select("folder", "sent", "q.*", F.lit(False).alias("mine"))
    lines = quoted.unionByName(own, allowMissingColumns=True).repartitionByRange("folder", "line", "sent")
    lines = written(lines.withColumn("part", F.spark_partition_id()), "quotes-lines")

    place = ["folder", "line", "part"]
    mine = F.when(F.col("mine"), F.col("sent"))
    earlier = Window.partitionBy("folder", "line").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy(*place).agg(F.max(mine).alias("last")).select(*place, F.max("last").over(earlier).alias("before"))
    before = written(before.where("before is not null"), "quotes-before")
    so_far = Window.partitionBy(*place).orderBy("sent", "mine").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = lines.withColumn("parent", F.max(mine).over(so_far)).where("not mine").join(before, place, "left")
    return found.select("folder", "sent", "level", "size", F.coalesce("parent", "before").alias("parent")).where("parent is not null")


def replies(messages: DataFrame) -> DataFrame:
    """(folder, sent, parent): which earlier message of its folder each message answers."""
    votes = originals(messages).groupBy("folder", "sent", "level", "parent").agg(F.sum("size").alias("size"))
    best = F.max(F.struct((-F.col("level")).alias("level"), "size", "parent")).alias("best")
    return votes.groupBy("folder", "sent").agg(best).select("folder", "sent", "best.parent")


def threads(links: DataFrame) -> DataFrame:
    """(folder, sent, root, depth) of every message that answers another."""
    at = written(links.select("folder", "sent", F.col("parent").alias("root"), F.lit(1).alias("depth")), "quotes-threads")
    while True:
        up = at.select("folder", F.col("sent").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        step = at.join(up, ["folder", "root"], "left")
        moved = written(step.select("folder", "sent", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "quotes-threads")
        at = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return at


def conversations(messages: DataFrame, folder: str, sent: str, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with ``conversation`` (order number of its first message), ``reply_to``, ``depth`` and ``body``.

    ``folder`` limits where quotes are looked up: a mailing list, a mailbox or a forum. ``sent`` orders its
    messages. Rows are sorted by folder, conversation and order.
    """
    given = messages.select(F.col(folder).alias("folder"), F.col(sent).alias("sent"), F.struct(*keep, F.lit(0).alias("_")).alias("kept"), _parser()(text).alias("p"))
    parsed = written(given.select("folder", "sent", "kept", "p.*"), "quotes-messages")
    links = written(replies(parsed), "quotes-replies")
    roots = threads(links)
    found = parsed.select("folder", "sent", "kept", "body").join(links, ["folder", "sent"], "left").join(roots, ["folder", "sent"], "left")
    out = written(found.select("*", F.coalesce("root", "sent").alias("conversation")), "quotes-conversations")
    out = out.orderBy("folder", "conversation", "sent")
    return out.select(
        F.col("folder").alias(folder), "conversation", F.col("sent").alias(sent), F.col("parent").alias("reply_to"),
        F.coalesce("depth", F.lit(0)).alias("depth"), *[F.col("kept")[k].alias(k) for k in keep], "body",
    )
