"""Find and remove benchmark passages in training documents.

Words are runs of digits, letters and non-ASCII characters after lower-casing A-Z. Every run of 13
consecutive words of a benchmark item is a window; an item with fewer words is one window. The
hashes of all windows go to the executors as one broadcast set. Documents are scanned against it
without a shuffle, and each hash hit is verified word by word.

The broadcast has a size bound: a larger benchmark is split into blocks, and the documents pass
once per block, written to shared storage in between.

Defined results: a null or empty text has no words and no hits; benchmark items without words match
nothing; a null item id still marks words but is not listed; equal windows of several items count
for each of them; repeated rows are judged one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from edgemeter.llm.common import slices, written

WINDOW = 13
MAX_BENCHMARK_BYTES = 8 << 20
MAX_HIT_SHARE = 1 / 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

HITS = "struct<n_words:bigint,ranges:array<struct<first:bigint,past:bigint>>,items:array<string>>"


def words_of(text: bytes) -> Iterator[bytes]:
    """The words of a UTF-8 text, found piece by piece so that a huge text stays one buffer."""
    text = text.lower()
    start = 0
    while start < len(text):
        gap = _GAP.search(text, min(start + _PIECE, len(text)))
        end = gap.start() if gap else len(text)
        yield from _WORD.findall(text, start, end)
        start = end


class WindowSet:
    """The windows of some benchmark items, hashed, with the words needed to verify a hit."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int = WINDOW):
        self.names = [None if name is None else str(name) for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        code = self.vocabulary.setdefault
        found: dict[int, dict[bytes, set[int]]] = {}
        for owner, (_, text) in enumerate(items):
            ids = np.array([code(w, len(self.vocabulary) + 1) for w in words_of(text or b"")], np.uint32)
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                found.setdefault(length, {}).setdefault(ids[i : i + length].tobytes(), set()).add(owner)
        self.owners = {length: [tuple(o) for o in by.values()] for length, by in found.items()}
        self.tables = {}
        for length, by in found.items():
            windows = np.frombuffer(b"".join(by), np.uint32).reshape(-1, length)
            hashes = self.hashes(windows.ravel(), length)[::length]
            order = np.argsort(hashes, kind="stable")
            bits = min(26, 8 + math.ceil(math.log2(len(by) + 1)))
            seen = np.zeros(1 << bits, bool)
            seen[hashes >> np.uint64(64 - bits)] = True
            self.tables[length] = (np.uint64(64 - bits), seen, hashes[order], order, windows)

    @staticmethod
    def hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of every run of ``length`` word codes."""
        n = max(0, len(ids) - length + 1)
        out = np.zeros(n, np.uint64)
        for k in range(length):
            out *= _MIX
            out += ids[k : k + n]
        return (out ^ (out >> np.uint64(29))) * _MIX

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: the verified positions and the number of the window there."""
        for length, (shift, seen, hashes, order, windows) in self.tables.items():
            own = self.hashes(ids, length)
            at = np.flatnonzero(seen[own >> shift])
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            while len(at):  # windows that share a hash are tried one after another
                at, low, high = (x[low < high] for x in (at, low, high))
                which = order[low]
                same = (windows[which] == ids[at[:, None] + np.arange(length)]).all(axis=1)
                if same.any():
                    yield length, at[same], which[same]
                low = low + 1

    def scan(self, texts: list[bytes | None]) -> list[dict]:
        """Word count, hit word ranges and matched items of each text."""
        get = self.vocabulary.get
        coded = [np.fromiter(map(get, words_of(t or b""), repeat(0)), np.uint32) for t in texts]
        out = [{"n_words": len(c), "ranges": [], "items": []} for c in coded]
        if not self.tables:
            return out
        gap = np.zeros(1, np.uint32)  # no window holds code 0, so none spans two texts
        starts = np.cumsum([0] + [len(c) + 1 for c in coded])
        ids = np.concatenate([x for c in coded for x in (c, gap)])
        edges = np.zeros(len(ids) + 1, np.int32)
        windows: dict[int, set] = {}
        for length, at, which in self.matches(ids):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            docs = np.searchsorted(starts, at, "right") - 1
            for doc, w in np.unique(np.stack([docs, which]), axis=1).T.tolist():
                windows.setdefault(doc, set()).add((length, w))
        if windows:
            hit = np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)
            turns = np.flatnonzero(np.diff(hit))
            for first, past in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True):
                doc = int(np.searchsorted(starts, first, "right")) - 1
                base = int(starts[doc])
                out[doc]["ranges"].append({"first": first - base, "past": past - base})
        for doc, found in windows.items():
            owners = {o for length, w in found for o in self.owners[length][w]}
            out[doc]["items"] = sorted({self.names[o] for o in owners} - {None})
        return out


def _scanner(shared):
    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))),
            ("items", pa.list_(pa.string())),
        ])
        windows = shared.value
        for batch in batches:
            rows = [row for part in slices(batch) for row in windows.scan(part.to_pylist())]
            yield pa.array(rows, kind)

    return scan


def with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "hits",
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add a struct ``into``: word count, hit word ranges (end exclusive) and matched item ids."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = max(1, math.ceil(size / max_benchmark_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(WindowSet([(r.id, r.text and bytes(r.text)) for r in part]))
        found = _scanner(shared)(F.col(text).cast("binary"))
        if not block:
            documents = documents.withColumn(into, found)
            continue
        hits = _merged(F.col("row")[into], F.col("more")).alias(into)
        rows = written(documents, "decontamination").select(F.struct("*").alias("row"), found.alias("more"))
        documents = rows.select(*[hits if c == into else F.col("row")[c].alias(c) for c in documents.columns])
    return documents


def _merged(a: Column, b: Column) -> Column:
    """Hits of two benchmark blocks as one: overlapping ranges join."""
    ranges = F.array_sort(F.concat(a["ranges"], b["ranges"]))
    empty = F.slice(ranges, 1, 0)

    def add(done: Column, r: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["first"].alias("first"), F.greatest(last["past"], r["past"]).alias("past"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(wider))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["past"] < r["first"])
        return F.when(apart, F.concat(done, F.array(r))).otherwise(joined)

    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(ranges, empty, add).alias("ranges"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """How many words of the document lie inside benchmark windows."""
    return F.aggregate(hits["ranges"], F.lit(0).cast("bigint"), lambda n, r: n + r["past"] - r["first"])


def is_contaminated(hits: Column, share: float = MAX_HIT_SHARE) -> Column:
    """True where at least ``share`` of the words, and one at least, are benchmark words."""
    per = F.lit(round(1 / share)).cast("bigint")
    return (hit_words(hits) > 0) & (hit_words(hits) * per >= hits["n_words"])


@F.arrow_udf(StringType())
def without_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """The text with the hit ranges cut out, from the first hit word to the end of the last."""
    out = []
    for text, found in zip(texts, hits, strict=True):
        text, ranges = text.as_py(), found.as_py() and found.as_py()["ranges"]
        if not text or not ranges:
            out.append(text)
            continue
        data = text.encode()
        spans = [m.span() for m in _WORD.finditer(data.lower())]
        kept, at = [], 0
        for r in ranges:
            kept.append(data[at : spans[r["first"]][0]])
            at = spans[r["past"] - 1][1]
        out.append(b"".join([*kept, data[at:]]).decode())
    return pa.array(out, pa.string())
