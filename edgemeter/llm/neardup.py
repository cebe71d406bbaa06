"""Group documents whose sets of five-word shingles are nearly the same.

Each distinct set gets a sketch by rounds of hashed bin placement: a round throws every shingle into one of
128 bins and keeps the smallest value per bin; rounds go on until no bin is empty, and from round 128 on
each serves one bin, which fills it for sure. Bins filled in earlier rounds stay as they are, so two sketches
agree in a bin with a chance equal to the similarity of the sets. Bands of four bins select candidates:
a pair at the threshold shares none of the 32 bands with a chance of one in 200,000.

Candidates are confirmed on the full sets, in two passes, so that a large group of copies costs as many
comparisons as it has members. First every set is compared with the leader of each of its buckets.
Then buckets that still hold unconnected sets are searched through an index of their shingles, in blocks
of bounded size, which finds every link between unconnected sets without listing pairs. Copies of one text
are one set throughout. Links never leave Spark; components grow by exchanging smallest ids.

Defined results: texts without words, and null texts, have no shingles and link with nothing; a text of
fewer than five words is one shingle; rows that share an id are one document; a null id is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.common import among, mixed, slices, word_hashes, written

SHINGLE = 5
BINS = 128
BAND = 4
PERCENT = 75
#: Comparisons with one leader that a task makes before another task shares the work.
TOGETHER = 64
#: Shingles of a bucket that are indexed together; a larger bucket is searched block against block.
BLOCK_SHINGLES = 1 << 19
_STEP = np.uint64(0xA0761D6478BD642F)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words."""
    words = word_hashes((text or b"").lower())
    size = min(SHINGLE, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        runs = runs * _STEP + words[k : k + len(runs)]
    return np.unique(mixed(runs))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 128 values per set; sets must not be empty."""
    out = np.full((len(sets), BINS), np.iinfo(np.uint64).max)
    flat = out.ravel()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    for turn in range(2 * BINS):
        hashes = mixed(items + np.uint64((turn + 1) * int(_STEP) % (1 << 64)))
        bins = (hashes >> np.uint64(57)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, owner * BINS + bins, np.uint64(turn) << np.uint64(56) | hashes & np.uint64((1 << 56) - 1))
        open_sets = (out == np.iinfo(np.uint64).max).any(axis=1)
        if not open_sets.any():
            break
        stays = open_sets[owner]
        owner, items = owner[stays], items[stays]
    return out


def bands(rows: np.ndarray) -> np.ndarray:
    """One key per band of four bins; keys of different bands differ."""
    parts = rows.reshape(len(rows), BINS // BAND, BAND)
    keys = np.broadcast_to(np.arange(1, BINS // BAND + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        keys = mixed(keys * _STEP + parts[:, :, k])
    return keys.view(np.int64)


SKETCH = "struct<n_shingles:bigint,a:bigint,b:bigint,bands:array<bigint>>"


def _sketcher():
    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, names, keys = [], [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.int64)]
            for part in slices(batch):
                sets = [shingle_set(t) for t in part.to_pylist()]
                sizes += map(len, sets)
                names.append(np.array([(s.sum(), mixed(s ^ _STEP).sum()) for s in sets], np.uint64))
                keys.append(bands(sketches([s for s in sets if len(s)])).ravel())
            n = np.array(sizes, np.int64)
            name = np.concatenate(names).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(n > 0)]).astype(np.int32) * (BINS // BAND)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(keys))
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(name[:, 0]), pa.array(name[:, 1]), lists], ["n_shingles", "a", "b", "bands"])

    return sketch


def _confirm(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each member with its leader, whose row comes first; pass on the pairs that are alike enough."""
    place, leader = None, None
    for batch in rows:
        out = []
        for part_start in range(0, len(batch), 256):
            part = batch.slice(part_start, 256)
            for at, salt, member, text in zip(*(part[c].to_pylist() for c in ("leader", "salt", "node", "text")), strict=True):
                own = shingle_set(text)
                if member == at:
                    place, leader = (at, salt), own
                elif place == (at, salt):
                    both = len(leader) + len(own) - len(np.union1d(leader, own))
                    if 100 * both >= PERCENT * (len(leader) + len(own) - both):
                        out.append((member, at))
        columns = list(zip(*out, strict=True)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "leader"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose full sets are alike enough.

    A leader with many members is sent to several tasks, each of which compares some of them.
    """
    pairs = written(pairs, "neardup-pairs")
    busy = written(pairs.groupBy("leader").count().where(F.col("count") > TOGETHER), "neardup-busy")
    share = F.coalesce(F.ceil(F.col("count") / TOGETHER), F.lit(1))
    dealt = pairs.join(busy, "leader", "left").select("leader", F.pmod(F.xxhash64("node"), share).alias("salt"), "node")
    places = dealt.unionByName(dealt.select("leader", "salt", F.col("leader").alias("node")).distinct())
    rows = places.join(texts, "node").repartition("leader", "salt")
    rows = rows.sortWithinPartitions("leader", "salt", F.col("node") != F.col("leader"))
    return rows.select("leader", "salt", "node", "text").mapInArrow(_confirm, "node long, leader long")


def missing_links(sets: list[np.ndarray], nodes: np.ndarray, names: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between sets of different components, one for each set and component it reaches.

    Only sets outside the most common component look for partners, so copies that are connected already
    cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owners = items[order], np.repeat(np.arange(len(sets)), sizes)[order]
    values, times = np.unique(names, return_counts=True)
    for x in np.flatnonzero(names != values[times.argmax()]):
        low, high = (np.searchsorted(items, sets[x], side) for side in ("left", "right"))
        ends = np.cumsum(high - low)
        at = np.repeat(high - ends, high - low) + np.arange(ends[-1])
        both = np.bincount(owners[at], minlength=len(sets))
        alike = (100 * both >= PERCENT * (sizes[x] + sizes - both)) & (names != names[x])
        for y in np.flatnonzero(alike)[np.unique(names[alike], return_index=True)[1]]:
            yield int(nodes[x]), int(nodes[y])


def _search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find missing links within each run of rows of one bucket and pair of blocks."""
    place, group = None, []

    def links() -> pa.RecordBatch:
        found = []
        if len({name for _, name, _ in group}) > 1:
            nodes, names, sets = zip(*group, strict=True)
            found = list(missing_links(list(sets), np.array(nodes), np.array(names)))
        columns = list(zip(*found, strict=True)) or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "leader"])

    for batch in rows:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            for *at, node, name, text in zip(*(part[c].to_pylist() for c in ("band", "low", "high", "node", "component", "text")), strict=True):
                if at != place:
                    yield links()
                    place, group = at, []
                group.append((node, name, shingle_set(text)))
    yield links()


def missed(named: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (node, leader) between sets that share a bucket but have different components so far."""
    totals = named.groupBy("band").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.sum("size").alias("total"))
    totals = totals.where("first < last").select("band", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    rest = named.join(written(totals, "neardup-open"), "band")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    rest = rest.select("band", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rest = rest.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "component")
    cell = ["band", "low", "high"]
    rows = rest.join(texts, "node").repartition(*cell).sortWithinPartitions(*cell)
    return rows.select(*cell, "node", "component", "text").mapInArrow(_search, "node long, leader long")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, component)."""
    links = links.select("node", F.col("leader").alias("other"))
    links = written(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))), "neardup-links")
    found = written(links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "neardup-components")
    while True:
        label = found.select(F.col("node").alias("other"), "component")
        heard = links.join(label, "other").select("node", "component").unionByName(found)
        heard = written(heard.groupBy("node").agg(F.min("component").alias("component")), "neardup-heard")
        jump = heard.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = heard.join(jump, "component").select("node", F.col("next").alias("component"))
        after = written(after, "neardup-components")
        total = lambda df: df.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total(after) == total(found):
            return after
        found = after


def grouped(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``."""
    documents = documents.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    sketched = written(documents.select("id", _sketcher()("text").alias("s")).select("id", "s.*"), "neardup-sketches")
    sets = sketched.where("n_shingles > 0 and id is not null").groupBy("a", "b")
    sets = written(sets.agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "neardup-sets")

    places = sets.select("node", "size", F.explode("bands").alias("band"))
    buckets = places.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    buckets = written(buckets.where("leader < last").select("band", "leader"), "neardup-buckets")
    members = written(places.join(buckets, "band"), "neardup-members")
    texts = written(among(documents.withColumnRenamed("id", "node"), members.select("node"), "node"), "neardup-texts")

    alike = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * PERCENT
    sizes = sets.select(F.col("node").alias("leader"), F.col("size").alias("other_size"))
    stars = members.where("node != leader").select("node", "size", "leader").distinct()
    stars = stars.join(sizes, "leader").where(alike).select("node", "leader")
    links = written(confirmed(stars, texts), "neardup-links")

    named = members.join(components(links), "node", "left")
    named = written(named.withColumn("component", F.coalesce("component", "node")), "neardup-named")
    names = components(links.unionByName(missed(named, texts)))

    labels = sets.join(names, "node", "left").select("a", "b", F.coalesce("component", "node").alias("component"))
    labels = written(labels, "neardup-labels")
    out = sketched.select("id", "n_shingles", "a", "b").join(labels, ["a", "b"], "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    out = out.select(F.col("id").alias(key), "n_shingles", group.alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
