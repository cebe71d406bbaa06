"""Remove lines that many sites share, keeping one copy of each.

A HyperLogLog sketch of the sites is kept for every line and merged by aggregation, so a line on every
page costs no more than a rare one. Lines whose estimate lies near the threshold are counted exactly.
The first document that holds a boilerplate line keeps it; all others lose it. A passage of more than
``LONG_WORDS`` words is hardly written twice by chance, so two sites are enough for it; shorter lines need more.

Everything runs as DataFrame expressions. Texts are shuffled once, to meet the positions of the lines that
go; all other steps carry hashes.

Defined results: a null text stays null; lines are compared in lower case without outer blanks; lines
shorter than ``min_chars`` and empty ones stay; a null site is no site; repeated rows of one document are
treated alike; a text of which every line goes becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.common import written

MIN_SITES = 3
LONG_MIN_SITES = 2
LONG_WORDS = 50
MIN_CHARS = 16
SKETCH_BITS = 10
#: Three standard errors of a sketch with 2^10 registers.
BAND = 0.1


def hashed_lines(documents: DataFrame, key: str, text: str, site: str, min_chars: int) -> DataFrame:
    """One narrow row per line: document, position, two hashes of the line, whether it is long, hash of the site."""
    lines = documents.select(
        F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text")).alias("doc"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        F.posexplode(F.split(text, "\n", -1)).alias("at", "line"),
    ).withColumn("line", F.lower(F.trim("line")))
    long_enough = lines.where(F.length("line") >= min_chars)
    is_long = (F.length("line") > 2 * LONG_WORDS) & (F.regexp_count("line", F.lit(r"\S+")) > LONG_WORDS)
    return long_enough.select("doc", "site", "at", is_long.alias("long"), F.xxhash64("line").alias("line"), F.hash("line").alias("check"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites, or ``LONG_MIN_SITES`` if long, with the document and position that keep them."""
    line = ["line", "check"]
    needed = F.when(F.max("long"), F.least(F.lit(LONG_MIN_SITES), F.lit(min_sites))).otherwise(F.lit(min_sites))
    sketched = lines.groupBy(*line).agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min(F.struct("doc", "at")).alias("first"), needed.alias("needed")
    )
    sketched = sketched.select(*line, "first", "needed", F.hll_sketch_estimate("sites").alias("sites"))
    likely = written(sketched.where(F.col("sites") >= F.col("needed") * (1 - BAND)), "boilerplate")
    sure = likely.where(F.col("sites") > F.col("needed") * (1 + BAND)).select(*line, "first")
    near = likely.where(F.col("sites") <= F.col("needed") * (1 + BAND)).select(*line, "first", "needed")
    exact = lines.where("site is not null").join(near.select(*line), line).groupBy(*line, "site").agg(F.lit(1).alias("one"))
    exact = exact.groupBy(*line).agg(F.count(F.lit(1)).alias("n"))
    return sure.unionByName(near.join(exact, line).where("n >= needed").select(*line, "first"))


def _mask(positions: Column) -> Column:
    """A byte per line, ``1`` where it goes, from the positions in rising order."""
    before = lambda i: F.when(i > 0, F.get(positions, i - 1)).otherwise(F.lit(-1))
    marks = F.transform(positions, lambda p, i: F.concat(F.repeat(F.lit("0"), p - before(i) - 1), F.lit("1")))
    return F.array_join(marks, "").cast("binary")


def without_boilerplate(
    documents: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
    min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Add ``clean_text`` and ``n_removed`` to every document; columns that have these names already are replaced."""
    lines = written(hashed_lines(documents, key, text, site, min_chars), "lines")
    found = lines.join(shared_lines(lines, min_sites), ["line", "check"])
    found = found.where(F.struct("doc", "at") != F.col("first"))
    gone = found.groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    own_key, own_text = F.col("row")[key], F.col("row")[text]
    same = own_key.eqNullSafe(F.col("doc.id")) & (F.xxhash64(own_text) == F.col("doc.text"))
    joined = documents.select(F.struct("*").alias("row")).join(gone, same, "left").withColumn("mask", _mask(F.col("gone")))
    stays = lambda line, i: F.coalesce(F.substring(F.col("mask"), i + 1, F.lit(1)) != F.lit(b"1"), F.lit(True))
    kept = F.array_join(F.filter(F.split(own_text, "\n", -1), stays), "\n")
    new = {
        "clean_text": F.when(F.col("gone").isNull(), own_text).otherwise(kept),
        "n_removed": F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("bigint"),
    }
    given = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in new]
    return joined.select(*given, *[value.alias(name) for name, value in new.items()])
