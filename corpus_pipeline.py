"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, in the columns it was given;
the last returns the packed pieces. ``run`` writes every stage to shared storage before the next begins, so
a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm import boilerplate, decontamination, neardup, packing, quality
from edgemeter.llm.common import without, written
from edgemeter.llm.queries import QUALITY_THRESHOLD, held_out
from edgemeter.sources.tables import read_table, spread


def beside(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as ``row`` beside the columns a stage works on, so that no name of its own meets one of the user's."""
    return docs.select(F.struct("*").alias("row"), *columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the rule ensemble, learned from ``labels``, scores as junk."""
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = beside(docs, "text").withColumn("stats", quality.statistics("text"))
    return scored.where(model.score(F.col("stats")) >= QUALITY_THRESHOLD).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that other sites showed before; documents made of nothing else go."""
    clean = boilerplate.without_boilerplate(beside(docs, "doc_id", "text", "source"))
    clean = clean.where("n_removed = 0 or trim(both ' \n' from clean_text) != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("clean_text").cast("bigint")).otherwise(F.col("row.n_chars"))
    values = {"text": F.col("clean_text"), "n_chars": n_chars}
    return clean.select(*[values.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def with_own_ids(rows: DataFrame) -> DataFrame:
    """Add ``id``, which no two rows share, and drop rows that repeat both ``doc_id`` and ``text``.

    Only null ids, and further texts of a repeated id, get a new one. It is made from id and text and larger
    than usual ids, so that a document with an id of its own is kept before them.
    """
    text = F.xxhash64("text")
    ids = rows.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min(text).alias("first"))
    repeated = written(ids.where("n > 1").select("doc_id", "first"), "pipeline-repeated")
    nameless = rows.where("doc_id is null")
    if repeated.isEmpty() and nameless.isEmpty():
        return rows.withColumn("id", F.col("doc_id"))
    new = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    again = rows.join(repeated, "doc_id").withColumn("id", F.when(text == F.col("first"), F.col("doc_id")).otherwise(new))
    once = rows.where("doc_id is not null").join(repeated, "doc_id", "left_anti").withColumn("id", F.col("doc_id"))
    others = again.drop("first").unionByName(nameless.withColumn("id", new)).dropDuplicates(["id"])
    return written(once.unionByName(others), "pipeline-own-ids")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id."""
    named = with_own_ids(beside(docs, "doc_id", "text"))
    copies = neardup.grouped(named, "id").where(~F.col("kept")).select("id")
    return without(named, written(copies, "pipeline-copies"), "id").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents of which a twentieth or more is benchmark text."""
    found = decontamination.with_hits(beside(docs, "text"), read_table(spark, folder, "benchmark"))
    return found.where(~decontamination.is_contaminated(F.col("hits"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("line dedup", without_shared_lines),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spread(read_table(spark, folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
