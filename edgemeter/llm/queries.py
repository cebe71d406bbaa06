"""The text operators applied to the tables of a folder, each to every row and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter.llm import boilerplate, decontamination, neardup, packing, quality, secrets, topk, toxicity
from edgemeter.sources.tables import read_table, spread


FOLDS = 5
QUALITY_THRESHOLD = 0.3
#: Vectors whose id this divides are searched for among all others.
SEARCHED = 100


def held_out(key: str = "doc_id"):
    """True for the fifth of the documents whose labels no model may see."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: benchmark words and items found in it, and whether it counts as contaminated."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    hits = F.col("hits")
    found = decontamination.with_hits(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        decontamination.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(hits).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability of good quality, from rules learned on labels outside the held-out fifth."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = quality.train(documents, labels)
    scored = documents.withColumn("stats", quality.statistics("text"))
    scored = scored.select("doc_id", held_out().alias("held_out"), model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probabilities of junk and of toxic text, the second model building on the first."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    labels = read_table(spark, folder, "labels").where(~held_out())
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.train(documents, labels, ["junk", "toxic"])
    scored = documents.withColumn("p", chain.probabilities("text"))
    scored = scored.select("doc_id", held_out().alias("held_out"), F.col("p")[0].alias("junk_score"), F.col("p")[1].alias("score"))
    return scored.withColumn("toxic", F.col("score") >= chain.thresholds[1])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of each fixed form, and all spans with those found by guess cost."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = documents.withColumn("found", secrets.secret_spans("text", secrets.common_words(documents)))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece: which tokens of a document lie where in which training sequence."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spread(read_table(spark, folder, "documents").select("doc_id", "text")), tokenizer)


def cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without lines that other sites already showed, and how many went."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return boilerplate.without_boilerplate(documents).select("doc_id", "n_removed", "clean_text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near copies, and whether it stands for the group."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    return neardup.grouped(documents)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per hundredth vector: the ten others with the largest inner product of scaled whole numbers."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % SEARCHED == 0), 10)
