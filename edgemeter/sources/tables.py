"""Loading the landed tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives pushdown and column pruning."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when a scan yields fewer splits than the cluster can run.

    Parsing access-log lines is CPU-bound; a landed table stored as a single
    row group would otherwise be parsed by one task. Large inputs already
    have more splits than cores and are returned unchanged (no shuffle).
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
