"""Session settings the jobs rely on, and per-run working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their stores, staged rows and stream checkpoints below it, so
    on a cluster everything lands on shared storage that survives the loss
    of an executor. The setting is read, never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/edgemeter/{name}-{uuid.uuid4().hex[:12]}"
