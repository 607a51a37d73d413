"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar buckets are UTC dates of the start instant; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Intermediate tables and stream checkpoints go there, never to a
    machine-local temporary folder, so a lost executor loses no state.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    return d.rstrip("/")


def lake_dir(spark: SparkSession, source_dir: str) -> str:
    """The lake built from the raw tables in `source_dir`, under the shared folder."""
    named = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(named.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/activity_lake/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/DataFrame checkpoints at the shared folder and return it."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d
