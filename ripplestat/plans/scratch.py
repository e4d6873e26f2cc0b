"""Where jobs write: a fresh folder under the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_folder(spark)}/ripplestat-runs/{label}-{uuid.uuid4().hex}"
