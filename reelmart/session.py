"""Session helpers: the shared checkpoint folder and fresh work locations under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``), stream checkpoints and scratch outputs
    all live under it, so they survive the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reelmart/{name}-{uuid.uuid4().hex}"
