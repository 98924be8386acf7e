"""Where jobs keep durable intermediate output.

Jobs that write tables or checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. They never fall back to a folder on
one machine: if the setting is missing the job stops with a clear error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/crease/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/crease-rdd")
