"""Where jobs keep their tables and stream checkpoints.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder, so that
tables and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tripflow/{purpose}-{uuid.uuid4().hex[:12]}"
