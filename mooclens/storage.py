"""Where jobs keep state: the cluster's shared checkpoint folder.

The folder is read from the session (``spark.checkpoint.dir``, or the
context's checkpoint directory).  Only a local-mode session without one
gets a fresh folder of its own; a cluster session without one is an error,
because a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="mooclens-checkpoints-")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/ML checkpointing has a directory; returns the checkpoint root."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's state or output under the checkpoint root.

    With ``run_id`` the folder is stable across restarts of the same run;
    without it every call gets a fresh folder.
    """
    return os.path.join(checkpoint_root(spark), "mooclens", job, run_id or uuid.uuid4().hex)


def source_dir(spark: SparkSession, job: str, base: str) -> str:
    """A job's folder for one folder of tables: the same on each run, so that later runs find what earlier ones kept."""
    return job_dir(spark, job, hashlib.sha256(base.encode()).hexdigest()[:16])


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back: computed once, and nothing stays in the executors' memory."""
    path = job_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
