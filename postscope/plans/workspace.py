"""Where jobs keep the tables, models and stream state they write.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir``, so that written tables and stream checkpoints
survive the loss of an executor.  Only a local-mode session without that
setting gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.  A local session without one gets
    a fresh temporary folder; a cluster session must name a shared one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="postscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "postscope", f"{job}-{uuid.uuid4().hex[:12]}")


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of all runs of ``job``, for outputs that a rerun supersedes."""
    return os.path.join(checkpoint_root(spark), "postscope", job)
