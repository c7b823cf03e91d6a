"""Session helpers: where jobs keep their written tables and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster's ``spark.checkpoint.dir``.

    Written tables, stream progress and lineage cuts go there, so any executor
    can read them after another is lost. Only a local-mode session without a
    checkpoint folder (a test or a laptop run) gets a fresh one of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffline-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
