"""Folders for intermediate results and job outputs.

Jobs never invent a machine-local folder: everything goes under the shared
checkpoint folder the session names (``spark.checkpoint.dir``), which every
executor can reach and which survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder every executor can reach"
        )
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/velotally-runs/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def refuse_existing(spark: SparkSession, paths: list[str]) -> None:
    """Fail before any work when one of the output folders already exists."""
    existing = [p for p in paths if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {', '.join(existing)}")
