"""Scratch tables that cut the lineage of iterative jobs.

Iterative jobs (graph walks, label propagation) write each round's state as a
Parquet table and read it back, so a lost executor only costs the current
round, the plan does not grow with the number of rounds, and the optimizer
sees real file sizes for its join choices.

The scratch root is the cluster's shared checkpoint folder, taken from the
session (``spark.checkpoint.dir`` or the SparkContext's checkpoint directory).
Only when neither is set and Spark runs in local mode does this module make a
private temporary folder and register it, which is what unit tests rely on.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class ScratchDirUnset(RuntimeError):
    """No shared checkpoint folder is configured on a cluster session."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of ``spark``, registering one in local mode only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = getattr(spark, "sparkContext", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if sc is None or not master.startswith("local"):
        raise ScratchDirUnset(
            "set spark.checkpoint.dir to a folder on shared storage that every executor can read"
        )
    root = tempfile.mkdtemp(prefix="pipelens-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


class Scratch:
    """A run-scoped folder under the checkpoint root for written intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/pipelens/{job}-{uuid.uuid4().hex}"
        self._n = 0

    def write(self, df: DataFrame, label: str) -> str:
        """Write ``df`` as Parquet under this run's folder and return the folder's path."""
        self._n += 1
        path = f"{self.path}/{self._n:03d}-{label}"
        df.write.parquet(path)
        return path

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as Parquet under this run's folder and return a DataFrame over the files."""
        return self.spark.read.parquet(self.write(df, label))


def filesystem(root: str):
    """``(pyarrow filesystem, path)`` for a local path, a ``file:`` URI or any URI pyarrow knows."""
    import pyarrow.fs as pafs
    from urllib.parse import urlparse

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(root).path
    if "://" in root:
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))
    return pafs.LocalFileSystem(), os.path.abspath(root)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and folder that Spark itself would use for it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows; reads at most one row."""
    return len(df.take(1)) == 0
