"""Session-level helpers: where jobs may write intermediate tables.

Intermediate tables (checkpoints, staged cleaned lines) go under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must be
given; only a local session without it gets a private folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


_scope = threading.local()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one job's output: under the current run
    folder (see :func:`run_folder`) or else under the checkpoint root."""
    root = getattr(_scope, "root", None) or checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}"
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size skew thresholds."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Scope in which the session has other settings. A streaming query that starts in it keeps them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint root and return a
    DataFrame reading it back.

    Used where a result feeds several later jobs: the work runs once, lineage is
    cut (a lost executor re-reads files instead of recomputing the plan), and
    later scans get column pruning and row-group statistics.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created, through the Hadoop file system
    that Spark itself writes with (local, HDFS or object stores alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


@contextmanager
def run_folder(spark: SparkSession, name: str, keep: bool = False):
    """Scope for one run's intermediate tables.

    Inside the ``with`` block, :func:`scratch_path` and :func:`materialize`
    place their folders in a new run folder; on leaving it the run folder is
    deleted (unless ``keep``), so monthly runs do not pile up copies of their
    input. DataFrames reading those tables must not be used afterwards.
    """
    root = scratch_path(spark, name)
    previous = getattr(_scope, "root", None)
    _scope.root = root
    try:
        yield root
    finally:
        _scope.root = previous
        if not keep:
            remove_folder(spark, root)
