"""Session helpers: shared folders for checkpoints and staged writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system.  Only when it is unset
    (a local test session) is a folder under the system temp dir taken and
    written back to the session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        import tempfile

        root = tempfile.mkdtemp(prefix="daybook-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand rows to Python at most ``rows`` at a time; a smaller setting stays.

    For tables of long texts: Spark's own 10,000 rows can take tens of megabytes, which the executor and each Python worker hold several times.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, on any file system that Spark reaches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(matching_paths(spark, path))


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
