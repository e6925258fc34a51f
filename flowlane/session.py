"""Where jobs keep their own state: checkpoints, landed tables, scratch logs.

Everything a job writes for itself goes under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temp
folder, so lost executors and restarted drivers find it again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if checkpoint:
            root = checkpoint
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; flowlane needs a shared folder for its state")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root, unique to one run of a job."""
    return f"{shared_root(spark)}/flowlane/{name}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a local or mounted disk. One without a scheme is taken to be where checkpoints are."""
    for place in (path, spark.sparkContext.getCheckpointDir() or ""):
        scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/", place)
        if scheme:
            return scheme[1].lower() == "file"
    return False


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for what starts inside; the caller's own value comes back."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Spark's own file listing."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise
    return True
