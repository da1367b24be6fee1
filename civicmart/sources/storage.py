"""Where jobs keep what they store: stored tables, exports, stream checkpoints.

Everything a job writes lives under a shared folder that the cluster names
in ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Jobs never
fall back to a machine-local temporary folder: without a shared folder they
refuse to run.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``workspace(spark, "warehouse")``."""
    root = shared_root(spark)
    if "://" in root:
        return posixpath.join(root, *parts)
    return os.path.join(root, *parts)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stored table finished writing (its commit marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def source_state(spark: SparkSession, path: str) -> str:
    """Where a source is and what it holds now: changes when files are added, removed or rewritten."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    held = [status] if status.isFile() else list(fs.listStatus(hpath))
    files = sorted(f"{x.getPath()} {x.getLen()} {x.getModificationTime()}" for x in held)
    return hashlib.sha256("\n".join([str(status.getPath()), *files]).encode()).hexdigest()[:24]


def source_name(root: str) -> str:
    """A folder name for what is made from the tables under ``root``."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


@contextmanager
def folders_side_by_side(spark: SparkSession, folders: int = 64) -> Iterator[None]:
    """Meanwhile, a task that writes partition folders keeps up to so many open, where it else sorts its rows first.

    That spares the memory for the rows of a large file. With more folders in a task, the rest is sorted as usual.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, compression: str = "zstd") -> None:
    """Write ``df`` as a full replacement of the Parquet table at ``path``.

    The commit protocol writes the ``_SUCCESS`` marker only after every task
    has committed, so a stopped run leaves a table that ``is_complete``
    rejects and the next run rewrites.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and return the stored copy.

    This cuts the lineage of a model that later plans read many times: the
    stored copy is computed by one job (a reliable RDD checkpoint would run
    the plan twice unless cached) and survives the loss of executors.
    """
    import uuid

    spark = df.sparkSession
    path = workspace(spark, "materialized", spark.sparkContext.applicationId, f"{name}-{uuid.uuid4().hex}")
    write_table(df, path, compression="snappy")
    return spark.read.parquet(path)
