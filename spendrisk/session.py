"""The shared work folder of a session and the intermediate tables kept in it."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Intermediate tables written by this process and not yet removed.
_made: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors share.

    Where it is unset, a local session gets a private temporary folder. On a
    cluster such a folder would leave every executor writing to its own disk,
    so there a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendrisk-"))
    return sc.getCheckpointDir().rstrip("/")


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For intermediate tables that a plan reads several times: one job computes
    them, later reads are plain scans, and the copy survives the loss of
    executors. The table is removed when the surrounding ``temporary_tables``
    block ends, or else when the process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/spendrisk-{name}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables that ``stash`` makes inside the block when it ends.

    For jobs that have written their results by then; a frame that still reads
    a stashed table must not leave the block.
    """
    before = len(_made)
    try:
        yield
    finally:
        _remove(before)


def _remove(start: int = 0) -> None:
    sc = SparkContext._active_spark_context
    while len(_made) > start:
        path = _made.pop()
        if sc is not None and sc._jsc is not None:
            target = sc._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)


atexit.register(_remove)


# Stored tables that are replaced while they are in use ---------------------------

# Folders that this process wrote and may remove again.
_tracked: set[str] = set()


def keep_track(path: str) -> str:
    """Remember that this process writes ``path``, so that ``discard`` may remove it."""
    _tracked.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process wrote; any other stays."""
    if path in _tracked:
        target, fs = _hadoop_path(spark, path)
        fs.delete(target, True)
        _tracked.remove(path)


def _hadoop_path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _hadoop_path(spark, path)
    return fs.exists(target)


def subfolders(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """Names of the folders in ``path``; with ``complete`` only those whose writing has ended."""
    target, fs = _hadoop_path(spark, path)
    if not fs.exists(target):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(target) if s.isDirectory()]
    return sorted(n for n in names if not n.startswith("_") and (not complete or exists(spark, f"{path}/{n}/_SUCCESS")))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``; 0 if there is none."""
    target, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(target).getLength() if fs.exists(target) else 0
