"""Where jobs keep the tables they store.

Stored tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees them and lineage can be cut by
writing and re-reading. Each job run takes a fresh sub-folder of its own for
what only it needs, so runs never overwrite one another. Tables that every run
replaces lie at one place (see ``versions``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "metroflow"

# Paths this process has written in this run; only these may be replaced.
_WRITTEN_THIS_RUN: set[str] = set()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/{APP_FOLDER}/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _key(path: str) -> str:
    return path.rstrip("/")


def claim_for_replace(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only if it does not exist yet or this run created it.

    Replacing deletes the old files, so a table left by an earlier run or by
    someone else is never replaced; the caller gets an error instead.
    """
    if _key(path) not in _WRITTEN_THIS_RUN and path_exists(spark, path):
        raise FileExistsError(f"{path} exists and was not written by this run; refusing to replace it")
    _WRITTEN_THIS_RUN.add(_key(path))


def note_written(path: str) -> None:
    _WRITTEN_THIS_RUN.add(_key(path))


def commit_by_rename(spark: SparkSession, attempt: str, final: str) -> None:
    """Move a finished attempt folder to its final path (an atomic rename on HDFS and local disks)."""
    fs, src = _hadoop_path(spark, attempt)
    _, dst = _hadoop_path(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {attempt} to {final}")
    note_written(final)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; fails if it exists."""
    fs, p = _hadoop_path(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under ``path`` (names only), skipping markers."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith(("_", ".")) and n.endswith(suffix))
