"""Where jobs keep their tables, and how they commit them.

Jobs write under one shared folder: the folder the cluster names in
``spark.checkpoint.dir`` (also used for ``DataFrame.checkpoint``). A local
session without that setting gets a fresh temporary folder; a cluster
session without it is refused, since a machine-local folder would not be
visible to other executors.

A written table counts as committed once its ``_SUCCESS`` marker exists, so
a write that died halfway is treated as absent. Tables that must never be
changed in place (champions, models) are written as numbered versions.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """The shared folder of this session, creating a local one if allowed."""
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {_ROOT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_location(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Stable folder for a job's outputs over one input folder.

    The library version is part of the path, so snapshots, checkpoints and
    tables written by another version of the code are never picked up.
    """
    from shelfcast import __version__

    source = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([workspace(spark), "shelfcast", f"v{__version__}", digest, *parts])


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the workspace."""
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return "/".join([workspace(spark), "shelfcast", "runs", *parts, stamp])


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table write to ``path`` finished (its marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging areas only)."""
    fs, hpath = hadoop_path(spark, path)
    fs.delete(hpath, True)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a path that must not exist yet; returns the path."""
    if partition_by:
        # One task per partition value: one file per folder, not one per task.
        writer = df.repartition(*partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.mode("errorifexists").parquet(path)
    return path


def version_name() -> str:
    """A new version folder name; names sort in creation order."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``base``; never touches old ones.

    The newest committed version is the table's current content, so a
    write replaces the table for new readers while DataFrames already
    reading an older version stay valid. Pruning old versions is left to
    the storage retention policy.
    """
    return write_new(df, f"{base.rstrip('/')}/{version_name()}", partition_by)


def store(spark: SparkSession, df: DataFrame, base: str,
          partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``base`` and read it back."""
    return spark.read.parquet(write_version(df, base, partition_by))


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest committed version under ``base``, or None."""
    for name in reversed(list_children(spark, base)):
        path = f"{base.rstrip('/')}/{name}"
        if name.startswith("v") and is_committed(spark, path):
            return path
    return None


def file_mark(spark: SparkSession, df: DataFrame) -> str:
    """A digest of the names, sizes and times of the files that ``df`` reads."""
    digest = hashlib.sha1()
    for name in sorted(df.inputFiles()):
        fs, hpath = hadoop_path(spark, name)
        status = fs.getFileStatus(hpath)
        digest.update(f"{name} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
