"""Streaming reads of file tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import storage

# Files per micro-batch unless a job is given another number: it bounds the
# size of a batch on a large backlog.
MAX_FILES_PER_TRIGGER = 64


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of a table, a folder or a single file.

    A single file is watched through its folder with a name filter, since a
    file stream source watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    fs, hpath = storage.hadoop_path(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        reader = reader.option("pathGlobFilter", os.path.basename(path.rstrip("/")))
        path = os.path.dirname(path.rstrip("/"))
    return reader.parquet(path)


def run_to_completion(writer) -> None:
    """Process everything available now, then stop (``availableNow``)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch; names sort in batch order."""
    return f"{path}/batch={batch_id:012d}"


def committed_batches(spark: SparkSession, path: str, up_to: int | None = None) -> list[str]:
    """Folders of the batches whose write finished, oldest first."""
    folders = [f"{path}/{n}" for n in storage.list_children(spark, path) if n.startswith("batch=")]
    last = None if up_to is None else batch_folder(path, up_to)
    return [f for f in folders if (last is None or f <= last) and storage.is_committed(spark, f)]
