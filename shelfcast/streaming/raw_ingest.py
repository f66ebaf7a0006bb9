"""Append arriving export files, normalised, to the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.schemas import EXPORT_SCHEMA, RAW_COLUMNS
from shelfcast.streaming.sources import MAX_FILES_PER_TRIGGER, run_to_completion, stream_files


def ingest_raw(spark: SparkSession, export_path: str, raw_path: str, checkpoint: str,
               max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Normalise new export files into the raw table; returns the table.

    The file sink records committed batches in the table's metadata log and
    the checkpoint records consumed files, so a restart resumes where the
    last committed batch ended, and readers see only committed files.
    """
    lines = normalise_transactions(stream_files(spark, export_path, EXPORT_SCHEMA, max_files))
    writer = (
        lines.select(*RAW_COLUMNS)
        .writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_to_completion(writer)
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)
