"""Running counts of rows and of lines each cleaning rule rejects."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import rejection_rules
from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.schemas import EXPORT_SCHEMA
from shelfcast.streaming.sources import (
    MAX_FILES_PER_TRIGGER,
    batch_folder,
    committed_batches,
    run_to_completion,
    stream_files,
)


def rule_counts(lines: DataFrame) -> DataFrame:
    """One row: how many lines fail each rule, fail any, and were seen."""
    rules = rejection_rules()
    failed = [F.count_if(condition).alias(name) for name, condition in rules.items()]
    any_rule = reduce(or_, rules.values())
    return lines.agg(*failed, F.count_if(any_rule).alias("any"), F.count("*").alias("rows_seen"))


def count_rejections(spark: SparkSession, export_path: str, counts_path: str,
                     checkpoint: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Keep the six running counts current; returns them.

    The counts are one row of a streaming aggregation, kept in the state
    store of the checkpoint. Each batch stores the complete current counts
    in its own folder (a replayed batch rewrites only its own folder, with
    the same values); the newest committed batch folder holds the counts.
    """
    lines = normalise_transactions(stream_files(spark, export_path, EXPORT_SCHEMA, max_files))
    counts = rule_counts(lines)

    def store(batch: DataFrame, batch_id: int) -> None:
        by_rule = batch.unpivot([], batch.columns, "rule", "rows_failed")
        by_rule.coalesce(1).write.mode("overwrite").parquet(batch_folder(counts_path, batch_id))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    run_to_completion(writer)
    return latest_counts(spark, counts_path)


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts stored by the newest committed batch."""
    batches = committed_batches(spark, counts_path)
    if not batches:
        raise FileNotFoundError(f"no committed counts under {counts_path}")
    return spark.read.parquet(batches[-1])
