"""Keep the all-products daily fact current as invoice lines arrive.

Exact distinct order counts cannot be kept by a streaming aggregate, and
late lines must still count in their own day. The job therefore keeps an
invoice-level table, (product, day, invoice) with unit and revenue sums, and
each micro-batch:

1. reduces its clean lines to (product, day, invoice) partial sums and adds
   them as a folder of its own;
2. recomputes the fact rows of the products and days it touches from the
   partial sums of all batches so far, and adds those as a folder, too.

On reading, the newest row of a product and day is the fact. Nothing stored
earlier is changed or deleted. A stop halfway leaves a batch without its
commit marker; readers pass over it, and the restart writes the same batch
again, so nothing is lost or counted twice. Work is spread by product, day and
invoice, so a busy day is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import clean_transactions
from shelfcast.sources import storage
from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.schemas import DAILY_COLUMNS, EXPORT_SCHEMA
from shelfcast.streaming.sources import (
    MAX_FILES_PER_TRIGGER,
    batch_folder,
    committed_batches,
    run_to_completion,
    stream_files,
)

KEY = ["stock_code", "invoice_date", "invoice"]


def invoice_partials(staged: DataFrame) -> DataFrame:
    return staged.groupBy(*KEY).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )


def fact_from_invoices(invoices: DataFrame) -> DataFrame:
    """Daily fact rows from invoice-level rows (one row per invoice)."""
    return invoices.groupBy("stock_code", "invoice_date").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def merge_batch(spark: SparkSession, partials: DataFrame, batch_id: int,
                invoices_path: str, fact_path: str) -> None:
    """Add one batch's invoice partials and the fact rows that they change."""
    own = batch_folder(invoices_path, batch_id)
    # Sorted by day, so that later batches skip row groups of other days.
    partials.sortWithinPartitions("invoice_date").write.mode("overwrite").parquet(own)
    added = spark.read.parquet(own)
    earliest, latest = added.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    touched = added.select("stock_code", "invoice_date").distinct()
    stored = spark.read.parquet(*committed_batches(spark, invoices_path, up_to=batch_id))
    invoices = (
        stored.where(F.col("invoice_date").between(F.lit(earliest), F.lit(latest)))
        .join(touched, ["stock_code", "invoice_date"], "left_semi")
        .groupBy(*KEY)
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    changed = fact_from_invoices(invoices).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    changed.write.mode("overwrite").parquet(batch_folder(fact_path, batch_id))


def current_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The newest row of every product and day."""
    rows = spark.read.parquet(*committed_batches(spark, fact_path))
    values = [c for c in DAILY_COLUMNS if c not in ("stock_code", "invoice_date")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("newest")
    return (
        rows.groupBy("stock_code", "invoice_date")
        .agg(newest)
        .select("stock_code", "invoice_date", "newest.*")
        .select(*DAILY_COLUMNS)
    )


def maintain_daily_sales(spark: SparkSession, export_path: str, location: str,
                         max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Run the stream over all available files; returns the fact."""
    invoices_path = f"{location}/invoices"
    fact_path = f"{location}/fct_daily_sales_all"
    staged = clean_transactions(
        normalise_transactions(stream_files(spark, export_path, EXPORT_SCHEMA, max_files))
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, invoice_partials(batch), batch_id, invoices_path, fact_path)

    writer = (
        staged.select(*KEY, "quantity", "revenue")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    run_to_completion(writer)
    return current_fact(spark, fact_path)
