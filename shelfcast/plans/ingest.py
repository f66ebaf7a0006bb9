"""Ingest jobs: header normalisation, the raw snapshot and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import inputs
from shelfcast.plans.oracle_sql import NORMALISED_LEGACY, NORMALISED_LINES
from shelfcast.sources import storage
from shelfcast.sources.invoices import (
    REQUIRED_COLUMNS,
    coerce_types as coerce_types_op,
    missing_required_columns,
    rename_aliases as rename_aliases_op,
    renamed_columns,
)
from shelfcast.sources.invoices import union_extracts as union_op
from shelfcast.sources.tables import load_raw_table as load_raw_op
from shelfcast.sources.tables import raw_snapshot as raw_snapshot_op
from shelfcast.sources.tables import read_table


def normalise_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current export mapped to the raw contract."""
    return inputs.raw_lines(spark, tables_dir)


def rename_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older extract with raw column names; values and types untouched."""
    return rename_aliases_op(read_table(spark, tables_dir, "invoice_lines_legacy"))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older extract, renamed and cast to the raw types."""
    return coerce_types_op(rename_aliases(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required raw columns each input table has after renaming.

    Reads schemas only (Parquet footers); no row is read. The gate form is
    ``shelfcast.sources.invoices.require_columns``, which raises.
    """
    rows = []
    for table in ("invoice_lines", "invoice_lines_legacy", "demand_history"):
        path = f"{tables_dir.rstrip('/')}/{table}.parquet"
        columns = renamed_columns(spark.read.parquet(path).columns)
        missing = set(missing_required_columns(columns))
        rows += [(table, name, name not in missing) for name in REQUIRED_COLUMNS]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def union_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both extracts, normalised and stacked by name, every row kept."""
    return union_op(inputs.legacy_lines(spark, tables_dir), inputs.raw_lines(spark, tables_dir))


def raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw snapshot of the current export: reused when committed."""
    export = read_table(spark, tables_dir, "invoice_lines")
    base = storage.job_location(spark, tables_dir, "raw_snapshot")
    return raw_snapshot_op(spark, export, base)


def load_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw transactions table; report the rows loaded."""
    location = storage.job_location(spark, tables_dir, "raw", "raw_transactions")
    n = load_raw_op(spark, inputs.raw_lines(spark, tables_dir), location)
    return spark.createDataFrame([(n,)], "rows_loaded bigint")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand feed read whole with its declared schema."""
    return read_table(spark, tables_dir, "demand_history")


RAW_LINES_SQL = "with" + NORMALISED_LINES + "\nselect * from raw"
RAW_SNAPSHOT_SQL = RAW_LINES_SQL
LEGACY_RENAMED_SQL = """
select Invoice as invoice, StockCode as stock_code, Description as description,
       Quantity as quantity, InvoiceDate as invoice_ts, Price as price,
       Customer_ID as customer_id, Country as country
from invoice_lines_legacy"""
LEGACY_COERCED_SQL = "with" + NORMALISED_LEGACY + "\nselect * from legacy"
UNION_EXTRACTS_SQL = (
    "with" + NORMALISED_LEGACY + "," + NORMALISED_LINES
    + "\nselect * from legacy union all select * from raw"
)
LOAD_RAW_TABLE_SQL = "select count(*)::bigint as rows_loaded from invoice_lines"
SCAN_TABLE_SQL = "select * from demand_history"

