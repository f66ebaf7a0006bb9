"""Mart jobs: product totals, the product dimension and the daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import marts, order_summaries
from shelfcast.operators.cleaning import clean_transactions as clean_op
from shelfcast.plans import inputs
from shelfcast.plans.oracle_sql import (
    NORMALISED_LEGACY,
    NORMALISED_LINES,
    STAGED_LINES,
    TOP_PRODUCTS,
    staged_from,
)
from shelfcast.sources import merged_table, storage
from shelfcast.sources.invoices import union_extracts as union_op
from shelfcast.sources.schemas import DAILY_COLUMNS, RAW_COLUMNS
from shelfcast.sources.tables import read_table

STAGED_VIEW = "stg_transactions"
DAILY_KEY = ["stock_code", "invoice_date"]


def description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.description_counts(inputs.staged_lines(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the product dimension, replacing the previous one."""
    base = storage.job_location(spark, tables_dir, "marts", "dim_product")
    return storage.store(spark, marts.product_dimension(inputs.staged_lines(spark, tables_dir)), base)


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.description_conflicts(inputs.staged_lines(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_totals(inputs.staged_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_products(inputs.staged_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best sellers in one pass over the lines.

    Per-product totals are an aggregate with map-side combining: each task
    reduces its lines to one partial sum per product before the shuffle,
    so the lines are read once and only partial sums move. The estimates
    are therefore exact, well inside the allowed error.
    """
    return marts.top_products(inputs.staged_lines(spark, tables_dir))


def restrict_to_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.restrict_to_top_products(inputs.staged_lines(spark, tables_dir))


def daily_units_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_units_revenue(inputs.staged_lines(spark, tables_dir))


def daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_distinct_orders(inputs.staged_lines(spark, tables_dir))


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.approx_daily_distinct_orders(inputs.staged_lines(spark, tables_dir))


def period_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per week and month, by product and overall.

    Stores a summary of each day's orders and answers from the summaries alone.
    """
    base = storage.job_location(spark, tables_dir, "marts", "daily_order_summaries")
    daily = order_summaries.daily_order_summaries(inputs.staged_lines(spark, tables_dir))
    return order_summaries.period_order_counts(storage.store(spark, daily, base))


def _store_fact(spark: SparkSession, fact: DataFrame, base: str) -> DataFrame:
    return storage.store(spark, fact.select(*DAILY_COLUMNS), base)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the daily fact of the 50 best sellers."""
    base = storage.job_location(spark, tables_dir, "marts", "fct_daily_sales")
    fact = marts.top_daily_sales(inputs.staged_lines(spark, tables_dir))
    return _store_fact(spark, fact, base)


def daily_sales_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the daily fact of every cleaned product."""
    base = storage.job_location(spark, tables_dir, "marts", "fct_daily_sales_all")
    return _store_fact(spark, marts.daily_sales(inputs.staged_lines(spark, tables_dir)), base)


def build_marts(spark: SparkSession, staged: DataFrame, location: str) -> dict[str, str]:
    """Expose staged lines as a view; write the dimension and the fact.

    Each mart is written as a new version of its table under ``location``;
    returns the paths written. Both marts read the view, so the cleaning
    rules are stated once and inlined into each plan by the optimizer.

    The lines are read twice, not three times: one aggregate per product
    and description (small, checkpointed) gives both the dimension and the
    best sellers, and the second pass aggregates the best sellers' lines.
    """
    staged.createOrReplaceTempView(STAGED_VIEW)
    view = spark.table(STAGED_VIEW)
    totals = storage.checkpointed(marts.description_totals(view))
    top = marts.top_from_description_totals(totals)
    fact = marts.daily_sales(marts.restrict_to_products(view, top))
    return {
        "dim_product": storage.write_version(
            marts.dimension_from_counts(totals), f"{location}/dim_product"),
        "fct_daily_sales": storage.write_version(
            fact.select(*DAILY_COLUMNS), f"{location}/fct_daily_sales"),
    }


def mart_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each written mart, read from the Parquet footers."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both marts as tables and report their row counts."""
    location = storage.job_location(spark, tables_dir, "marts")
    paths = build_marts(spark, inputs.staged_lines(spark, tables_dir), location)
    return mart_row_counts(spark, paths)


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw table and both marts over both extracts together.

    Overlapping days carry lines from both extracts and so count twice, as
    the stacked raw table holds them twice.
    """
    location = storage.job_location(spark, tables_dir, "backfill")
    stacked = union_op(inputs.legacy_lines(spark, tables_dir), inputs.raw_lines(spark, tables_dir))
    raw = storage.store(spark, stacked.select(*RAW_COLUMNS), f"{location}/raw_transactions")
    paths = build_marts(spark, clean_op(raw), location)
    return spark.read.parquet(paths["fct_daily_sales"])


def daily_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the older extract's daily aggregates into the all-products fact.

    Rows are replaced by product and day, never added up. Only rows that the
    batch changes are written; the rest of the stored fact stays as it is, and
    merging the same batch again writes nothing. When the files of the export
    have changed, the fact is first built anew from them.
    """
    location = storage.job_location(spark, tables_dir, "marts", "fct_daily_sales_merged")
    source = storage.file_mark(spark, read_table(spark, tables_dir, "invoice_lines"))
    if merged_table.source_of(spark, location) != source:
        fact = marts.daily_sales(inputs.staged_lines(spark, tables_dir))
        merged_table.replace(fact.select(*DAILY_COLUMNS), location, source)
    batch = marts.daily_sales(clean_op(inputs.legacy_lines(spark, tables_dir)))
    merged_table.merge(batch, location, DAILY_KEY)
    return merged_table.read(spark, location, DAILY_KEY)


DESCRIPTION_COUNTS_SQL = "with" + STAGED_LINES + """
select stock_code, description, count(*)::bigint as n_lines
from staged group by stock_code, description"""

PRODUCT_DIMENSION_SQL = "with" + STAGED_LINES + """,
counts as (select stock_code, description, count(*) as n from staged group by all)
select stock_code, description from (
  select *, row_number() over (partition by stock_code
                               order by n desc, description asc nulls last) as rn
  from counts) where rn = 1"""

DESCRIPTION_CONFLICTS_SQL = "with" + STAGED_LINES + """
select stock_code, count(distinct coalesce(description, chr(0) || 'null'))::bigint
         as n_descriptions,
       count(*)::bigint as n_lines
from staged group by stock_code
having count(distinct coalesce(description, chr(0) || 'null')) >= 2"""

PRODUCT_TOTALS_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + "\nselect * from totals"
TOP_PRODUCTS_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + "\nselect * from top"
RESTRICT_TO_TOP_PRODUCTS_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + """
select * from staged where stock_code in (select stock_code from top)"""

DAILY_UNITS_REVENUE_SQL = "with" + STAGED_LINES + """
select stock_code, invoice_date, sum(quantity)::bigint as units_sold, sum(revenue) as revenue
from staged group by stock_code, invoice_date"""

DAILY_DISTINCT_ORDERS_SQL = "with" + STAGED_LINES + """
select stock_code, invoice_date, count(distinct invoice)::bigint as n_orders
from staged group by stock_code, invoice_date"""

_FACT_SELECT = """
select stock_code, invoice_date, sum(quantity)::bigint as units_sold, sum(revenue) as revenue,
       count(distinct invoice)::bigint as n_orders"""

DAILY_SALES_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + _FACT_SELECT + """
from staged where stock_code in (select stock_code from top)
group by stock_code, invoice_date"""

DAILY_SALES_ALL_PRODUCTS_SQL = "with" + STAGED_LINES + _FACT_SELECT + """
from staged group by stock_code, invoice_date"""

MATERIALIZE_MARTS_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + """
select 'dim_product' as table_name, count(distinct stock_code)::bigint as rows from staged
union all
select 'fct_daily_sales', count(*)::bigint from (
  select distinct stock_code, invoice_date from staged
  where stock_code in (select stock_code from top))"""

HISTORY_BACKFILL_SQL = (
    "with" + NORMALISED_LEGACY + "," + NORMALISED_LINES
    + ",\nstacked as (select * from legacy union all select * from raw),"
    + staged_from("stacked") + "," + TOP_PRODUCTS + _FACT_SELECT + """
from staged where stock_code in (select stock_code from top)
group by stock_code, invoice_date"""
)

DAILY_SALES_UPSERT_SQL = (
    "with" + NORMALISED_LINES + "," + staged_from("raw").replace("staged as", "cur as", 1)
    + "," + NORMALISED_LEGACY + "," + staged_from("legacy").replace("staged as", "old as", 1)
    + ",\ntarget as (" + _FACT_SELECT + " from cur group by stock_code, invoice_date),"
    + "\nbatch as (" + _FACT_SELECT + " from old group by stock_code, invoice_date)"
    + """
select * from batch
union all
select t.* from target t anti join batch b using (stock_code, invoice_date)"""
)
