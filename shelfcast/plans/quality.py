"""Data-quality jobs: single checks, the pipeline report and the feed checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import marts, quality
from shelfcast.operators.cleaning import clean_transactions as clean_op
from shelfcast.plans import inputs
from shelfcast.plans.oracle_sql import (
    NORMALISED_LEGACY,
    NORMALISED_LINES,
    STAGED_LINES,
    TOP_PRODUCTS,
)
from shelfcast.sources import storage
from shelfcast.sources.schemas import DAILY_COLUMNS


def _quarantine(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Write offending rows to a quarantine table and return them as stored."""
    return storage.store(spark, rows, storage.job_location(spark, tables_dir, "quarantine", name))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the filled raw columns of the older extract.

    The offending rows are written to a quarantine table beside the counts,
    and the counts are taken from the quarantine: one scan of the extract.
    """
    legacy = inputs.legacy_lines(spark, tables_dir)
    checks = [quality.not_null("legacy", c) for c in ("invoice", "quantity", "price", "invoice_ts")]
    stored = _quarantine(spark, tables_dir, "check_not_null", quality.offending_rows(legacy, checks))
    report = quality.counts_from_offending(stored, checks)
    return report.select(
        F.element_at(F.split("check_name", ":"), 2).alias("column_name"), "failures", "passed"
    )


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside their range: daily units, line quantity and price."""
    demand = inputs.demand_feed(spark, tables_dir)
    lines = inputs.raw_lines(spark, tables_dir)
    checks = [
        quality.accepted_range("demand_history", "units_sold", 1),
        quality.accepted_range("invoice_lines", "quantity", 1),
        quality.accepted_range("invoice_lines", "price", 0, inclusive=False),
    ]
    tables = {"demand_history": demand, "invoice_lines": lines}
    reports = []
    for name, df in tables.items():
        mine = [c for c in checks if c.table == name]
        stored = _quarantine(spark, tables_dir, f"check_accepted_range_{name}",
                             quality.offending_rows(df, mine))
        reports.append(quality.counts_from_offending(stored, mine))
    report = reports[0].unionByName(reports[1])
    return report.select(
        "table_name",
        F.element_at(F.split("check_name", ":"), 2).alias("column_name"),
        "failures",
        "passed",
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run numbers held by more than one challenger report."""
    reports = inputs.challenger_reports(spark, tables_dir)
    return quality.repeated_values(reports, ["run_id"], ignore_nulls=True)


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-day pairs held by more than one row of the demand feed."""
    demand = inputs.demand_feed(spark, tables_dir)
    return quality.repeated_values(demand, ["stock_code", "invoice_date"])


def checked_marts(spark: SparkSession, raw: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Build both marts from normalised lines, each table checked before the next reads it.

    Returns the report of the thirteen checks and the stored daily fact. The
    marts are written as new versions under ``base``, and so are the report's
    rows. The first table with a failure stops the run with an error.
    """

    def checked(name: str, table: DataFrame) -> DataFrame:
        own = [c for c in quality.PIPELINE_CHECKS if c.table == name]
        report = storage.store(spark, quality.run_checks({name: table}, own), f"{base}/checks/{name}")
        return quality.enforce(report)

    staged = clean_op(raw)
    reports = [checked("raw_transactions", raw), checked("stg_transactions", staged)]
    totals = storage.checkpointed(marts.description_totals(staged))
    dimension = storage.store(spark, marts.dimension_from_counts(totals), f"{base}/dim_product")
    reports.append(checked("dim_product", dimension))
    top = marts.top_from_description_totals(totals)
    fact = marts.daily_sales(marts.restrict_to_products(staged, top)).select(*DAILY_COLUMNS)
    fact = storage.store(spark, fact, f"{base}/fct_daily_sales")
    reports.append(checked("fct_daily_sales", fact))
    return reduce(DataFrame.unionByName, reports), fact


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen checks of the raw, staged, dimension and fact tables."""
    base = storage.job_location(spark, tables_dir, "quality_report")
    report, _ = checked_marts(spark, inputs.raw_lines(spark, tables_dir), base)
    return report


def history_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's checks on the demand feed; offending rows go to quarantine.

    Failures count offending rows, except for the combination check, which
    counts the repeated pairs.
    """
    demand = inputs.demand_feed(spark, tables_dir)
    checks = quality.DAILY_FACT_CHECKS
    combo = [c for c in checks if c.kind == "unique_combination"]
    offending = [quality.offending_rows(demand, checks)] + [
        quality.rows_in_repeated_combinations(demand, c) for c in combo
    ]
    _quarantine(spark, tables_dir, "history_quality_checks",
                reduce(lambda a, b: a.unionByName(b), offending))
    return quality.run_checks({"daily": demand}, checks).select("check_name", "failures", "passed")


CHECK_NOT_NULL_SQL = "with" + NORMALISED_LEGACY + """
select 'invoice' as column_name, count(*) filter (where invoice is null)::bigint as failures
from legacy
union all select 'quantity', count(*) filter (where quantity is null) from legacy
union all select 'price', count(*) filter (where price is null) from legacy
union all select 'invoice_ts', count(*) filter (where invoice_ts is null) from legacy"""
CHECK_NOT_NULL_SQL = f"select *, failures = 0 as passed from ({CHECK_NOT_NULL_SQL})"

CHECK_ACCEPTED_RANGE_SQL = "with" + NORMALISED_LINES + """
select 'demand_history' as table_name, 'units_sold' as column_name,
       count(*) filter (where units_sold < 1)::bigint as failures
from demand_history
union all select 'invoice_lines', 'quantity', count(*) filter (where quantity < 1) from raw
union all select 'invoice_lines', 'price', count(*) filter (where price <= 0) from raw"""
CHECK_ACCEPTED_RANGE_SQL = f"select *, failures = 0 as passed from ({CHECK_ACCEPTED_RANGE_SQL})"

CHECK_UNIQUE_SQL = """
select run_id, count(*)::bigint as n_rows from challenger_reports
where run_id is not null group by run_id having count(*) > 1"""

CHECK_UNIQUE_COMBINATION_SQL = """
select stock_code, invoice_date, count(*)::bigint as n_rows from demand_history
group by stock_code, invoice_date having count(*) > 1"""

QUALITY_REPORT_SQL = "with" + STAGED_LINES + "," + TOP_PRODUCTS + """,
fact as (
  select stock_code, invoice_date, sum(quantity) as units_sold
  from staged where stock_code in (select stock_code from top) group by all
),
dim as (select distinct stock_code from staged),
report as (
  select 'raw_transactions' as table_name, 'not_null:invoice' as check_name,
         count(*) filter (where invoice is null) as failures from raw
  union all select 'raw_transactions', 'not_null:quantity', count(*) filter (where quantity is null) from raw
  union all select 'raw_transactions', 'not_null:price', count(*) filter (where price is null) from raw
  union all select 'raw_transactions', 'not_null:invoice_ts', count(*) filter (where invoice_ts is null) from raw
  union all select 'stg_transactions', 'accepted_range:quantity', count(*) filter (where quantity < 1) from staged
  union all select 'stg_transactions', 'accepted_range:price', count(*) filter (where price <= 0) from staged
  union all select 'dim_product', 'not_null:stock_code', count(*) filter (where stock_code is null) from dim
  union all select 'dim_product', 'unique:stock_code', count(*) - count(distinct stock_code) from dim
  union all select 'fct_daily_sales', 'not_null:stock_code', count(*) filter (where stock_code is null) from fact
  union all select 'fct_daily_sales', 'not_null:invoice_date', count(*) filter (where invoice_date is null) from fact
  union all select 'fct_daily_sales', 'not_null:units_sold', count(*) filter (where units_sold is null) from fact
  union all select 'fct_daily_sales', 'accepted_range:units_sold', count(*) filter (where units_sold < 1) from fact
  union all select 'fct_daily_sales', 'unique_combination:stock_code,invoice_date',
    count(*) - count(distinct (stock_code, invoice_date)) from fact
)
select table_name, check_name, failures::bigint as failures, failures = 0 as passed from report"""

HISTORY_QUALITY_CHECKS_SQL = """
with report as (
  select 'not_null:stock_code' as check_name,
         count(*) filter (where stock_code is null) as failures from demand_history
  union all select 'not_null:invoice_date', count(*) filter (where invoice_date is null) from demand_history
  union all select 'not_null:units_sold', count(*) filter (where units_sold is null) from demand_history
  union all select 'accepted_range:units_sold', count(*) filter (where units_sold < 1) from demand_history
  union all select 'unique_combination:stock_code,invoice_date', count(*) from (
    select stock_code, invoice_date from demand_history group by all having count(*) > 1)
)
select check_name, failures::bigint as failures, failures = 0 as passed from report"""
