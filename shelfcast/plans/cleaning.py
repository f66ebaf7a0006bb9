"""Cleaning jobs over the current export (and one over the older extract)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.plans import inputs
from shelfcast.plans.oracle_sql import NORMALISED_LEGACY, NORMALISED_LINES, STAGED_LINES
from shelfcast.sources import storage


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid product sale lines with trimmed text, sale date and revenue."""
    return inputs.staged_lines(spark, tables_dir)


def filter_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.positive_quantity(inputs.raw_lines(spark, tables_dir))


def filter_positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-price lines of the older extract (NaN prices became NULL)."""
    return cleaning.positive_price(inputs.legacy_lines(spark, tables_dir))


def filter_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.not_cancelled(inputs.raw_lines(spark, tables_dir))


def filter_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.product_codes_only(inputs.raw_lines(spark, tables_dir))


def derive_line_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.derive_line_columns(inputs.raw_lines(spark, tables_dir))


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each cleaning rule; the rejected lines go to quarantine.

    The rejected lines, each with the names of the rules it fails, are
    written to a quarantine table in one pass over the export. The counts
    are then computed from the quarantine alone: a line fails a rule
    exactly when the rule's name is in its list, and every failing line is
    in the quarantine, so the export is read only once.
    """
    quarantine = storage.job_location(spark, tables_dir, "quarantine", "cleaning_rejects")
    rejected = cleaning.rejected_lines(inputs.raw_lines(spark, tables_dir))
    return cleaning.rejection_counts(storage.store(spark, rejected, quarantine))


CLEAN_TRANSACTIONS_SQL = "with" + STAGED_LINES + "\nselect * from staged"
FILTER_POSITIVE_QUANTITY_SQL = "with" + NORMALISED_LINES + "\nselect * from raw where quantity > 0"
FILTER_POSITIVE_PRICE_SQL = "with" + NORMALISED_LEGACY + "\nselect * from legacy where price > 0"
FILTER_CANCELLATIONS_SQL = (
    "with" + NORMALISED_LINES + "\nselect * from raw where not starts_with(invoice, 'C')"
)
FILTER_PRODUCT_CODES_SQL = (
    "with" + NORMALISED_LINES + "\nselect * from raw where regexp_matches(stock_code, '^[0-9]{5}')"
)
DERIVE_LINE_COLUMNS_SQL = "with" + NORMALISED_LINES + """
select invoice, stock_code,
       regexp_replace(description, '^\\p{Zs}+|\\p{Zs}+$', '', 'g') as description,
       quantity, invoice_ts, cast(invoice_ts as date) as invoice_date, price,
       quantity * price as revenue, customer_id, country
from raw"""
CLEANING_REJECTS_SQL = "with" + NORMALISED_LINES + """,
flags as (
  select coalesce(quantity > 0, false) = false as q,
         coalesce(price > 0, false) = false as p,
         coalesce(starts_with(invoice, 'C'), true) as c,
         coalesce(regexp_matches(stock_code, '^[0-9]{5}'), false) = false as s
  from raw
)
select 'quantity_not_positive' as rule, count(*) filter (where q)::bigint as rows_failed from flags
union all select 'price_not_positive', count(*) filter (where p)::bigint from flags
union all select 'cancellation', count(*) filter (where c)::bigint from flags
union all select 'not_a_product_code', count(*) filter (where s)::bigint from flags
union all select 'any', count(*) filter (where q or p or c or s)::bigint from flags"""
