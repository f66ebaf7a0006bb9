"""Cleaning rules that turn normalised invoice lines into sale lines.

All rules are row-local: filters and one projection, no shuffle. Simple
comparisons (quantity, price, the ``C`` prefix) reach the Parquet scan as
pushed filters; the product-code pattern is evaluated right after the scan.
A NULL in a tested column fails the rule, as SQL ``WHERE`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import (
    starts_with_five_digits,
    starts_with_upper_c,
    trim_space_separators,
)
from shelfcast.sources.schemas import STAGED_COLUMNS


def positive_quantity(df: DataFrame) -> DataFrame:
    """Drop returns and zero-quantity lines (NULL quantity goes too)."""
    return df.where(F.col("quantity") > 0)


def positive_price(df: DataFrame) -> DataFrame:
    """Drop free, negative-price and price-less lines.

    NaN counts as greater than every number in Spark, so it is excluded
    explicitly; normalised tables hold NULL instead of NaN anyway.
    """
    return df.where((F.col("price") > 0) & ~F.isnan("price"))


def not_cancelled(df: DataFrame) -> DataFrame:
    """Drop lines of credit-note invoices (upper-case ``C`` prefix only)."""
    return df.where(~starts_with_upper_c("invoice"))


def product_codes_only(df: DataFrame) -> DataFrame:
    """Keep lines whose stock code starts with five ASCII digits."""
    return df.where(starts_with_five_digits("stock_code"))


def derive_line_columns(df: DataFrame) -> DataFrame:
    """Project lines to the staged shape: trimmed text, sale date, revenue."""
    return df.select(
        "invoice",
        "stock_code",
        trim_space_separators("description").alias("description"),
        "quantity",
        "invoice_ts",
        F.to_date("invoice_ts").alias("invoice_date"),
        "price",
        (F.col("quantity") * F.col("price")).alias("revenue"),
        "customer_id",
        "country",
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Valid product sale lines; repeats and NULL customers are kept."""
    return (
        raw.transform(positive_quantity)
        .transform(positive_price)
        .transform(not_cancelled)
        .transform(product_codes_only)
        .transform(derive_line_columns)
        .select(*STAGED_COLUMNS)
    )


# Rule name -> condition under which a line FAILS the rule. NULL fails.
def rejection_rules() -> dict[str, Column]:
    return {
        "quantity_not_positive": ~F.coalesce(F.col("quantity") > 0, F.lit(False)),
        "price_not_positive": ~F.coalesce(
            (F.col("price") > 0) & ~F.isnan("price"), F.lit(False)
        ),
        "cancellation": F.coalesce(starts_with_upper_c("invoice"), F.lit(True)),
        "not_a_product_code": ~F.coalesce(starts_with_five_digits("stock_code"), F.lit(False)),
    }


def passes_all_rules() -> Column:
    """True for lines that cleaning keeps (no rule fails; NULLs fail)."""
    keep = F.lit(True)
    for cond in rejection_rules().values():
        keep = keep & ~cond
    return keep


RULE_ORDER = ("quantity_not_positive", "price_not_positive", "cancellation",
              "not_a_product_code", "any")


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules each line fails."""
    names = [
        F.when(cond, F.lit(name)) for name, cond in rejection_rules().items()
    ]
    return raw.withColumn("failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Lines failing at least one rule, with the rules they fail."""
    return with_failed_rules(raw).where(F.size("failed_rules") > 0)


def rejection_counts(raw: DataFrame) -> DataFrame:
    """Lines failing each rule and any rule: one global aggregate.

    A single pass computes all five counts with partial aggregation in every
    task, so only one small row per task is shuffled.
    """
    rules = rejection_rules()
    any_rule = F.lit(False)
    for cond in rules.values():
        any_rule = any_rule | cond
    aggs = [F.count_if(cond).alias(name) for name, cond in rules.items()]
    aggs.append(F.count_if(any_rule).alias("any"))
    counts = raw.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}`" for n in RULE_ORDER)
    return counts.select(
        F.expr(f"stack({len(RULE_ORDER)}, {stacked}) as (rule, rows_failed)")
    ).select("rule", F.col("rows_failed").cast("bigint"))
