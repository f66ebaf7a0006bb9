"""Distinct orders of any date range, from stored daily summaries.

Daily counts of distinct orders can't be added up: an order with several products
would count once for each. So each day keeps a sketch of its order numbers instead
(HyperLogLog), a few kilobytes at most. Sketches of days and products combine into
that of any range, without the lines, and repeated lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for all products together; product codes begin with digits.
ALL_PRODUCTS = "ALL"
# 2**12 cells: a standard error of about 1.6%.
LOG_CELLS = 12


def daily_order_summaries(staged: DataFrame, log_cells: int = LOG_CELLS) -> DataFrame:
    """(stock_code, invoice_date, orders): a sketch for each product and day, and each day."""
    products = staged.groupBy("stock_code", "invoice_date").agg(
        F.hll_sketch_agg("invoice", log_cells).alias("orders")
    )
    # Sketched from the lines, each task combining its own: a day has many products.
    days = staged.groupBy("invoice_date").agg(F.hll_sketch_agg("invoice", log_cells).alias("orders"))
    return products.unionByName(days.select(F.lit(ALL_PRODUCTS).alias("stock_code"), "invoice_date", "orders"))


def orders_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(stock_code, n_orders) of the days from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("invoice_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("stock_code").agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("n_orders"))


def period_order_counts(summaries: DataFrame, periods: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """(period, period_start, stock_code, n_orders); weeks start on Mondays."""
    starts = [
        F.struct(F.lit(p).alias("period"), F.trunc("invoice_date", p).alias("period_start")) for p in periods
    ]
    dealt = summaries.select("stock_code", "orders", F.inline(F.array(*starts)))
    return dealt.groupBy("period", "period_start", "stock_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("n_orders")
    )
