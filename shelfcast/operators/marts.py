"""Marts over cleaned lines: product totals, the product dimension and the
daily sales fact.

Scale notes. One product can hold a large share of all lines, so every
aggregate here relies on partial (map-side) aggregation: each task reduces
its lines to one row per group before the shuffle, and the hot product costs
one row per task instead of its lines. The daily fact groups by product *and*
day, which spreads a hot product over every day it sells. The top-k cut is a
``TakeOrderedAndProject`` over the small per-product totals, and the only
broadcast is of those k codes, whose size is bounded by k.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many best sellers the daily fact keeps.
TOP_K = 50
# Largest k for which the top-k list is broadcast; k rows of one short code.
MAX_BROADCAST_K = 100_000


def description_counts(staged: DataFrame) -> DataFrame:
    """Clean lines per product and trimmed description; NULL is a group."""
    return staged.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def description_totals(staged: DataFrame) -> DataFrame:
    """Lines and units per product and description: what both marts need.

    Small (one row per product and description), so one pass over the
    lines can feed the dimension and the top-k choice.
    """
    return staged.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def product_dimension(staged: DataFrame) -> DataFrame:
    """Each cleaned product with its most frequent trimmed description."""
    return dimension_from_counts(description_counts(staged))


def dimension_from_counts(counts: DataFrame) -> DataFrame:
    """The dimension from per-(product, description) line counts.

    Counts lines (not units); NULL is a value and can win. Ties go to the
    smallest description, NULL last, so the result is deterministic. The
    choice is an ordinary aggregate (``min_by`` over a sort key), which
    combines partially on both sides of the shuffle.
    """
    rank_key = F.struct(
        (-F.col("n_lines")).alias("neg_lines"),
        F.col("description").isNull().alias("is_null"),
        F.col("description").alias("text"),
    )
    return counts.groupBy("stock_code").agg(
        F.min_by("description", rank_key).alias("description")
    )


def description_conflicts(staged: DataFrame) -> DataFrame:
    """Products whose clean lines carry two or more trimmed descriptions."""
    counts = description_counts(staged)
    return (
        counts.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("n_descriptions"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
        .where(F.col("n_descriptions") >= 2)
    )


def product_totals(staged: DataFrame) -> DataFrame:
    """Total clean quantity per product over the whole history."""
    return staged.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def top_products(staged: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k products with the largest total quantity, ties by code.

    The history includes any later holdout period: the set is chosen with
    all data, as the daily fact has always been built.
    """
    return top_by_total(product_totals(staged), k)


def top_by_total(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k rows of (stock_code, total_quantity) with the largest totals."""
    return totals.orderBy(F.col("total_quantity").desc(), F.col("stock_code").asc()).limit(k)


def top_from_description_totals(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best sellers from ``description_totals``."""
    per_product = totals.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"))
    return top_by_total(per_product, k)


def restrict_to_products(staged: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Lines whose product is in ``products``: a semi-join, no line repeats.

    ``products`` is a top-k list, at most k rows, so it is broadcast when k
    is small enough; otherwise the semi-join shuffles like any other.
    """
    keys = products.select("stock_code")
    if k <= MAX_BROADCAST_K:
        keys = F.broadcast(keys)
    return staged.join(keys, "stock_code", "left_semi").select(*staged.columns)


def restrict_to_top_products(staged: DataFrame, k: int = TOP_K) -> DataFrame:
    """Clean lines of the k best-selling products."""
    return restrict_to_products(staged, top_products(staged, k), k)


def daily_units_revenue(staged: DataFrame) -> DataFrame:
    """Units and revenue per product and day; no zero fill."""
    return staged.groupBy("stock_code", "invoice_date").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )


def daily_distinct_orders(staged: DataFrame) -> DataFrame:
    """Exact distinct invoices per product and day."""
    return staged.groupBy("stock_code", "invoice_date").agg(
        F.count_distinct("invoice").alias("n_orders")
    )


def approx_daily_distinct_orders(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct invoices per product and day (HyperLogLog sketches).

    Most products sell on few invoices a day. Their sketches hold just those
    invoices and only grow to full size, which ``rsd`` sets, where many come
    together. A task with many groups sorts them instead of holding all at once.
    """
    log_cells = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches skip empty texts; the prefix makes them count like any other.
    invoice = F.concat(F.lit("#"), "invoice")
    return staged.groupBy("stock_code", "invoice_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(invoice, log_cells)).alias("n_orders")
    )


def daily_sales(staged: DataFrame) -> DataFrame:
    """Daily fact of every product in ``staged``: units, revenue, orders.

    Spark plans the exact distinct count as two aggregations: first by
    (product, day, invoice) with partial sums, then by (product, day).
    """
    return staged.groupBy("stock_code", "invoice_date").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("invoice").alias("n_orders"),
    )


def top_daily_sales(staged: DataFrame, k: int = TOP_K) -> DataFrame:
    """Daily fact of the k best sellers."""
    return daily_sales(restrict_to_top_products(staged, k))
