"""Order counts from daily sketches against exact counts of the lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators import order_summaries
from shelfcast.plans import inputs, marts


def error_shares(pairs):
    """Shares of estimates beyond 5% (or 1) and beyond 20% (or 2) of the exact count."""
    pairs = list(pairs)
    assert pairs
    wide = [abs(n - exact) > max(0.05 * exact, 1) for n, exact in pairs]
    far = [abs(n - exact) > max(0.2 * exact, 2) for n, exact in pairs]
    return sum(wide) / len(pairs), sum(far)


def test_weeks_and_months_stay_within_the_error(spark, tables_dir):
    staged = inputs.staged_lines(spark, tables_dir)
    exact = {}
    for period in ("week", "month"):
        lines = staged.select("stock_code", "invoice", F.trunc("invoice_date", period).alias("start"))
        either = lines.union(lines.withColumn("stock_code", F.lit("ALL")))
        for row in either.groupBy("start", "stock_code").agg(F.count_distinct("invoice").alias("n")).collect():
            exact[period, row["start"], row["stock_code"]] = row["n"]
    found = {tuple(r)[:3]: r["n_orders"] for r in marts.period_order_counts(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    wide, far = error_shares((found[k], exact[k]) for k in exact)
    assert wide <= 0.05 and far == 0


def test_large_counts_stay_within_the_error(spark):
    # Made up: 100,000 orders over 20 days, each with a line on two of them.
    orders = spark.range(100_000).select(
        F.concat(F.lit("5"), F.col("id")).alias("invoice"), F.lit("10000").alias("stock_code"),
        F.explode(F.array(F.col("id") % 20, (F.col("id") + 7) % 20)).alias("day"),
    )
    staged = orders.withColumn("invoice_date", F.expr("date_add(date'2025-03-03', cast(day as int))"))
    summaries = order_summaries.daily_order_summaries(staged)
    for row in order_summaries.orders_between(summaries, "2025-03-01", "2025-03-31").collect():
        assert abs(row["n_orders"] - 100_000) < 5_000


def test_any_range_and_repeated_lines(spark):
    # Made up: each order spans two products and two days.
    lines = [(f"{n}", code, f"2025-03-{day:02d}") for n in range(40) for code in ("10000", "20000") for day in (3, 4)]
    schema = "invoice string, stock_code string, invoice_date string"
    staged = spark.createDataFrame(lines * 3, schema).withColumn("invoice_date", F.to_date("invoice_date"))
    summaries = order_summaries.daily_order_summaries(staged)
    found = order_summaries.orders_between(summaries, "2025-03-01", "2025-03-04")
    counts = {r["stock_code"]: r["n_orders"] for r in found.collect()}
    assert counts == {"10000": 40, "20000": 40, "ALL": 40}
    assert order_summaries.orders_between(summaries, "2025-03-05", "2025-04-01").count() == 0
