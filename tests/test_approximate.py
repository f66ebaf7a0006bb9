"""Approximate jobs stay within their stated error bounds on real tables."""

from __future__ import annotations

from shelfcast.operators import marts as operators
from shelfcast.plans import marts


def test_approx_distinct_orders_error_bound(spark, tables_dir):
    exact = {(r[0], r[1]): r[2] for r in marts.daily_distinct_orders(spark, tables_dir).collect()}
    approx = {(r[0], r[1]): r[2]
              for r in marts.approx_daily_distinct_orders(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    close = 0
    for key, n in exact.items():
        err = abs(approx[key] - n)
        assert err <= max(0.2 * n, 2), (key, n, approx[key])
        close += err <= max(0.05 * n, 1)
    assert close >= 0.95 * len(exact)


def test_approx_top_products_error_bound(spark, tables_dir):
    totals = {r[0]: r[1] for r in marts.product_totals(spark, tables_dir).collect()}
    n_total = sum(totals.values())
    ranked = sorted(totals.values(), reverse=True)
    t50 = ranked[min(49, len(ranked) - 1)]
    got = {r[0]: r[1] for r in marts.approx_top_products(spark, tables_dir).collect()}
    assert len(got) == min(50, len(totals))
    for code, est in got.items():
        assert abs(est - totals[code]) <= 0.001 * n_total
        assert totals[code] >= t50 - 0.002 * n_total
    for code, total in totals.items():
        if total > t50 + 0.002 * n_total:
            assert code in got


def test_empty_and_missing_order_numbers_count_as_in_the_exact_job(spark):
    rows = [("a", 1, ""), ("a", 1, "x"), ("a", 1, "x"), ("a", 1, None), ("b", 1, None), ("c", 2, "")]
    staged = spark.createDataFrame(rows, "stock_code string, invoice_date int, invoice string")
    exact = operators.daily_distinct_orders(staged)
    assert sorted(operators.approx_daily_distinct_orders(staged).collect()) == sorted(exact.collect())


def test_approx_distinct_orders_keeps_small_groups_small(spark):
    lines = spark.range(20_000).selectExpr(
        "cast(id % 10000 as string) as stock_code", "1 as invoice_date", "cast(id as string) as invoice"
    )
    plan = operators.approx_daily_distinct_orders(lines)._jdf.queryExecution().executedPlan().toString()
    # Object aggregates sort what exceeds a few groups; hash maps keep a full sketch for each.
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan
