"""Plan shape: no Python in the core plans, features partitioned by series,
and properties that must hold whatever the partitioning."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators import cleaning, features, marts, promotion, quality
from shelfcast.plans import inputs
from shelfcast.sources.schemas import DAILY_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_plans_stay_in_the_jvm(spark, tables_dir):
    staged = inputs.staged_lines(spark, tables_dir)
    demand = inputs.demand_feed(spark, tables_dir)
    reports = promotion.distinct_runs(inputs.challenger_reports(spark, tables_dir))
    champions = inputs.champion_metrics(spark, tables_dir)
    plans = [
        marts.top_daily_sales(staged),
        marts.product_dimension(staged),
        cleaning.rejection_counts(inputs.raw_lines(spark, tables_dir)),
        features.feature_frame(demand),
        quality.run_checks({"t": demand}, [quality.not_null("t", "stock_code"),
                                           quality.unique_combination("t", "stock_code",
                                                                      "invoice_date")]),
        promotion.decide(reports, champions),
    ]
    for df in plans:
        text = _plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_cleaning_filters_reach_the_scan(spark, tables_dir):
    text = _plan(inputs.staged_lines(spark, tables_dir))
    assert "GreaterThan(Quantity,0)" in text
    assert "StringStartsWith(Invoice,C)" in text


def test_feature_window_is_partitioned_by_series(spark, tables_dir):
    frame = features.feature_frame(inputs.demand_feed(spark, tables_dir))
    text = _plan(frame)
    specs = [line for line in text.splitlines() if line.startswith("Arguments: [lag(units_sold")]
    assert specs, text
    assert all(line.split("], [", 1)[1].startswith("stock_code") for line in specs)


def _brute_lags(series: list[int]):
    out = []
    for i, u in enumerate(series):
        lags = [float(series[i - k]) if i >= k else None for k in (1, 7, 28)]
        means = []
        for n in (7, 28):
            prev = series[max(0, i - n):i]
            means.append(sum(prev) / len(prev) if prev else None)
        out.append((u, *lags, *means))
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.integers(0, 50), min_size=1, max_size=45), min_size=1, max_size=4),
       st.integers(1, 9))
def test_lags_and_means_match_brute_force(spark, groups, partitions):
    rows, want = [], {}
    for g, units in enumerate(groups):
        code = f"S{g}"
        days = [date(2024, 1, 1) + timedelta(days=3 * i + (i % 2)) for i in range(len(units))]
        rows += [(code, d, u, None, None) for d, u in zip(days, units)]
        for d, vals in zip(days, _brute_lags(units)):
            want[(code, d)] = vals
    df = spark.createDataFrame(rows, DAILY_SCHEMA).repartition(partitions)
    lags = {(r["stock_code"], r["invoice_date"]): r for r in features.lag_features(df).collect()}
    means = {(r["stock_code"], r["invoice_date"]): r
             for r in features.rolling_mean_features(df).collect()}
    assert set(lags) == set(want)
    for key, (u, l1, l7, l28, m7, m28) in want.items():
        got = lags[key]
        assert (got["units_sold"], got["lag_1"], got["lag_7"], got["lag_28"]) == (u, l1, l7, l28)
        for name, value in (("rolling_mean_7", m7), ("rolling_mean_28", m28)):
            if value is None:
                assert means[key][name] is None
            else:
                assert abs(means[key][name] - value) < 1e-9


def test_command_line_lists_every_job():
    from shelfcast.__main__ import available_jobs

    jobs = available_jobs()
    for name in ("clean_transactions", "daily_sales", "weekly_retrain", "promotion_replay",
                 "streaming_daily_sales", "history_train_challenger", "replay_champions"):
        assert name in jobs
    assert "_pipeline_tables" not in jobs


def test_partitioning_does_not_change_results(spark, tables_dir):
    """The same lines split 1 or 11 ways give the same marts and features."""
    from shelfcast.operators.cleaning import clean_transactions

    raw = inputs.raw_lines(spark, tables_dir)
    demand = inputs.demand_feed(spark, tables_dir)

    def results(n: int):
        staged = clean_transactions(raw.repartition(n))
        frame = features.feature_frame(demand.repartition(n))
        return [
            sorted(marts.top_daily_sales(staged).collect()),
            sorted(marts.product_dimension(staged).collect(),
                   key=lambda r: (r[0], r[1] is None, r[1] or "")),
            sorted(frame.collect()),
        ]

    one, many = results(1), results(11)
    for a, b in zip(one, many):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x.asDict().keys() == y.asDict().keys()
            for k in x.asDict():
                if isinstance(x[k], float):
                    assert abs(x[k] - y[k]) <= 1e-9 * max(1.0, abs(x[k])), k
                else:
                    assert x[k] == y[k], k
