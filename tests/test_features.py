"""Feature semantics on hand-built series: gaps, warm-up, numbering, leakage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfcast.operators import evaluation, features
from shelfcast.sources.schemas import DAILY_SCHEMA

START = date(2024, 1, 1)  # a Monday


def _series(code: str, units: list[int], days: list[int] | None = None):
    days = days if days is not None else list(range(len(units)))
    return [(code, START + timedelta(days=d), u, float(u), 1) for d, u in zip(days, units)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_regular_weekly_series(spark):
    # Two series, 120 consecutive days, units cycling 1..7 with the weekday.
    rows = []
    for code in ("A", "B"):
        rows += _series(code, [d % 7 + 1 for d in range(120)])
    frame = features.feature_frame(_frame(spark, rows))
    got = frame.collect()
    assert len(got) == 184
    assert min(r["invoice_date"] for r in got) == date(2024, 1, 29)
    for r in got:
        assert r["lag_7"] == r["lag_28"] == r["units_sold"] == r["day_of_week"] + 1
        assert r["rolling_mean_7"] == 4.0 and r["rolling_mean_28"] == 4.0
    split = evaluation.time_holdout_split(frame)
    counts = evaluation.split_counts(split).first()
    assert (counts["n_train"], counts["n_test"]) == (128, 56)
    report = evaluation.training_report(evaluation.rolling_mean_forecast(split)).first()
    assert report["baseline_mae"] == 0.0 and report["mae_improvement_pct"] == 0.0


def test_gaps_count_rows_not_days(spark):
    rows = _series("G", [10, 20, 30, 40], days=[0, 1, 5, 9])
    out = {r["invoice_date"]: r for r in features.lag_features(_frame(spark, rows)).collect()}
    assert out[START + timedelta(days=5)]["lag_1"] == 20.0
    assert out[START]["lag_1"] is None
    means = {r["invoice_date"]: r for r in features.rolling_mean_features(_frame(spark, rows)).collect()}
    assert means[START]["rolling_mean_7"] is None
    assert means[START + timedelta(days=9)]["rolling_mean_7"] == 20.0


def test_warmup_and_numbering_before_the_drop(spark):
    # "AA" sorts first and is too short to keep any row; its id still counts.
    rows = _series("AA", list(range(10))) + _series("B28", list(range(28))) \
        + _series("C29", list(range(29))) + _series("D40", list(range(40)))
    rows += rows[:3]  # repeated feed rows count once
    frame = features.feature_frame(_frame(spark, rows))
    per_code = {}
    for r in frame.collect():
        per_code.setdefault(r["stock_code"], []).append(r["series_id"])
    assert {k: len(v) for k, v in per_code.items()} == {"C29": 1, "D40": 12}
    assert set(per_code["C29"]) == {2} and set(per_code["D40"]) == {3}
    ids = {r["stock_code"]: r["series_id"] for r in features.series_ids(_frame(spark, rows)).collect()}
    assert ids == {"AA": 0, "B28": 1, "C29": 2, "D40": 3}


def test_series_ids_are_dense_over_many_partitions(spark):
    codes = [f"{i:07d}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(c, START, 1, 1.0, 1) for c in codes], DAILY_SCHEMA)
    ids = features.series_ids(df.repartition(13)).collect()
    assert sorted((r["stock_code"], r["series_id"]) for r in ids) == [
        (c, i) for i, c in enumerate(sorted(codes))]


def test_features_use_only_earlier_rows(spark):
    base = _series("A", [3, 1, 4, 1, 5, 9, 2, 6] * 6) + _series("B", [2, 7, 1, 8] * 12)
    changed = [(c, d, (u + 100 if (c == "A" and d >= START + timedelta(days=30)) else u), r, n)
               for c, d, u, r, n in base]
    cols = ["stock_code", "invoice_date", "lag_1", "lag_7", "lag_28", "rolling_mean_7",
            "rolling_mean_28", "series_id"]
    before = features.feature_frame(_frame(spark, base)).select(*cols)
    after = features.feature_frame(_frame(spark, changed)).select(*cols)
    cutoff = F.lit(START + timedelta(days=30))
    keep = (F.col("stock_code") == "B") | (F.col("invoice_date") <= cutoff)
    assert sorted(before.where(keep).collect()) == sorted(after.where(keep).collect())


def test_feature_matrix_order(spark):
    frame = features.feature_frame(_frame(spark, _series("A", list(range(40)))))
    assert features.feature_matrix(frame).columns == [
        "stock_code", "invoice_date", "lag_1", "lag_7", "lag_28", "rolling_mean_7",
        "rolling_mean_28", "day_of_week", "month", "series_id"]


def test_cutoff_row_is_training_and_small_split_fails(spark):
    frame = features.feature_frame(_frame(spark, _series("A", list(range(60)))))
    split = evaluation.time_holdout_split(frame)
    last = START + timedelta(days=59)
    on_cutoff = split.where(F.col("invoice_date") == F.lit(last - timedelta(days=28))).first()
    assert on_cutoff["is_test"] is False
    try:
        evaluation.require_sufficient_split(split)
    except ValueError as err:
        assert "4 training rows" in str(err) and "28 holdout rows" in str(err)
    else:
        raise AssertionError("a 4/28 split must fail")
