"""Model invariants: non-negative forecasts, exact reload, beats the baseline."""

from __future__ import annotations

import itertools
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfcast.operators import evaluation, features, forecasting
from shelfcast.sources.schemas import DAILY_SCHEMA

START = date(2024, 2, 5)
PARAMS = forecasting.ForecasterParams(max_iter=15, step_size=0.2, max_depth=4,
                                      min_instances_per_node=5, cache_node_ids=False)


def _seasonal_daily(spark):
    """Eight series of 200 days, made up for the tests: quiet days and one busy day a week."""
    rows = []
    for series, day in itertools.product(range(8), range(200)):
        busy = (day + series) % 7 == 0
        units = (30 if busy else 6) + series + (day * day + series) % 5
        rows.append((f"6{series}500", START + timedelta(days=day), units, 1.5 * units, 2))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_model_beats_baseline_and_reloads_exactly(spark, tmp_path):
    frame = features.feature_frame(_seasonal_daily(spark)).cache()
    split = evaluation.time_holdout_split(frame)
    counts = evaluation.split_counts(split).first()
    assert (counts["n_train"], counts["n_test"]) == (1152, 224)
    model = forecasting.fit_forecaster(split.where(~F.col("is_test")), PARAMS)
    test = forecasting.score(model, split.where("is_test"))
    preds = test.select("stock_code", "invoice_date", "prediction").collect()
    assert all(r["prediction"] is not None and r["prediction"] >= 0 for r in preds)
    errors = evaluation.forecast_errors(test).first()
    assert 0 <= errors["mae"] <= errors["rmse"]
    assert errors["mae"] < errors["baseline_mae"]

    path = forecasting.save_bundle(model, frame.select("stock_code", "series_id").distinct(),
                                   str(tmp_path / "models"))
    loaded, names, dictionary = forecasting.load_bundle(spark, path)
    assert names == list(features.FEATURES)
    assert sorted(dictionary.collect()) == sorted(
        frame.select("stock_code", "series_id").distinct().collect())
    again = forecasting.score(loaded, split.where("is_test"))
    assert sorted(again.select("stock_code", "invoice_date", "prediction").collect()) == sorted(preds)


def test_floor_keeps_null(spark):
    from shelfcast.functions import floor_at_zero

    df = spark.createDataFrame([(-1.5,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(floor_at_zero("x")).collect()] == [0.0, 2.0, None]


def test_model_ignores_the_holdout(spark):
    daily = _seasonal_daily(spark)
    changed = ("63500", START + timedelta(days=190))
    is_changed = (F.col("stock_code") == changed[0]) & (F.col("invoice_date") == F.lit(changed[1]))
    other = daily.withColumn("units_sold", F.when(is_changed, F.lit(999)).otherwise(F.col("units_sold")))

    def predictions(rows):
        split = evaluation.time_holdout_split(features.feature_frame(rows).coalesce(1).cache())
        model = forecasting.fit_forecaster(split.where(~F.col("is_test")), PARAMS)
        scored = forecasting.score(model, split.where("is_test")).collect()
        return {(r["stock_code"], r["invoice_date"]): r["prediction"] for r in scored}

    before, after = predictions(daily), predictions(other)
    # Only later rows of the changed series may see the new value, as a lag.
    fixed = [k for k in before if k[0] != changed[0] or k[1] <= changed[1]]
    assert len(fixed) > 200 and all(before[k] == after[k] for k in fixed)
    assert any(before[k] != after[k] for k in before)
