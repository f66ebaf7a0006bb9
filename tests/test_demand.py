"""Combined demand, forecasts of coming days and missed weekly runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfcast.operators.forecasting import ForecasterParams
from shelfcast.plans import demand, inputs, retrain
from shelfcast.sources import storage
from tests.conftest import assert_same_rows

SHORT = ForecasterParams(max_iter=3, step_size=0.3, max_depth=3)


def test_feed_rows_without_a_product_are_set_aside(spark, tables_dir):
    combined = demand.combined_daily_demand(spark, tables_dir)
    base = storage.job_location(spark, tables_dir, "combined_demand", "unlinked_feed")
    aside = spark.read.parquet(storage.latest_version(spark, base)).agg(F.sum("units_sold")).first()[0]
    feed = inputs.demand_feed(spark, tables_dir).distinct().agg(F.sum("units_sold")).first()[0]
    assert combined.agg(F.sum("feed_units")).first()[0] + aside == feed
    own = inputs.staged_lines(spark, tables_dir).agg(F.sum("quantity")).first()[0]
    assert combined.agg(F.sum("own_units")).first()[0] == own


def test_forecast_days_and_baseline(spark, tables_dir, duck):
    ahead = demand.demand_forecast(spark, tables_dir, SHORT)
    assert_same_rows(ahead.select("stock_code", "forecast_date", "baseline"), duck, demand.DEMAND_BASELINE_SQL)
    assert ahead.where("prediction IS NULL OR prediction < 0").count() == 0


def test_missed_starts_are_mondays_at_three():
    before_three = datetime(2024, 3, 4, 2, 59)
    assert retrain.missed_starts(before_three, 2) == [datetime(2024, 2, 19, 3), datetime(2024, 2, 26, 3)]
    assert retrain.missed_starts(datetime(2024, 3, 4, 3), 1) == [datetime(2024, 3, 4, 3)]


def test_backfill_gates_each_run_against_earlier_ones(spark, tables_dir, tmp_path):
    lines = inputs.raw_lines(spark, tables_dir)
    rows = retrain.run_backfill(spark, lines, str(tmp_path / "all"), 2, params=SHORT).orderBy("run_date").collect()
    first, second = rows
    assert first["champion_mae"] is None and first["promoted"]
    assert second["champion_mae"] == first["mae"]
    assert (second["run_date"] - first["run_date"]).days == 7

    # Lines dated at or after a run's start never change its row.
    start = F.lit(datetime(*second["run_date"].timetuple()[:3], 3)).cast("timestamp_ntz")
    known = lines.where(F.col("invoice_ts") <= start).unionByName(
        lines.limit(1).withColumn("invoice_ts", start)
    )
    again = retrain.run_backfill(spark, known, str(tmp_path / "known"), 1, params=SHORT).first()
    fixed = ("run_date", "n_series", "n_train", "n_test", "baseline_mae")
    assert [again[f] for f in fixed] == [second[f] for f in fixed]
    assert isinstance(again["run_date"], date)
