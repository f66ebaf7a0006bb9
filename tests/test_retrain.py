"""The weekly run end to end: promote, reject an identical rerun, stop on bad data."""

from __future__ import annotations

import itertools
import threading
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import quality
from shelfcast.operators.forecasting import ForecasterParams
from shelfcast.plans import retrain
from shelfcast.sources import storage
from shelfcast.sources.schemas import CHAMPION_SCHEMA, EXPORT_SCHEMA

START = datetime(2024, 3, 4)
SHORT = ForecasterParams(max_iter=5, step_size=0.3, max_depth=4, cache_node_ids=False)


# Units of each weekday; every product starts the week on another day.
WEEK = (3, 9, 4, 12, 6, 20, 2)


def _export_rows():
    """An export made up for the tests: 8 products sold on each of 200 days."""
    rows = []
    for day, product in itertools.product(range(200), range(8)):
        units = WEEK[(day + product) % 7] + (day * (product + 3)) % 4
        when = START + timedelta(days=day, minutes=540 + product)
        sold = (f"{70000 + product}B", f"Mug no. {product}", units, when, 2.5 + product, None, "France")
        rows.append((f"8{day:03d}{product}", *sold))
    # Lines that are no sales: a return and a delivery fee.
    rows.append(("C80001", "70001B", "Mug no. 1", -2, START, 3.5, None, "France"))
    rows.append(("80002", "DOT", "Delivery", 1, START, 6.0, None, "France"))
    return rows


def test_first_run_promotes_and_identical_rerun_is_rejected(spark, tmp_path):
    export = spark.createDataFrame(_export_rows(), EXPORT_SCHEMA)
    no_champions = spark.createDataFrame([], CHAMPION_SCHEMA)
    first_dir = str(tmp_path / "week1")
    first = retrain.run_weekly_retrain(spark, export, no_champions, first_dir, "m", SHORT).first()
    assert first["promoted"] is True
    assert first["reason"] == "no champion on record: first model is promoted"
    assert first["rows_loaded"] == len(_export_rows())
    assert (first["n_series"], first["n_train"], first["n_test"]) == (8, 1152, 224)
    assert first["champion_mae"] is None and first["mae"] > 0

    published = storage.latest_version(spark, f"{first_dir}/champion_metrics")
    champions = spark.read.parquet(published)
    assert champions.where(F.col("model_path").isNull()).count() == 0

    second = retrain.run_weekly_retrain(spark, export, champions, str(tmp_path / "week2"), "m",
                                        SHORT)
    row = second.first()
    assert row["promoted"] is False and row["champion_mae"] == first["mae"]

    # Rerunning a finished run resumes from its stored steps: same summary.
    again = retrain.run_weekly_retrain(spark, export, no_champions, first_dir, "m", SHORT).first()
    assert again.asDict() == first.asDict()


def test_failed_check_stops_before_training(spark, tmp_path):
    rows = _export_rows()[:500] + [(None, "70001B", "Mug no. 1", 3, START, 1.0, None, "France")]
    export = spark.createDataFrame(rows, EXPORT_SCHEMA)
    location = str(tmp_path / "bad")
    with pytest.raises(quality.QualityCheckFailed, match="not_null:invoice"):
        retrain.run_weekly_retrain(spark, export, spark.createDataFrame([], CHAMPION_SCHEMA),
                                   location, "m", SHORT)
    assert not storage.exists(spark, f"{location}/challenger")


def test_each_week_is_a_run_of_its_own(spark, tmp_path):
    base = str(tmp_path / "runs")
    no_champions = spark.createDataFrame([], CHAMPION_SCHEMA)
    good = _export_rows()
    bad = spark.createDataFrame([*good, (None, *good[0][1:])], EXPORT_SCHEMA)
    failed = retrain.open_run(spark, base)
    with pytest.raises(quality.QualityCheckFailed):
        retrain.run_weekly_retrain(spark, bad, no_champions, failed, "m", SHORT)
    # With the data corrected, the next call reads the export again.
    week = retrain.open_run(spark, base)
    assert week != failed
    export = spark.createDataFrame(good, EXPORT_SCHEMA)
    retrain.raw_snapshot(spark, export, f"{week}/raw_snapshot")
    assert retrain.open_run(spark, base) == week  # stopped halfway: resumed
    assert retrain.run_weekly_retrain(spark, export, no_champions, week, "m", SHORT).count() == 1
    assert retrain.open_run(spark, base) not in (failed, week)


def test_tasks_run_side_by_side_and_the_first_error_is_raised(spark):
    both = threading.Barrier(2, timeout=60)  # passes only if two tasks run at once

    def count(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert retrain.side_by_side(spark, {1: lambda: count(3), 2: lambda: count(5)}, 2) == {1: 3, 2: 5}

    def fail(text: str):
        raise ValueError(text)

    with pytest.raises(ValueError, match="early"):
        retrain.side_by_side(spark, {1: lambda: fail("early"), 2: lambda: fail("late")}, 1)
