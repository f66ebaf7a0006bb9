"""Holdout split, baseline and error metrics of daily forecasts.

The split is one global cutoff: the latest date of the whole frame minus the
holdout length, computed as a scalar subquery (one small aggregate job, its
value inlined into the plan), so no row is joined or shuffled for it. Every
metric is one global aggregate: each task reduces its rows to one partial
row before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import floor_at_zero, gain_pct, python_round

HOLDOUT_DAYS = 28
MIN_TRAIN_ROWS = 100
MIN_TEST_ROWS = 10
TARGET = "units_sold"
BASELINE = "lag_7"


def holdout_cutoff(frame: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Column:
    """Latest date of ``frame`` minus ``holdout_days``, as a scalar subquery."""
    return F.date_sub(frame.select(F.max("invoice_date")).scalar(), holdout_days)


def time_holdout_split(frame: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``is_test``: true for rows after the cutoff; the cutoff is training."""
    return frame.withColumn("is_test", F.col("invoice_date") > holdout_cutoff(frame, holdout_days))


def split_counts(split: DataFrame) -> DataFrame:
    """Training and holdout row counts and whether both are large enough."""
    counts = split.agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
    )
    return counts.withColumn(
        "sufficient",
        (F.col("n_train") >= MIN_TRAIN_ROWS) & (F.col("n_test") >= MIN_TEST_ROWS),
    )


def require_sufficient_split(split: DataFrame) -> tuple[int, int]:
    """Fail when train has under 100 rows or the holdout under 10."""
    row = split_counts(split).first()
    if not row["sufficient"]:
        raise ValueError(
            f"not enough data to train and evaluate: {row['n_train']} training rows, "
            f"{row['n_test']} holdout rows"
        )
    return row["n_train"], row["n_test"]


def seasonal_naive(split: DataFrame) -> DataFrame:
    """Baseline forecast of the holdout rows: units of seven rows earlier."""
    return split.where("is_test").select(
        "stock_code", "invoice_date", TARGET, F.col(BASELINE).cast("double").alias("forecast")
    )


def rolling_mean_forecast(frame: DataFrame) -> DataFrame:
    """The 7-row rolling mean, floored at zero, as a stand-in forecast."""
    return frame.withColumn("prediction", floor_at_zero("rolling_mean_7"))


def _errors(prediction: str) -> list[Column]:
    y = F.col(TARGET).cast("double")
    e = y - F.col(prediction)
    b = y - F.col(BASELINE)
    return [
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(b)).alias("baseline_mae"),
    ]


def forecast_errors(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Pooled holdout MAE and RMSE of the forecast, and the baseline's MAE."""
    return scored.where("is_test").agg(*_errors(prediction))


def baseline_improvement(errors: DataFrame) -> DataFrame:
    """Percentage MAE gain over the baseline; 0.0 when the baseline is perfect."""
    return errors.select(gain_pct("mae", "baseline_mae").alias("improvement_pct"))


def per_series_errors(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Holdout MAE of the forecast and of the baseline per series."""
    y = F.col(TARGET).cast("double")
    return (
        scored.where("is_test")
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(y - F.col(prediction))).alias("mae"),
            F.avg(F.abs(y - F.col(BASELINE))).alias("baseline_mae"),
        )
    )


def training_report(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One report row: rounded errors, gain, split sizes and series count.

    Errors are rounded to 4 places and the gain (from the unrounded errors)
    to 2, rounding the exact binary value with ties to even. ``n_series``
    counts the codes of the whole frame, training rows included.
    """
    y = F.col(TARGET).cast("double")
    test = F.col("is_test")
    e = y - F.col(prediction)
    b = y - F.col(BASELINE)
    raw = scored.agg(
        F.avg(F.when(test, F.abs(e))).alias("mae"),
        F.sqrt(F.avg(F.when(test, e * e))).alias("rmse"),
        F.avg(F.when(test, F.abs(b))).alias("baseline_mae"),
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_distinct("stock_code").alias("n_series"),
    )
    return raw.select(
        python_round("mae", 4).alias("mae"),
        python_round("rmse", 4).alias("rmse"),
        python_round("baseline_mae", 4).alias("baseline_mae"),
        python_round(gain_pct("mae", "baseline_mae"), 2).alias("mae_improvement_pct"),
        F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"),
        F.col("n_series").cast("bigint"),
        (F.unix_micros(F.current_timestamp()) / F.lit(1e6)).alias("trained_at"),
    )


def frame_profile(daily: DataFrame) -> DataFrame:
    """Row count, latest date and number of distinct codes."""
    return daily.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("invoice_date").alias("max_date"),
        F.count_distinct("stock_code").alias("n_series"),
    )


def distinct_series(daily: DataFrame) -> DataFrame:
    return daily.select("stock_code").distinct()
