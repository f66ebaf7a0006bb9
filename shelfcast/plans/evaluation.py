"""Holdout evaluation jobs over the demand feed's feature frame.

The forecast evaluated here is the 7-row rolling mean floored at zero: a
fixed, model-free forecast whose metrics are exactly reproducible, used to
check the evaluation code itself. Model forecasts go through the same
operators in ``shelfcast.plans.forecasting``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation, features
from shelfcast.plans import inputs
from shelfcast.plans.oracle_sql import DEMAND_SPLIT


def history_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand feed's feature frame with its holdout flag.

    The frame is built in the same plan: the cutoff's scalar subquery and
    the rows share the frame's shuffle (Spark reuses the exchange), so
    nothing is stored for an evaluation.
    """
    return evaluation.time_holdout_split(features.feature_frame(inputs.demand_feed(spark, tables_dir)))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.rolling_mean_forecast(history_split(spark, tables_dir))


def time_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_split(spark, tables_dir).select("stock_code", "invoice_date", "is_test")


def split_sufficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.split_counts(history_split(spark, tables_dir))


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.seasonal_naive(history_split(spark, tables_dir))


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.forecast_errors(_scored(spark, tables_dir))


def baseline_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.baseline_improvement(forecast_errors(spark, tables_dir))


def training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.training_report(_scored(spark, tables_dir))


def per_series_holdout_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.per_series_errors(_scored(spark, tables_dir))


TIME_HOLDOUT_SPLIT_SQL = "with" + DEMAND_SPLIT + "\nselect stock_code, invoice_date, is_test from split"
SPLIT_SUFFICIENCY_SQL = "with" + DEMAND_SPLIT + """
select count(*) filter (where not is_test)::bigint as n_train,
       count(*) filter (where is_test)::bigint as n_test,
       count(*) filter (where not is_test) >= 100 and count(*) filter (where is_test) >= 10
         as sufficient
from split"""
SEASONAL_NAIVE_SQL = "with" + DEMAND_SPLIT + """
select stock_code, invoice_date, units_sold, lag_7 as forecast from split where is_test"""

_SCORED = DEMAND_SPLIT + """,
scored as (
  select *, greatest(rolling_mean_7, 0.0) as prediction from split where is_test
),
errors as (
  select avg(abs(units_sold - prediction)) as mae,
         sqrt(avg((units_sold - prediction) ^ 2)) as rmse,
         avg(abs(units_sold - lag_7)) as baseline_mae
  from scored
)"""
FORECAST_ERRORS_SQL = "with" + _SCORED + "\nselect * from errors"
BASELINE_IMPROVEMENT_SQL = "with" + _SCORED + """
select case when baseline_mae = 0 then 0.0 else 100 * (1 - mae / baseline_mae) end
       as improvement_pct
from errors"""
PER_SERIES_HOLDOUT_ERRORS_SQL = "with" + _SCORED + """
select stock_code, count(*)::bigint as n_test, avg(abs(units_sold - prediction)) as mae,
       avg(abs(units_sold - lag_7)) as baseline_mae
from scored group by stock_code"""
