"""Feature jobs over the external demand feed and the top-50 daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation, features
from shelfcast.plans import inputs
from shelfcast.plans.marts import daily_sales as daily_sales_job
from shelfcast.plans.oracle_sql import DEMAND_FEATURES_ALL, DEMAND_SPLIT, DISTINCT_DEMAND, TOP_FACT, split_of
from shelfcast.sources import storage
from shelfcast.sources.schemas import DAILY_COLUMNS


def history_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the demand feed's feature frame and store it for training."""
    base = storage.job_location(spark, tables_dir, "features", "history_feature_frame")
    return storage.store(spark, features.feature_frame(inputs.demand_feed(spark, tables_dir)), base)


def stored_feature_frame(spark: SparkSession, tables_dir: str, fact: DataFrame) -> DataFrame:
    """Feature frame of a daily fact, stored for training."""
    base = storage.job_location(spark, tables_dir, "features", "feature_frame")
    return storage.store(spark, features.feature_frame(fact), base)


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature frame of the top-50 daily sales fact, stored for training."""
    return stored_feature_frame(spark, tables_dir, daily_sales_job(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.lag_features(inputs.demand_feed(spark, tables_dir))


def rolling_mean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rolling_mean_features(inputs.demand_feed(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(inputs.demand_feed(spark, tables_dir))


def series_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.series_order(inputs.demand_feed(spark, tables_dir))


def series_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the feed's series and store the dictionary for the model."""
    base = storage.job_location(spark, tables_dir, "features", "series_dictionary")
    return storage.store(spark, features.series_ids(inputs.demand_feed(spark, tables_dir)), base)


def attach_series_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = inputs.demand_feed(spark, tables_dir).dropDuplicates(["stock_code", "invoice_date"])
    return features.attach_series_id(daily.select(*DAILY_COLUMNS), features.series_ids(daily))


def drop_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = features.lag_features(inputs.demand_feed(spark, tables_dir))
    return features.drop_warmup(lagged).select("stock_code", "invoice_date", "units_sold")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_matrix(features.feature_frame(inputs.demand_feed(spark, tables_dir)))


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.distinct_series(inputs.demand_feed(spark, tables_dir))


def frame_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.frame_profile(inputs.demand_feed(spark, tables_dir))


_FEATURE_COLUMNS = """stock_code, invoice_date, units_sold, revenue, n_orders, lag_1, lag_7,
       lag_28, rolling_mean_7, rolling_mean_28, day_of_week, month, series_id"""

HISTORY_FEATURE_FRAME_SQL = (
    "with" + DEMAND_FEATURES_ALL + f"\nselect {_FEATURE_COLUMNS} from feat where lag_28 is not null"
)
FEATURE_FRAME_SQL = (
    "with" + TOP_FACT + "," + split_of("fact")
    + f"\nselect {_FEATURE_COLUMNS} from frame"
)
LAG_FEATURES_SQL = (
    "with" + DEMAND_FEATURES_ALL
    + "\nselect stock_code, invoice_date, units_sold, lag_1, lag_7, lag_28 from feat"
)
ROLLING_MEAN_FEATURES_SQL = (
    "with" + DEMAND_FEATURES_ALL
    + "\nselect stock_code, invoice_date, units_sold, rolling_mean_7, rolling_mean_28 from feat"
)
CALENDAR_FEATURES_SQL = (
    "with" + DISTINCT_DEMAND + """
select stock_code, invoice_date, cast(isodow(invoice_date) - 1 as integer) as day_of_week,
       cast(month(invoice_date) as integer) as month
from demand"""
)
SERIES_ORDER_SQL = "with" + DISTINCT_DEMAND + "\nselect * from demand order by stock_code, invoice_date"
SERIES_IDS_SQL = "with" + DEMAND_FEATURES_ALL + "\nselect * from ids"
ATTACH_SERIES_ID_SQL = (
    "with" + DEMAND_FEATURES_ALL
    + "\nselect stock_code, invoice_date, units_sold, revenue, n_orders, series_id from feat"
)
DROP_WARMUP_SQL = (
    "with" + DEMAND_FEATURES_ALL
    + "\nselect stock_code, invoice_date, units_sold from feat where lag_28 is not null"
)
FEATURE_MATRIX_SQL = (
    "with" + DEMAND_SPLIT + """
select stock_code, invoice_date, lag_1, lag_7, lag_28, rolling_mean_7, rolling_mean_28,
       day_of_week, month, series_id from frame"""
)
DISTINCT_SERIES_SQL = "select distinct stock_code from demand_history"
FRAME_PROFILE_SQL = """
select count(*)::bigint as n_rows, max(invoice_date) as max_date,
       count(distinct stock_code)::bigint as n_series
from demand_history"""
