"""Boosted-tree forecaster of daily units, and its stored bundle.

One forest of boosted trees (squared loss) is fitted across all series on the
training rows of a feature frame; see ``boosting`` for how the cluster shares
the work. Scoring adds a column: each holdout row is forecast one step ahead
from its actual earlier sales, and negative outputs become 0.

Trees grow level by level, each fitted to twice the residual of the squared
loss, so a step size of 0.025 with depth 6 (up to 64 leaves) corresponds to a
leaf-wise booster's 0.05 with 63 leaves. Forecasts are not expected to match
another library's digit for digit.

A bundle stores the fitted forest, the ordered predictor names and the
series dictionary the model was trained with, each under one new version
folder; the predictor list is written last and marks the bundle complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import floor_at_zero
from shelfcast.operators import boosting
from shelfcast.operators.features import (
    FEATURES,
    LAGS,
    ORDER,
    ROLLING,
    SERIES,
    TARGET,
    attach_series_id,
    calendar_columns,
    distinct_daily_rows,
)
from shelfcast.sources import storage


@dataclass(frozen=True)
class ForecasterParams:
    """Boosting settings; the defaults are the production settings."""

    max_iter: int = 600
    step_size: float = 0.025
    max_depth: int = 6
    max_bins: int = 255
    min_instances_per_node: int = 20
    subsampling_rate: float = 1.0
    seed: int = 7
    # Accepted for callers that set them; rows stay in their tasks, with their nodes.
    checkpoint_interval: int = 10
    cache_node_ids: bool = False


def fit_forecaster(train: DataFrame, params: ForecasterParams = ForecasterParams(),
                   features=FEATURES) -> boosting.Forest:
    """Fit on training rows only (the caller passes no holdout row)."""
    return boosting.fit(train, features, TARGET, params)


def score(model: boosting.Forest, frame: DataFrame) -> DataFrame:
    """Add ``prediction``: the model's forecast floored at zero."""
    scored = frame.withColumn("raw_prediction", model.prediction(frame.sparkSession))
    return scored.withColumn("prediction", floor_at_zero("raw_prediction")).drop("raw_prediction")


def forecast_ahead(model: boosting.Forest, daily: DataFrame, dictionary: DataFrame,
                   days: int = 28) -> DataFrame:
    """(stock_code, forecast_date, prediction, baseline) of the days after the latest one.

    Every series long enough for the longest lag gets ``days`` rows. Each day
    counts as the next row of its series, and its lags and means reach back to
    predictions once actual sales run out. ``baseline`` repeats the last seven
    actual values. One row per series holds its known and predicted units; all
    series advance together, day by day, and each day is checkpointed so that
    no forecast is computed twice.
    """
    known = max(LAGS)
    latest = daily.agg(F.max(ORDER)).first()[0]
    rows = F.sort_array(F.collect_list(F.struct(ORDER, F.col(TARGET).cast("double").alias(TARGET))))
    series = distinct_daily_rows(daily).groupBy(SERIES).agg(rows.alias("rows"))
    series = series.where(F.size("rows") >= known).select(
        SERIES, F.slice("rows", -known, known)[TARGET].alias("units")
    )
    series = storage.checkpointed(attach_series_id(series, dictionary))

    def mean_of_last(n: int) -> Column:
        return F.aggregate(F.slice("units", -n, n), F.lit(0.0), lambda total, x: total + x) / n

    for ahead in range(1, days + 1):
        day = series.withColumn(ORDER, F.date_add(F.lit(latest), ahead)).select(
            "*",
            *(F.element_at("units", -k).alias(f"lag_{k}") for k in LAGS),
            *(mean_of_last(n).alias(f"rolling_mean_{n}") for n in ROLLING),
            *calendar_columns(),
        )
        units = F.array_append("units", F.col("prediction")).alias("units")
        series = storage.checkpointed(score(model, day).select(SERIES, units, "series_id"))

    return series.select(SERIES, "units", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("at")).select(
        SERIES,
        F.date_add(F.lit(latest), F.col("at") + 1).alias("forecast_date"),
        F.get("units", F.col("at") + known).alias("prediction"),
        F.get("units", F.col("at") % 7 + (known - 7)).alias("baseline"),
    )


def feature_importances(spark: SparkSession, model: boosting.Forest,
                        features=FEATURES) -> DataFrame:
    """Split-gain importance of each predictor (a handful of rows)."""
    weights = model.importances().tolist()
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(zip(features, weights))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def save_bundle(model: boosting.Forest, dictionary: DataFrame, base: str,
                features=FEATURES) -> str:
    """Save model, series dictionary and predictor order as a new version."""
    spark = dictionary.sparkSession
    path = f"{base.rstrip('/')}/{storage.version_name()}"
    model.save(spark, f"{path}/model")
    storage.write_new(dictionary.select("stock_code", "series_id"), f"{path}/series_dictionary")
    order = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(features)], "position int, feature string"
    )
    storage.write_new(order.coalesce(1), f"{path}/features")
    return path


def load_bundle(spark: SparkSession, path: str) -> tuple[boosting.Forest, list[str], DataFrame]:
    """Model, ordered predictor names and series dictionary of a bundle."""
    if not storage.is_committed(spark, f"{path}/features"):
        raise FileNotFoundError(f"no complete model bundle at {path}")
    order = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    names = [r["feature"] for r in order]
    model = boosting.load(spark, f"{path}/model", names)
    return model, names, spark.read.parquet(f"{path}/series_dictionary")
