"""Training jobs: fit, score, store the model and report against the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, forecasting
from shelfcast.operators.features import series_ids
from shelfcast.operators.promotion import distinct_runs
from shelfcast.plans import inputs
from shelfcast.plans.features import history_feature_frame, stored_feature_frame
from shelfcast.plans.marts import daily_sales
from shelfcast.sources import metrics, storage
from shelfcast.sources.schemas import TRAINING_REPORT_SCHEMA

PRODUCTION = forecasting.ForecasterParams()


def _split(frame: DataFrame) -> DataFrame:
    return evaluation.time_holdout_split(frame)


def train_challenger_on(spark: SparkSession, frame: DataFrame, dictionary: DataFrame,
                        location: str, model_key: str | None = None,
                        params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Fit, score against the seasonal-naive baseline, store model and report.

    ``frame`` is a stored feature frame and ``dictionary`` the numbers of all
    its series, those too short for a feature row included. Fails before fitting when the split
    is too small. The model is fitted on training rows only and never on
    the holdout, and no future date is forecast. The report is written to
    the metrics store and returned as read back from it, with the model key
    and the path of the saved model bundle.
    """
    split = _split(frame)
    evaluation.require_sufficient_split(split)
    model = forecasting.fit_forecaster(split.where(~F.col("is_test")), params)
    test = forecasting.score(model, split.where("is_test"))
    train = split.where(~F.col("is_test")).withColumn("prediction", F.lit(None).cast("double"))
    report = evaluation.training_report(train.unionByName(test))
    bundle = forecasting.save_bundle(model, dictionary, f"{location}/models")
    record = report.select(
        F.lit(model_key).cast("string").alias("model_key"), "*", F.lit(bundle).alias("model_path")
    )
    store = f"{location}/metrics/{storage.version_name()}"
    metrics.write_records(record, store, mode="errorifexists")
    stored = spark.read.json(store)
    return stored.select(
        F.col("model_key").cast("string") if "model_key" in stored.columns
        else F.lit(None).cast("string").alias("model_key"),
        *[F.col(f.name).cast(f.dataType) for f in TRAINING_REPORT_SCHEMA.fields],
        F.col("model_path").cast("string"),
    )


def _report_only(record: DataFrame) -> DataFrame:
    return record.select(*TRAINING_REPORT_SCHEMA.fieldNames())


def train_challenger(spark: SparkSession, tables_dir: str,
                     params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Train the challenger on the top-50 daily fact of the current export."""
    location = storage.job_location(spark, tables_dir, "challenger")
    fact = storage.store(spark, daily_sales(spark, tables_dir), f"{location}/fact")
    frame = stored_feature_frame(spark, tables_dir, fact)
    return _report_only(
        train_challenger_on(spark, frame, series_ids(fact), location, params=params)
    )


def history_train_challenger(spark: SparkSession, tables_dir: str,
                             params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Train the challenger over every series of the demand feed."""
    location = storage.job_location(spark, tables_dir, "history_challenger")
    frame = history_feature_frame(spark, tables_dir)
    dictionary = series_ids(inputs.demand_feed(spark, tables_dir))
    return _report_only(train_challenger_on(spark, frame, dictionary, location, params=params))


def fit_on_history(spark: SparkSession, tables_dir: str, params: forecasting.ForecasterParams):
    split = _split(history_feature_frame(spark, tables_dir))
    return split, forecasting.fit_forecaster(split.where(~F.col("is_test")), params)


def fit_forecaster(spark: SparkSession, tables_dir: str,
                   params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Fit on the demand feed's training rows; report predictor importances."""
    _, model = fit_on_history(spark, tables_dir, params)
    return forecasting.feature_importances(spark, model)


def score_holdout(spark: SparkSession, tables_dir: str,
                  params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """One-step-ahead forecasts of every holdout row of the demand feed."""
    split, model = fit_on_history(spark, tables_dir, params)
    scored = forecasting.score(model, split.where("is_test"))
    return scored.select("stock_code", "invoice_date", "units_sold", "prediction")


def model_store(spark: SparkSession, tables_dir: str,
                params: forecasting.ForecasterParams = PRODUCTION) -> DataFrame:
    """Save a fitted forecaster as a bundle and read its predictor order back."""
    _, model = fit_on_history(spark, tables_dir, params)
    location = storage.job_location(spark, tables_dir, "model_store")
    dictionary = series_ids(inputs.demand_feed(spark, tables_dir))
    path = forecasting.save_bundle(model, dictionary, f"{location}/models")
    _, names, _ = forecasting.load_bundle(spark, path)
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, feature string"
    )


def metrics_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every run's report as a metrics record and read them back."""
    runs = distinct_runs(inputs.challenger_reports(spark, tables_dir))
    path = f"{storage.job_location(spark, tables_dir, 'metrics_store')}/{storage.version_name()}"
    metrics.write_records(runs, path, mode="errorifexists")
    return metrics.read_records(spark, path)


METRICS_STORE_SQL = "select distinct * from challenger_reports"
