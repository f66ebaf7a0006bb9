"""The weekly end-to-end run: ingest, marts, checks, training and the gate.

Steps, each of which stores its output under the run folder:

1. reuse or write the raw snapshot of the export;
2. replace the raw transactions table and count its rows;
3. expose staged lines as a view, and build the product dimension and the
   daily fact: each table is checked before the next one reads it, and any
   failure stops the run with an error, before anything is trained;
4. train the challenger on the fact, storing its report and model;
5. gate it against the model key's champion, store the decision, and
   publish a new champion table version only on promotion.

Every weekly run has a folder of its own. A step whose output is already
committed there is not redone, so a run that was stopped goes on from its last
completed step. A run that finished, or that failed its checks, is closed: the
next call starts a new one and reads the export again.

Missed runs are made up together. Their trainings don't depend on each other,
only their gates do, so they are trained side by side and then gated in date
order. A boosted forest is a long chain of small Spark jobs that leave most of
a cluster idle; several chains at once fill it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, quality
from shelfcast.operators.cleaning import clean_transactions
from shelfcast.operators.features import feature_frame, series_ids
from shelfcast.operators.forecasting import ForecasterParams
from shelfcast.operators.promotion import decide, promoted_champions
from shelfcast.plans import inputs
from shelfcast.plans.forecasting import train_challenger_on
from shelfcast.plans.marts import STAGED_VIEW
from shelfcast.plans.quality import checked_marts
from shelfcast.sources import storage
from shelfcast.sources.schemas import CHAMPION_COLUMNS, CHAMPION_SCHEMA
from shelfcast.sources.tables import load_raw_table, raw_snapshot, read_table

# Model key of the weekly top-50 forecaster.
DEFAULT_MODEL_KEY = "weekly-top50"
# How many trainings a backfill runs at once.
SIDE_BY_SIDE = 4
BACKFILL_FIELDS = ("n_series", "n_train", "n_test", "baseline_mae", "mae")
BACKFILL_SCHEMA = (
    "run_date date, n_series bigint, n_train bigint, n_test bigint, baseline_mae double, "
    "mae double, champion_mae double, promoted boolean"
)


def _step(spark: SparkSession, base: str, make) -> DataFrame:
    """The stored output of a step, computing and storing it only if absent.

    ``make()`` returns the DataFrame to store; it runs only when ``base``
    holds no committed version yet, which is what makes a rerun resume.
    """
    path = storage.latest_version(spark, base)
    if path is None:
        path = storage.write_version(make(), base)
    return spark.read.parquet(path)


def _close(spark: SparkSession, location: str, outcome: str) -> None:
    """Note that nothing of this run is to be resumed."""
    if storage.latest_version(spark, f"{location}/closed") is None:
        note = spark.createDataFrame([(outcome,)], "outcome string")
        storage.write_version(note, f"{location}/closed")


def open_run(spark: SparkSession, base: str) -> str:
    """Folder of the newest run under ``base`` if it was stopped, else of a new run."""
    runs = storage.list_children(spark, base)
    if runs and storage.latest_version(spark, f"{base}/{runs[-1]}/closed") is None:
        return f"{base}/{runs[-1]}"
    return f"{base}/{storage.version_name()}"


def prepare_training(spark: SparkSession, raw: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Checked marts of normalised lines, as (feature frame, series dictionary)."""
    marts_dir = f"{location}/marts"
    _step(spark, f"{location}/steps/quality_report", lambda: checked_marts(spark, raw, marts_dir)[0])
    fact = spark.read.parquet(storage.latest_version(spark, f"{marts_dir}/fct_daily_sales"))
    return _step(spark, f"{location}/features", lambda: feature_frame(fact)), series_ids(fact)


def train(spark: SparkSession, prepared: tuple[DataFrame, DataFrame], location: str,
          model_key: str, params: ForecasterParams) -> DataFrame:
    """The stored report of the run's challenger, trained once."""
    return _step(
        spark,
        f"{location}/steps/challenger_report",
        lambda: train_challenger_on(spark, *prepared, f"{location}/challenger", model_key, params),
    )


def gate(spark: SparkSession, report: DataFrame, champions: DataFrame, location: str):
    """Decide on the run's challenger and publish new champions if it is promoted.

    Returns the decision as a row.
    """
    challenger = report.withColumn("run_id", F.lit(None).cast("bigint"))
    decision = _step(spark, f"{location}/steps/decision", lambda: decide(challenger, champions))
    outcome = decision.first()  # the one decision row of this run
    if outcome["promoted"]:
        # The challenger's model bundle was saved with its report.
        _step(
            spark,
            f"{location}/champion_metrics",
            lambda: promoted_champions(challenger, champions).select(*CHAMPION_COLUMNS),
        )
    return outcome


def run_weekly_retrain(spark: SparkSession, export: DataFrame, champions: DataFrame,
                       location: str, model_key: str = DEFAULT_MODEL_KEY,
                       params: ForecasterParams = ForecasterParams(),
                       table: str = "raw_transactions") -> DataFrame:
    """Run (or resume) one weekly retrain in ``location``; returns its summary.

    ``table`` is the catalog table that is pointed at the run's raw lines.
    """
    raw = raw_snapshot(spark, export, f"{location}/raw_snapshot")
    raw_base = f"{location}/raw_transactions"

    def load() -> DataFrame:
        n = load_raw_table(spark, raw, raw_base, table=table)
        return spark.createDataFrame([(n,)], "rows_loaded bigint")

    rows_loaded = _step(spark, f"{location}/steps/raw_loaded", load).first()["rows_loaded"]
    raw_table = spark.read.parquet(storage.latest_version(spark, raw_base))
    clean_transactions(raw_table).createOrReplaceTempView(STAGED_VIEW)

    try:
        prepared = prepare_training(spark, raw_table, location)
    except quality.QualityCheckFailed:
        _close(spark, location, "failed checks")
        raise
    report = train(spark, prepared, location, model_key, params)
    outcome = gate(spark, report, champions, location)
    _close(spark, location, "finished")

    return report.select(
        F.lit(rows_loaded).cast("bigint").alias("rows_loaded"),
        "n_series", "n_train", "n_test", "baseline_mae", "mae",
        F.lit(outcome["champion_mae"]).cast("double").alias("champion_mae"),
        F.lit(outcome["promoted"]).alias("promoted"),
        F.lit(outcome["reason"]).alias("reason"),
    )


def weekly_retrain(spark: SparkSession, tables_dir: str, model_key: str = DEFAULT_MODEL_KEY,
                   params: ForecasterParams = ForecasterParams()) -> DataFrame:
    """This week's run over the current export, against the given champions."""
    base = storage.job_location(spark, tables_dir, "weekly_retrain", model_key)
    return run_weekly_retrain(
        spark,
        read_table(spark, tables_dir, "invoice_lines"),
        inputs.champion_metrics(spark, tables_dir),
        open_run(spark, base),
        model_key,
        params,
    )


def missed_starts(latest: datetime, runs: int) -> list[datetime]:
    """The last ``runs`` Mondays, 03:00, that are not after ``latest``, oldest first."""
    monday = datetime.combine(latest.date() - timedelta(days=latest.weekday()), time(3))
    if monday > latest:
        monday -= timedelta(weeks=1)
    return [monday - timedelta(weeks=back) for back in reversed(range(runs))]


def side_by_side(spark: SparkSession, tasks: dict[date, Callable], at_once: int) -> dict:
    """Results of independent Spark tasks by key, ``at_once`` of them running at a time.

    Each task has a scheduler pool of its own, so that under fair scheduling
    none waits for another. The first error, in key order, is raised after the
    running tasks have ended; those not yet started are dropped.
    """

    def in_own_pool(name: str, task: Callable):
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        try:
            return task()
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)

    with ThreadPoolExecutor(max_workers=at_once) as threads:
        start = inheritable_thread_target(spark)(in_own_pool)
        running = {key: threads.submit(start, str(key), task) for key, task in tasks.items()}
        try:
            return {key: future.result() for key, future in running.items()}
        except BaseException:
            threads.shutdown(wait=False, cancel_futures=True)
            raise


def run_backfill(spark: SparkSession, export: DataFrame, location: str, runs: int = 3,
                 model_key: str = DEFAULT_MODEL_KEY,
                 params: ForecasterParams = ForecasterParams(),
                 at_once: int = SIDE_BY_SIDE) -> DataFrame:
    """Make up missed weekly runs; one summary row per run, in date order.

    The export's lines are stored once, and each run sees those dated before
    its start. All tables are checked before any training starts. A run's
    champion is the one that earlier runs left; the first run has none.
    """
    lines = raw_snapshot(spark, export, f"{location}/raw_snapshot")
    latest = lines.agg(F.max("invoice_ts")).first()[0]
    starts = {s.date(): s for s in missed_starts(latest, runs)}

    def prepare(day: date):
        known = lines.where(F.col("invoice_ts") < F.lit(starts[day]).cast("timestamp_ntz"))
        frame, dictionary = prepare_training(spark, known, f"{location}/{day}")
        evaluation.require_sufficient_split(evaluation.time_holdout_split(frame))
        return frame, dictionary

    prepared = side_by_side(spark, {d: lambda d=d: prepare(d) for d in starts}, at_once)
    reports = side_by_side(
        spark,
        {d: lambda d=d: train(spark, prepared[d], f"{location}/{d}", model_key, params) for d in starts},
        at_once,
    )

    champions = spark.createDataFrame([], CHAMPION_SCHEMA)
    rows = []
    for day, report in reports.items():
        outcome = gate(spark, report, champions, f"{location}/{day}")
        measured = report.select(*BACKFILL_FIELDS).first()
        rows.append((day, *measured, outcome["champion_mae"], outcome["promoted"]))
        if outcome["promoted"]:
            newest = storage.latest_version(spark, f"{location}/{day}/champion_metrics")
            champions = spark.read.parquet(newest)
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def retrain_backfill(spark: SparkSession, tables_dir: str, runs: int = 3,
                     params: ForecasterParams = ForecasterParams()) -> DataFrame:
    """The latest weekly runs anew, each on the lines known by its start.

    A backfill that was stopped goes on where it was; one that finished or
    failed is closed, and the next call starts another.
    """
    location = open_run(spark, storage.job_location(spark, tables_dir, "retrain_backfill"))
    try:
        export = read_table(spark, tables_dir, "invoice_lines")
        summary = run_backfill(spark, export, location, runs, params=params)
    except (quality.QualityCheckFailed, ValueError):
        _close(spark, location, "failed")
        raise
    _close(spark, location, "finished")
    return summary
