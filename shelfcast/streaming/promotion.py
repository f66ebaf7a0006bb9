"""Gate training reports as they arrive and keep every key's champion current.

Reports may arrive in any order, but the champion must be the one of a
replay in training-time order. Each micro-batch:

1. stores its reports in a reports table, in its own batch partition
   (a replayed batch rewrites the same partition);
2. advances the state of the model keys the batch touched: a key whose new
   runs all come after the runs already folded continues from its stored
   champion with the new runs only; a key that received a run out of order
   is replayed from its starting champion over all its stored runs (see
   ``shelfcast.operators.replay``);
3. writes a new version of the champion state, numbered by batch: the
   previous state with the touched keys replaced.

Every state version is a function of the stored reports, so repeated
reports, replays and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import replay
from shelfcast.operators.promotion import distinct_runs
from shelfcast.sources import storage
from shelfcast.sources.schemas import CHALLENGER_REPORT_SCHEMA
from shelfcast.streaming.sources import MAX_FILES_PER_TRIGGER, run_to_completion, stream_files

STATE_COLUMNS = ["model_key", "mae", "trained_at", "model_path", "champion_run_id"]
# The last run folded into a key's state, in replay order.
MARKER = ["last_trained_at", "last_run_id"]


def _state_version(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def initial_state(champions: DataFrame) -> DataFrame:
    return champions.select(
        "model_key", "mae", "trained_at", "model_path",
        F.lit(None).cast("bigint").alias("champion_run_id"),
        F.lit(None).cast("double").alias("last_trained_at"),
        F.lit(None).cast("bigint").alias("last_run_id"),
    )


def latest_state(spark: SparkSession, state_path: str, champions: DataFrame,
                 before: int | None = None) -> DataFrame:
    """Newest committed state version (older than batch ``before``)."""
    names = [n for n in storage.list_children(spark, state_path) if n.startswith("batch=")]
    if before is not None:
        names = [n for n in names if n < _state_version(before)]
    for name in reversed(names):
        path = f"{state_path}/{name}"
        if storage.is_committed(spark, path):
            return spark.read.parquet(path)
    return initial_state(champions)


def advance(previous: DataFrame, new_runs: DataFrame, all_runs: DataFrame,
            champions: DataFrame) -> DataFrame:
    """The champion state after the runs of one batch.

    Keys whose new runs all come after the last run already folded into
    their state continue from that state with the new runs only. Keys that
    receive a run out of order (or a repeated one) are replayed from their
    starting champion over all their stored runs, which keeps the result
    equal to a replay in training-time order.
    """
    order = F.struct("trained_at", "run_id")
    done = F.struct(F.col("last_trained_at").alias("trained_at"),
                    F.col("last_run_id").alias("run_id"))
    touched = new_runs.groupBy("model_key").agg(
        F.min(order).alias("first_new"), F.max(order).alias("last_new"))
    keyed = touched.join(previous.select("model_key", done.alias("done")), "model_key", "left")
    in_order = F.col("done.trained_at").isNull() | (F.col("first_new") > F.col("done"))
    keyed = keyed.withColumn("incremental", in_order)

    keyed = storage.checkpointed(keyed)  # decided once, read three times
    inc_keys = keyed.where("incremental").select("model_key")
    late_keys = keyed.where(~F.col("incremental")).select("model_key")
    start_cols = ["model_key", "mae", "trained_at", "model_path"]
    runs = new_runs.join(inc_keys, "model_key", "left_semi")
    start = previous.join(inc_keys, "model_key", "left_semi").select(*start_cols)
    if late_keys.take(1):
        # Only keys with late runs read their whole stored history.
        runs = runs.unionByName(all_runs.join(late_keys, "model_key", "left_semi"))
        start = start.unionByName(
            champions.join(late_keys, "model_key", "left_semi").select(*start_cols))

    finals = replay.final_champions(replay.replay_contenders(runs, start), start)
    prev_ids = previous.select("model_key", F.col("champion_run_id").alias("_prev_run_id"))
    marker = F.when(F.col("done.trained_at").isNull(), F.col("last_new")).otherwise(
        F.greatest("done", "last_new"))
    updated = (
        finals.join(keyed.select("model_key", "incremental", marker.alias("_marker")),
                    "model_key")
        .join(prev_ids, "model_key", "left")
        .select(
            "model_key", "mae", "trained_at", "model_path",
            F.coalesce(
                F.col("champion_run_id"),
                F.when(F.col("incremental"), F.col("_prev_run_id")),
            ).alias("champion_run_id"),
            F.col("_marker.trained_at").alias("last_trained_at"),
            F.col("_marker.run_id").alias("last_run_id"),
        )
    )
    return previous.join(touched.select("model_key"), "model_key", "left_anti").unionByName(
        updated)


def maintain_champions(spark: SparkSession, reports_path: str, champions: DataFrame,
                       location: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Run the stream over all available reports; returns the champion state."""
    stored_reports = f"{location}/reports"
    state_path = f"{location}/champions"
    reports = stream_files(spark, reports_path, CHALLENGER_REPORT_SCHEMA, max_files)

    def update(batch: DataFrame, batch_id: int) -> None:
        if not batch.take(1):
            return
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(stored_reports))
        stored = spark.read.parquet(stored_reports)
        new_runs = distinct_runs(stored.where(F.col("batch_id") == batch_id).drop("batch_id"))
        all_runs = distinct_runs(stored.drop("batch_id"))
        previous = latest_state(spark, state_path, champions, before=batch_id)
        state = advance(previous, new_runs, all_runs, champions)
        state.write.mode("overwrite").parquet(f"{state_path}/{_state_version(batch_id)}")

    writer = reports.writeStream.foreachBatch(update).option(
        "checkpointLocation", f"{location}/checkpoint"
    )
    run_to_completion(writer)
    return latest_state(spark, state_path, champions).select(*STATE_COLUMNS)
