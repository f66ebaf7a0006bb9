"""Champion/challenger promotion over tables of runs and champions.

A challenger replaces its model key's champion only when its holdout MAE is
at least one percent lower: ``100 * (1 - challenger / champion) >= 1.0`` in
doubles, in that order; a champion MAE of 0 gives a gain of 0 and so can
never be beaten. A key without a champion promotes its first challenger,
even one that loses to the baseline, and only stored (rounded) MAEs count:
the champion's MAE is not recomputed on new data.

Decisions are joins, not loops: challengers join their key's champion
(one row per key) with a left join, which adaptive execution turns into a
broadcast when the champion table is small and splits when one key holds
many runs. "Latest run per key" is a ``max_by`` aggregate, which combines
partially before the shuffle however many runs a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import gain_pct, python_round_text, shortest_decimal_text
from shelfcast.sources.schemas import CHAMPION_COLUMNS

MIN_IMPROVEMENT_PCT = 1.0
FIRST_MODEL_REASON = "no champion on record: first model is promoted"
REPORT_FIELDS = ["mae", "rmse", "baseline_mae", "mae_improvement_pct", "n_train", "n_test",
                 "n_series", "trained_at"]


def distinct_runs(reports: DataFrame) -> DataFrame:
    """One row per run: repeated reports of a run are identical copies."""
    return reports.dropDuplicates(["run_id"])


def latest_runs(reports: DataFrame) -> DataFrame:
    """Each key's latest run: largest ``trained_at``, ties to the larger run id."""
    fields = [c for c in reports.columns if c != "model_key"]
    latest = reports.groupBy("model_key").agg(
        F.max_by(F.struct(*fields), F.struct("trained_at", "run_id")).alias("run")
    )
    return latest.select("model_key", *[F.col(f"run.{c}").alias(c) for c in fields])


def is_promoted(challenger_mae: Column, champion_mae: Column,
                threshold: float = MIN_IMPROVEMENT_PCT) -> Column:
    return champion_mae.isNull() | (gain_pct(challenger_mae, champion_mae) >= threshold)


def decision_reason(challenger_mae: Column, champion_mae: Column,
                    threshold: float = MIN_IMPROVEMENT_PCT) -> Column:
    """Reason text; MAEs in shortest round-trip form, the gain to 2 places."""
    c = shortest_decimal_text(challenger_mae)
    h = shortest_decimal_text(champion_mae)
    g = python_round_text(gain_pct(challenger_mae, champion_mae), 2)
    t = repr(float(threshold))
    beats = F.concat(
        F.lit("challenger MAE "), c, F.lit(" beats champion "), h,
        F.lit(" by "), g, F.lit(f"% (>= {t}%)"),
    )
    loses = F.concat(
        F.lit("challenger MAE "), c, F.lit(" does not beat champion "), h,
        F.lit(f" by {t}% (improvement: "), g, F.lit("%)"),
    )
    return (
        F.when(champion_mae.isNull(), F.lit(FIRST_MODEL_REASON))
        .when(is_promoted(challenger_mae, champion_mae, threshold), beats)
        .otherwise(loses)
    )


def decide(challengers: DataFrame, champions: DataFrame,
           threshold: float = MIN_IMPROVEMENT_PCT) -> DataFrame:
    """Gate every challenger run against its key's champion."""
    bar = champions.select("model_key", F.col("mae").alias("champion_mae"))
    joined = challengers.join(bar, "model_key", "left")
    c, h = F.col("mae"), F.col("champion_mae")
    return joined.select(
        "run_id",
        "model_key",
        is_promoted(c, h, threshold).alias("promoted"),
        decision_reason(c, h, threshold).alias("reason"),
        c.alias("challenger_mae"),
        h,
    )


def promoted_champions(latest: DataFrame, champions: DataFrame,
                       threshold: float = MIN_IMPROVEMENT_PCT) -> DataFrame:
    """The champion table after gating each key's latest run.

    A promoted key takes the run's report fields; its model path is the
    run's, or the old champion's when the run saved no model. Every other
    key keeps its champion row unchanged.
    """
    old = champions.select(
        "model_key", F.col("mae").alias("_old_mae"), F.col("model_path").alias("_old_path")
    )
    gated = latest.join(old, "model_key", "left").where(
        is_promoted(F.col("mae"), F.col("_old_mae"), threshold)
    )
    promoted = gated.select(
        "model_key",
        *REPORT_FIELDS,
        F.coalesce(F.col("model_path"), F.col("_old_path")).alias("model_path"),
    )
    kept = champions.join(promoted.select("model_key"), "model_key", "left_anti")
    return promoted.select(*CHAMPION_COLUMNS).unionByName(kept.select(*CHAMPION_COLUMNS))
