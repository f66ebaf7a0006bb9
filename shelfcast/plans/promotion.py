"""Promotion jobs over the stored challenger reports and champions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import promotion, replay
from shelfcast.plans import inputs
from shelfcast.sources import storage
from shelfcast.sources.schemas import CHAMPION_COLUMNS


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotion.distinct_runs(inputs.challenger_reports(spark, tables_dir))


def promotion_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every run against its key's current champion."""
    return promotion.decide(_runs(spark, tables_dir), inputs.champion_metrics(spark, tables_dir))


def apply_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion table after gating each key's latest run.

    Written as a new version beside the earlier ones (never in place) and
    returned as stored; a rejected challenger leaves its key's row as it was.
    """
    latest = promotion.latest_runs(_runs(spark, tables_dir))
    new = promotion.promoted_champions(latest, inputs.champion_metrics(spark, tables_dir))
    base = f"{storage.job_location(spark, tables_dir, 'promotion')}/applied_champions"
    return spark.read.parquet(storage.write_version(new.select(*CHAMPION_COLUMNS), base))


def publish_gate(spark: SparkSession, latest: DataFrame, champions: DataFrame,
                 location: str) -> dict[str, str]:
    """Write decisions, then promoted models, then the new champion table.

    Each table is a new version under ``location``; no earlier version is
    touched. Models are published before the champion metrics naming them,
    so a reader of the champion table never finds a missing model.
    """
    decisions = promotion.decide(latest, champions)
    paths = {"decisions": storage.write_version(decisions, f"{location}/decisions")}
    decisions = spark.read.parquet(paths["decisions"])
    published = (
        latest.join(decisions.where("promoted").select("run_id"), "run_id", "left_semi")
        .where(F.col("model_path").isNotNull())
        .select("model_key", "run_id", "model_path")
    )
    paths["models"] = storage.write_version(published, f"{location}/published_models")
    new_champions = promotion.promoted_champions(latest, champions)
    paths["champions"] = storage.write_version(
        new_champions.select(*CHAMPION_COLUMNS), f"{location}/champion_metrics"
    )
    return paths


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate each key's latest run, record decisions, publish champions."""
    latest = promotion.latest_runs(_runs(spark, tables_dir))
    location = storage.job_location(spark, tables_dir, "promotion")
    paths = publish_gate(spark, latest, inputs.champion_metrics(spark, tables_dir), location)
    return spark.read.parquet(paths["decisions"]).select(
        "model_key", "run_id", "promoted", "reason", "challenger_mae", "champion_mae"
    )


def promotion_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run gated in time order against the champion of its moment."""
    return replay.replay_promotions(_runs(spark, tables_dir), inputs.champion_metrics(spark, tables_dir))


def replay_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion of every key after replaying all runs in time order.

    The batch form of the streaming gate: one row per model key in either
    table, with the final champion's MAE, time and model path and the run
    that promoted it (NULL when the starting champion stands).
    """
    champions = inputs.champion_metrics(spark, tables_dir)
    replayed = replay.replay_contenders(_runs(spark, tables_dir), champions)
    return replay.final_champions(replayed, champions)


_GAIN = "case when h.mae = 0 then 0.0 else 100 * (1 - r.mae / h.mae) end"

PROMOTION_DECISION_SQL = f"""
with runs as (select distinct * from challenger_reports)
select r.run_id, r.model_key,
       h.mae is null or {_GAIN} >= 1.0 as promoted,
       case
         when h.mae is null then 'no champion on record: first model is promoted'
         when {_GAIN} >= 1.0 then
           'challenger MAE ' || cast(r.mae as varchar) || ' beats champion '
           || cast(h.mae as varchar) || ' by ' || printf('%.2f', {_GAIN}) || '% (>= 1.0%)'
         else
           'challenger MAE ' || cast(r.mae as varchar) || ' does not beat champion '
           || cast(h.mae as varchar) || ' by 1.0% (improvement: ' || printf('%.2f', {_GAIN})
           || '%)'
       end as reason,
       r.mae as challenger_mae, h.mae as champion_mae
from runs r left join champion_metrics h using (model_key)"""

_LATEST = """
runs as (select distinct * from challenger_reports),
latest as (
  select * from (
    select *, row_number() over (partition by model_key
                                 order by trained_at desc, run_id desc) as rn
    from runs) where rn = 1
)"""

PROMOTION_GATE_SQL = "with" + _LATEST + f"""
select r.model_key, r.run_id,
       h.mae is null or {_GAIN} >= 1.0 as promoted,
       case
         when h.mae is null then 'no champion on record: first model is promoted'
         when {_GAIN} >= 1.0 then
           'challenger MAE ' || cast(r.mae as varchar) || ' beats champion '
           || cast(h.mae as varchar) || ' by ' || printf('%.2f', {_GAIN}) || '% (>= 1.0%)'
         else
           'challenger MAE ' || cast(r.mae as varchar) || ' does not beat champion '
           || cast(h.mae as varchar) || ' by 1.0% (improvement: ' || printf('%.2f', {_GAIN})
           || '%)'
       end as reason,
       r.mae as challenger_mae, h.mae as champion_mae
from latest r left join champion_metrics h using (model_key)"""

APPLY_PROMOTION_SQL = "with" + _LATEST + f""",
gated as (
  select r.*, h.model_path as old_path
  from latest r left join champion_metrics h using (model_key)
  where h.mae is null or {_GAIN} >= 1.0
)
select model_key, mae, rmse, baseline_mae, mae_improvement_pct, n_train, n_test, n_series,
       trained_at, coalesce(model_path, old_path) as model_path
from gated
union all
select * from champion_metrics where model_key not in (select model_key from gated)"""

PROMOTION_REPLAY_SQL = """
with recursive
runs as (select distinct * from challenger_reports),
ordered as (
  select *, row_number() over (partition by model_key order by trained_at, run_id) as rn
  from runs
),
walk(model_key, rn, run_id, champ_before, promoted, champ_after) as (
  select o.model_key, o.rn, o.run_id, h.mae,
         h.mae is null or (case when h.mae = 0 then 0.0 else 100 * (1 - o.mae / h.mae) end) >= 1.0,
         case when h.mae is null
                or (case when h.mae = 0 then 0.0 else 100 * (1 - o.mae / h.mae) end) >= 1.0
              then o.mae else h.mae end
  from ordered o left join champion_metrics h using (model_key)
  where o.rn = 1
  union all
  select o.model_key, o.rn, o.run_id, w.champ_after,
         (case when w.champ_after = 0 then 0.0 else 100 * (1 - o.mae / w.champ_after) end) >= 1.0,
         case when (case when w.champ_after = 0 then 0.0
                         else 100 * (1 - o.mae / w.champ_after) end) >= 1.0
              then o.mae else w.champ_after end
  from walk w join ordered o on o.model_key = w.model_key and o.rn = w.rn + 1
)
select run_id, model_key, promoted, champ_before as champion_mae from walk"""
