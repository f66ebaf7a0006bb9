"""Gate branches, reason texts, champion tables and the time-ordered replay."""

from __future__ import annotations

import random

import pytest

from shelfcast.operators import promotion, replay
from shelfcast.sources.schemas import CHALLENGER_REPORT_SCHEMA, CHAMPION_SCHEMA


def _report(run_id, key, mae, trained_at, path=None):
    return (run_id, key, mae, mae * 1.5, mae * 1.2, 1.0, 100, 10, 5, trained_at, path)


def _champion(key, mae, path="models/old"):
    return (key, mae, mae * 1.5, mae * 1.2, 1.0, 100, 10, 5, 1.0e9, path)


@pytest.mark.parametrize("champion,challenger,promoted", [
    (None, 5.0, True), (10.0, 8.0, True), (10.0, 9.95, False), (5.0, 9.0, False),
    (0.0, 0.0, False), (4.0, 4.0, False), (10.0, 9.9, True), (3.0, 2.97, False),
])
def test_gate_branches(spark, champion, challenger, promoted):
    runs = spark.createDataFrame([_report(1, "k", challenger, 1.0e9 + 1)], CHALLENGER_REPORT_SCHEMA)
    champs = [_champion("k", champion)] if champion is not None else []
    champions = spark.createDataFrame(champs, CHAMPION_SCHEMA)
    row = promotion.decide(runs, champions).first()
    assert row["promoted"] is promoted
    assert row["champion_mae"] == champion


def test_reason_texts(spark):
    runs = spark.createDataFrame(
        [_report(1, "a", 5.0, 1.0), _report(2, "b", 8.0, 1.0), _report(3, "c", 9.95, 1.0),
         _report(4, "d", 3.575, 1.0)], CHALLENGER_REPORT_SCHEMA)
    champions = spark.createDataFrame(
        [_champion("b", 10.0), _champion("c", 10.0), _champion("d", 0.0005)], CHAMPION_SCHEMA)
    reasons = {r["model_key"]: r["reason"] for r in promotion.decide(runs, champions).collect()}
    assert reasons == {
        "a": "no champion on record: first model is promoted",
        "b": "challenger MAE 8.0 beats champion 10.0 by 20.00% (>= 1.0%)",
        "c": "challenger MAE 9.95 does not beat champion 10.0 by 1.0% (improvement: 0.50%)",
        "d": "challenger MAE 3.575 does not beat champion 0.0005 by 1.0% "
             "(improvement: -714900.00%)",
    }


def test_rejected_challenger_leaves_the_champion(spark):
    runs = spark.createDataFrame([_report(1, "k", 9.0, 5.0, "models/new")], CHALLENGER_REPORT_SCHEMA)
    champions = spark.createDataFrame([_champion("k", 5.0)], CHAMPION_SCHEMA)
    out = promotion.promoted_champions(promotion.latest_runs(runs), champions).collect()
    assert [tuple(r) for r in out] == [_champion("k", 5.0)]


def test_latest_run_and_model_path_fallback(spark):
    runs = spark.createDataFrame(
        [_report(1, "k", 4.0, 5.0, "models/r1"), _report(3, "k", 2.0, 7.0, None),
         _report(2, "k", 1.0, 7.0, "models/r2"), _report(4, "n", 3.0, 1.0, None)],
        CHALLENGER_REPORT_SCHEMA)
    champions = spark.createDataFrame([_champion("k", 5.0, "models/old"),
                                       _champion("z", 1.0, "models/z")], CHAMPION_SCHEMA)
    latest = {r["model_key"]: r["run_id"] for r in promotion.latest_runs(runs).collect()}
    assert latest == {"k": 3, "n": 4}  # ties on time go to the larger run id
    out = {r["model_key"]: (r["mae"], r["model_path"])
           for r in promotion.promoted_champions(promotion.latest_runs(runs), champions).collect()}
    assert out == {"k": (2.0, "models/old"), "n": (3.0, None), "z": (1.0, "models/z")}


def _brute_force(runs, champions):
    """Plain sequential replay, one key at a time."""
    start = {c[0]: (c[1], c[9], None) for c in champions}
    by_key = {}
    for r in runs:
        by_key.setdefault(r[1], []).append(r)
    decisions, finals = {}, dict(start)
    for key, rows in by_key.items():
        state = start.get(key)
        for r in sorted(rows, key=lambda x: (x[9], x[0])):
            champ = None if state is None else state[0]
            gain = None if champ is None else (100 * (1 - r[2] / champ) if champ else 0.0)
            promoted = champ is None or gain >= 1.0
            decisions[r[0]] = (promoted, champ)
            if promoted:
                path = r[10] if r[10] is not None else (state[1] if state else None)
                state = (r[2], path, r[0])
        finals[key] = state
    return decisions, finals


def test_replay_matches_a_sequential_fold_with_a_hot_key(spark):
    rng = random.Random(5)
    runs, run_id = [], 1
    # One key holds most runs and is spread over many segments.
    for key, n in [("hot", 400), ("a", 5), ("b", 9), ("c", 1), ("d", 30)]:
        mae = 10.0
        for i in range(n):
            mae = max(0.0, mae * rng.choice([0.97, 0.985, 0.995, 1.0, 1.02]))
            path = None if rng.random() < 0.3 else f"models/{key}/{run_id}"
            runs.append(_report(run_id, key, round(mae, 4), float(rng.randint(0, 50)), path))
            run_id += 1
    champions = [_champion("hot", 9.0), _champion("b", 0.0), _champion("idle", 2.0)]
    want_decisions, want_finals = _brute_force(runs, champions)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    # Keep the small range partitions apart, so the hot key spans segments.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs_df = spark.createDataFrame(runs + runs[:7], CHALLENGER_REPORT_SCHEMA)
        champs_df = spark.createDataFrame(champions, CHAMPION_SCHEMA)
        distinct = promotion.distinct_runs(runs_df)
        hot = replay.segment_runs(distinct, champs_df).where("model_key = 'hot'")
        assert hot.select("segment").distinct().count() > 3
        replayed = replay.replay_promotions(distinct, champs_df)
        got = {r["run_id"]: (r["promoted"], r["champion_mae"]) for r in replayed.collect()}
        folded = replay.replay_contenders(distinct, champs_df)
        contenders = {r["run_id"] for r in folded.collect()}
        finals = {r["model_key"]: (r["mae"], r["model_path"], r["champion_run_id"])
                  for r in replay.final_champions(folded, champs_df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == want_decisions
    # Only runs better than all before them are folded one by one.
    best, minima = {c[0]: c[1] for c in champions}, set()
    for r in sorted(runs, key=lambda r: (r[9], r[0])):
        if r[2] < best.get(r[1], float("inf")):
            best[r[1]] = r[2]
            minima.add(r[0])
    assert contenders == minima and len(minima) < len(runs) / 2
    assert finals == {k: (v[0], v[1], v[2]) for k, v in want_finals.items()}


def test_chain_ends_match_a_direct_fold():
    """Segment summaries (one pass from the right) equal folding each chain."""
    from shelfcast.operators.replay import _chain_ends, _fold, _promote

    rng = random.Random(3)
    for _ in range(500):
        rows, mae = [], 10.0
        for i in range(rng.randint(1, 30)):
            if rng.random() < 0.05:
                mae = 0.0
            else:
                mae = round(mae * rng.choice([0.95, 0.985, 0.99, 0.995, 1.0, 1.01, 1.05]), 4)
            rows.append((i + 1, mae, float(i), None if rng.random() < 0.4 else f"p{i}"))
        ends = _chain_ends(rows, 1.0)
        for i, (run_id, mae, trained_at, path) in enumerate(rows):
            _, end = _fold(rows[i + 1:], _promote(None, mae, run_id, trained_at, path), 1.0)
            got = ends[i]
            assert (got.mae, got.run_id, got.path, got.from_chain) == \
                (end.mae, end.run_id, end.path, end.from_chain)
