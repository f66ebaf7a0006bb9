"""The forest: right splits, one stage for all trees, the same however rows lie."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.operators import boosting
from shelfcast.operators.forecasting import ForecasterParams

FEATURES = ("a", "b")


def _rows(spark):
    """4000 rows made up for the tests: a step at a = 20, a slope along b, and some noise."""
    rows = [(i * 37 % 50, i * 11 % 700, (90 if i * 37 % 50 > 20 else 10) + i * 11 % 700 // 7 + i % 3)
            for i in range(4000)]
    return spark.createDataFrame(rows, "a int, b int, units int"), np.array(rows, dtype=float)


def test_forest_is_the_same_however_rows_lie(spark):
    rows, _ = _rows(spark)
    params = ForecasterParams(max_iter=12, step_size=0.1, max_depth=4, max_bins=64)
    one = boosting.fit(rows, FEATURES, "units", params)
    many = boosting.fit(rows.orderBy("b"), FEATURES, "units", params, rows_per_task=1000)
    for part in ("predictors", "thresholds", "gains", "leaves"):
        assert np.array_equal(getattr(one, part), getattr(many, part)), part


def test_forest_is_the_same_for_any_size_of_blocks(spark, monkeypatch):
    rows, _ = _rows(spark)
    params = ForecasterParams(max_iter=5, step_size=0.1, max_depth=4, max_bins=64, subsampling_rate=0.7)
    whole = boosting.fit(rows, FEATURES, "units", params)
    known = [rows.toPandas()[name].to_numpy(float) for name in (*FEATURES, "units")]
    edges = [boosting.bin_edges(values, params.max_bins) for values in known[:2]]
    codes = np.array([np.searchsorted(edge, values) for edge, values in zip(edges, known)])
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 300)
    parts = list(boosting._grow(codes, known[2], edges, params, np.copy, params.seed))
    assert [tree[4] for tree in parts] == whole.leaves.tolist()


def test_first_split_is_the_best_of_all(spark):
    rows, known = _rows(spark)
    forest = boosting.fit(rows, FEATURES, "units", ForecasterParams(max_iter=1, max_depth=1, max_bins=1000))
    units = known[:, 2]

    def error(feature: int, limit: float) -> float:
        left = known[:, feature] <= limit
        return sum(((units[side] - units[side].mean()) ** 2).sum() for side in (left, ~left))

    splits = [(error(f, v), f, v + 0.5) for f in (0, 1) for v in np.unique(known[:, f])[:-1]
              if 20 <= (known[:, f] <= v).sum() <= len(known) - 20]
    _, feature, limit = min(splits)
    assert (forest.predictors[0, 0], forest.thresholds[0, 0]) == (feature, limit)
    left = known[:, feature] <= limit
    assert forest.leaves[0] == pytest.approx([units[left].mean(), units[~left].mean()])
    assert forest.predict(known[:, :2]) == pytest.approx(np.where(left, *forest.leaves[0]))


def test_more_trees_take_no_more_jobs(spark):
    rows, known = _rows(spark)
    context = spark.sparkContext
    context.setJobGroup("forest", "a forest of 60 trees")
    try:
        forest = boosting.fit(rows, FEATURES, "units", ForecasterParams(max_iter=60, step_size=0.05))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(forest.leaves) == 60
    assert len(context.statusTracker().getJobIdsForGroup("forest")) < 20
    assert np.abs(forest.predict(known[:, :2]) - known[:, 2]).mean() < 3


def test_missing_values_are_refused(spark):
    rows = spark.createDataFrame([(1, 2, 3), (None, 2, 3)], "a int, b int, units int")
    with pytest.raises(Exception, match="NULL or not a number"):
        boosting.fit(rows, FEATURES, "units", ForecasterParams(max_iter=2))
