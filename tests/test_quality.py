"""One failing input per check kind, NULL handling and bounds."""

from __future__ import annotations

from datetime import date

import pytest

from shelfcast.operators import quality


def _report(spark, rows, checks):
    df = spark.createDataFrame(rows, "k string, d date, v long")
    return {r["check_name"]: r["failures"] for r in quality.run_checks({"t": df}, checks).collect()}


def test_each_kind_fails_on_bad_rows(spark):
    rows = [("a", date(2024, 1, 1), 1), ("a", date(2024, 1, 1), 0), (None, None, None),
            (None, None, 5), ("b", date(2024, 1, 2), 2)]
    checks = [quality.not_null("t", "k"), quality.accepted_range("t", "v", 1),
              quality.unique("t", "k"), quality.unique_combination("t", "k", "d")]
    assert _report(spark, rows, checks) == {
        "not_null:k": 2, "accepted_range:v": 1, "unique:k": 1, "unique_combination:k,d": 2}


def test_bounds_and_nulls(spark):
    rows = [("a", None, 1), ("b", None, None), ("c", None, 0)]
    inclusive = quality.accepted_range("t", "v", 1)
    exclusive = quality.accepted_range("t", "v", 0, inclusive=False)
    report = quality.run_checks({"t": spark.createDataFrame(rows, "k string, d date, v long")},
                                [inclusive, exclusive]).collect()
    assert [r["failures"] for r in report] == [1, 1]


def test_enforce_raises_on_failure(spark):
    df = spark.createDataFrame([(None,)], "k string")
    report = quality.run_checks({"t": df}, [quality.not_null("t", "k")])
    with pytest.raises(quality.QualityCheckFailed, match="not_null:k"):
        quality.enforce(report)


def test_pipeline_has_thirteen_checks():
    assert len(quality.PIPELINE_CHECKS) == 13
