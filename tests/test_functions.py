"""Column functions against Python's own rounding and text forms."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.functions import (
    python_round,
    python_round_text,
    shortest_decimal_text,
    starts_with_five_digits,
    trim_space_separators,
)

# Values near and on rounding ties, signed zeros and magnitudes far apart.
TRICKY = [2.675, 0.125, 0.375, 3.575, -1234.565, 0.0, -0.0, -0.001, 0.0005, 1e7, 1e-5, 5.0,
          2.97, 9.95, 1.23456789, 123456.78125, 0.1 + 0.2, 1e12 + 0.3, 99.995, -0.005]


def _values(n: int = 3000) -> list[float]:
    rng = np.random.default_rng(11)
    drawn = np.concatenate([rng.uniform(-500, 500, n), np.round(rng.uniform(0, 50, n), 3),
                            rng.lognormal(0, 3, n), np.arange(-400, 400) / 8.0])
    return TRICKY + [float(v) for v in drawn]


def test_python_rounding_and_text(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        "x",
        python_round("x", 4).alias("r4"),
        python_round("x", 2).alias("r2"),
        python_round_text("x", 2).alias("t2"),
        shortest_decimal_text("x").alias("sd"),
    ).collect()
    for r in rows:
        x = r["x"]
        assert r["r4"] == round(x, 4), x
        assert r["r2"] == round(x, 2), x
        assert r["t2"] == f"{x:.2f}", x
        if "e" not in repr(x):
            assert r["sd"] == repr(x), x


def test_nulls_stay_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = df.select(python_round("x", 2), python_round_text("x", 2), shortest_decimal_text("x")).first()
    assert list(row) == [None, None, None]


@pytest.mark.parametrize("code,ok", [("85123A", True), ("123456", True), ("12345a", True),
                                     ("12345", True), ("POST", False), ("1234", False),
                                     (" 12345", False), ("gift_voucher_20", False),
                                     ("١٢٣٤٥", False)])
def test_product_code(spark, code, ok):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(starts_with_five_digits("c")).first()[0] is ok


def test_trim_unicode_spaces_only(spark):
    cases = [("  RED MUG  ", "RED MUG"), ("\tRED  MUG\t", "\tRED  MUG\t"),
             (" x　", "x"), (None, None), ("red mug ", "red mug")]
    df = spark.createDataFrame(cases, "s string, want string")
    for row in df.select(trim_space_separators("s").alias("got"), "want").collect():
        assert row["got"] == row["want"]
