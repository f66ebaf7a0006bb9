"""Stored tables with change sets: only changed rows are written, a stop loses nothing."""

from __future__ import annotations

import pytest

from shelfcast.plans import marts
from shelfcast.sources import merged_table, storage

KEY = ["code", "day"]
SCHEMA = "code string, day int, units long, revenue double"
BASE = [("a", 1, 10, 0.1 + 0.2), ("a", 2, 5, 1.0), ("b", 1, 7, None)]


def rows_of(spark, location):
    return sorted(tuple(r) for r in merged_table.read(spark, location, KEY).collect())


def test_only_changed_rows_are_written(spark, tmp_path):
    location = str(tmp_path / "table")
    merged_table.replace(spark.createDataFrame(BASE, SCHEMA), location, "first")
    batch = spark.createDataFrame(
        # The same sum added in another order, a changed row, the same NULL, a new row.
        [("a", 1, 10, 0.3), ("a", 2, 6, 1.5), ("b", 1, 7, None), ("c", 9, 1, 2.0)], SCHEMA
    )
    assert merged_table.merge(batch, location, KEY) == 2
    expected = sorted([BASE[0], ("a", 2, 6, 1.5), BASE[2], ("c", 9, 1, 2.0)])
    assert rows_of(spark, location) == expected
    assert merged_table.merge(batch, location, KEY) == 0
    assert rows_of(spark, location) == expected
    assert merged_table.source_of(spark, location) == "first"


def test_many_merges_are_written_as_a_new_base(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_CHANGE_SETS", 2)
    location = str(tmp_path / "table")
    merged_table.replace(spark.createDataFrame(BASE, SCHEMA), location)
    for units in (1, 2, 3):
        merged_table.merge(spark.createDataFrame([("a", 2, units, 1.0)], SCHEMA), location, KEY)
        assert rows_of(spark, location) == sorted([BASE[0], ("a", 2, units, 1.0), BASE[2]])
    assert len(storage.list_children(spark, f"{location}/base")) == 2


def test_a_stop_before_the_commit_loses_nothing(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "table")
    merged_table.replace(spark.createDataFrame(BASE, SCHEMA), location)
    batch = spark.createDataFrame([("a", 2, 6, 1.5)], SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(merged_table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            merged_table.merge(batch, location, KEY)
    assert rows_of(spark, location) == sorted(BASE)
    assert merged_table.merge(batch, location, KEY) == 1


def test_a_changed_export_is_noticed(spark, tmp_path, small_tables_dir):
    folder = str(tmp_path / "tables")
    for name in ("invoice_lines", "invoice_lines_legacy"):
        lines = spark.read.parquet(f"{small_tables_dir}/{name}.parquet").limit(400)
        lines.write.parquet(f"{folder}/{name}.parquet")
    before = marts.daily_sales_upsert(spark, folder).count()
    more = spark.read.parquet(f"{small_tables_dir}/invoice_lines.parquet")
    more.orderBy("InvoiceDate", ascending=False).limit(300).write.mode("append").parquet(
        f"{folder}/invoice_lines.parquet"
    )
    assert marts.daily_sales_upsert(spark, folder).count() > before
