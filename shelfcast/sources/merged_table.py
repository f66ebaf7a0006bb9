"""Stored tables that take small changes without being rewritten.

A table is a base plus a few change sets: the rows that later merges added or
changed. Reading it takes each row from the newest set that has its key. A
manifest lists the folders that make up the table, and writing its next version
is what commits a merge. A run that stops before that leaves a folder which no
manifest names, so the table stays what it was, and the next run starts anew.

After ``MAX_CHANGE_SETS`` merges the table is written as a new base, so that
reading it stays cheap. A table has one writer at a time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfcast.sources import storage

MAX_CHANGE_SETS = 16
# Sums of the same values differ by this share when they are added in another order.
SUM_TOLERANCE = 1e-9
_MANIFEST_SCHEMA = "position int, folder string, source string"


def _manifest(spark: SparkSession, location: str) -> list:
    """The table's folders, base first, with the mark of its source; empty if there is none."""
    newest = storage.latest_version(spark, f"{location}/manifest")
    return spark.read.parquet(newest).orderBy("position").collect() if newest else []


def _commit(spark: SparkSession, location: str, folders: list[str], source: str) -> None:
    rows = [(n, folder, source) for n, folder in enumerate(folders)]
    listed = spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
    storage.write_version(listed, f"{location}/manifest")


def source_of(spark: SparkSession, location: str) -> str | None:
    """The mark with which the table was last replaced, or None if there is no table."""
    listed = _manifest(spark, location)
    return listed[0]["source"] if listed else None


def replace(rows: DataFrame, location: str, source: str = "") -> None:
    """Make ``rows`` the whole table. ``source`` marks what it was built from."""
    base = storage.write_version(rows, f"{location}/base")
    _commit(rows.sparkSession, location, [base], source)


def read(spark: SparkSession, location: str, key: list[str]) -> DataFrame:
    """The table's current rows."""
    base, *changes = [row["folder"] for row in _manifest(spark, location)]
    table = spark.read.parquet(base)
    if not changes:
        return table
    sets = [spark.read.parquet(f).select("*", F.lit(n).alias("_set")) for n, f in enumerate(changes)]
    changed = reduce(DataFrame.unionByName, sets).groupBy(*key).agg(
        F.max_by(F.struct(*table.columns), "_set").alias("_row")
    )
    # Usually far fewer rows than the base, so that the base need not be shuffled.
    untouched = table.join(changed.select(*key), key, "left_anti").select(*table.columns)
    return untouched.unionByName(changed.select("_row.*"))


def _equal(new: Column, old: Column, is_float: bool) -> Column:
    if not is_float:
        return new.eqNullSafe(old)
    close = F.abs(new - old) <= SUM_TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return new.eqNullSafe(old) | F.coalesce(close, F.lit(False))


def merge(rows: DataFrame, location: str, key: list[str]) -> int:
    """Add ``rows`` to the table, replacing those with the same key; returns how many were written.

    Only rows that are new or differ from what the table holds are written, so
    merging the same rows again writes nothing. Keys are never NULL and occur
    once in ``rows``.
    """
    spark = rows.sparkSession
    listed = _manifest(spark, location)
    table = read(spark, location, key)
    held = table.select(*key, F.struct(*table.columns).alias("_held"))
    same = [
        _equal(F.col(f.name), F.col(f"_held.{f.name}"), isinstance(f.dataType, (DoubleType, FloatType)))
        for f in table.schema.fields
    ]
    changed = rows.select(*table.columns).join(held, key, "left").where(
        F.col("_held").isNull() | ~reduce(and_, same)
    )
    folder = storage.write_version(changed.select(*table.columns), f"{location}/changes")
    written = spark.read.parquet(folder).count()
    if written:
        _commit(spark, location, [row["folder"] for row in listed] + [folder], listed[0]["source"])
        if len(listed) >= MAX_CHANGE_SETS:
            replace(read(spark, location, key), location, listed[0]["source"])
    return written
