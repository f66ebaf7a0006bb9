"""Reading the input tables and storing the raw table.

Each input table is one Parquet dataset named ``<table>.parquet`` inside a
tables folder. The invoice exports are read with the columns they really
have, so that normalising them can rename headers, keep extra columns and
fail on a missing one. The other tables have a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import storage
from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.schemas import RAW_COLUMNS, TABLE_SCHEMAS

EXPORTS = ("invoice_lines", "invoice_lines_legacy")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table in full; exports keep the columns of their files."""
    reader = spark.read
    schema = None if name in EXPORTS else TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def raw_snapshot(spark: SparkSession, export: DataFrame, snapshot_base: str,
                 refresh: bool = False) -> DataFrame:
    """Reuse a committed raw snapshot, or normalise ``export`` and store it.

    Snapshots are versions under ``snapshot_base``. The newest committed one
    is returned as stored: it is neither validated nor expired, and the
    export is not read. A snapshot whose write did not finish has no commit
    marker and counts as absent. ``refresh=True`` stores a new one.
    """
    current = None if refresh else storage.latest_version(spark, snapshot_base)
    if current is None:
        normalised = normalise_transactions(export).select(*RAW_COLUMNS)
        current = storage.write_version(normalised, snapshot_base)
    return spark.read.parquet(current).select(*RAW_COLUMNS)


def load_raw_table(spark: SparkSession, raw: DataFrame, base: str,
                   namespace: str = "raw", table: str = "raw_transactions") -> int:
    """Replace the raw transactions table whole and return its row count.

    The rows are written as a new version under ``base`` and the catalog
    table (an external Parquet table, in a namespace created when absent)
    is pointed at it, so the switch is one metadata change and nothing of
    an earlier load is visible afterwards. The count is read back from the
    written files (Parquet footers, no full scan).
    """
    location = storage.write_version(raw.select(*RAW_COLUMNS), base)
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).count()
