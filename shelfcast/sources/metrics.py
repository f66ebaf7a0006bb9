"""Metrics store: one JSON record per training run.

Records are JSON lines read back with a declared schema, so a record with
fewer fields (a champion record needs only ``mae``) reads with NULLs, and
doubles survive the round trip exactly (their text form is the shortest
one that reads back as the same double).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import CHALLENGER_REPORT_SCHEMA


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write each row as one JSON record (NULL fields are left out)."""
    records.write.mode(mode).json(path)


def read_records(spark: SparkSession, path: str,
                 schema: StructType = CHALLENGER_REPORT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)
