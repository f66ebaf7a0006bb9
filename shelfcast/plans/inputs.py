"""The jobs' inputs, read whole and normalised once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import clean_transactions
from shelfcast.sources.invoices import normalise_transactions
from shelfcast.sources.tables import read_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current export, normalised."""
    return normalise_transactions(read_table(spark, tables_dir, "invoice_lines"))


def legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older workbook extract, normalised."""
    return normalise_transactions(read_table(spark, tables_dir, "invoice_lines_legacy"))


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sale lines of the current export."""
    return clean_transactions(raw_lines(spark, tables_dir))


def demand_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external daily demand feed as stored."""
    return read_table(spark, tables_dir, "demand_history")


def feed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own product of each code of the demand feed, NULL where there is none."""
    return read_table(spark, tables_dir, "feed_products")


def challenger_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "challenger_reports")


def champion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "champion_metrics")
