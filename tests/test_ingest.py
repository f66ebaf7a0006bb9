"""Header normalisation, type coercion and the raw snapshot."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from shelfcast.sources import storage
from shelfcast.sources.invoices import coerce_types, normalise_transactions, rename_aliases
from shelfcast.sources.schemas import RAW_COLUMNS
from shelfcast.sources.tables import load_raw_table, raw_snapshot

# Made-up invoice lines for these tests.
ROW = ("489434", "85048", " LIGHT ", 12, datetime(2024, 1, 1, 7, 45), 6.95, 13085.0, "UK")


@pytest.mark.parametrize("customer_header", ["Customer ID", "CustomerID", "Customer_ID"])
def test_each_customer_alias(spark, customer_header):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
            customer_header, "Country"]
    df = spark.createDataFrame([ROW], cols)
    out = normalise_transactions(df)
    assert out.columns == RAW_COLUMNS
    assert out.first()["customer_id"] == 13085.0


def test_two_aliases_of_one_column_are_rejected(spark):
    df = spark.createDataFrame([(1.0, 2.0)], ["CustomerID", "Customer_ID"])
    with pytest.raises(ValueError, match="customer_id"):
        rename_aliases(df)


def test_rename_is_case_sensitive(spark):
    df = spark.createDataFrame([("x",)], ["invoice_NUMBER"])
    assert rename_aliases(spark.createDataFrame([("x",)], ["INVOICE"])).columns == ["INVOICE"]
    assert rename_aliases(df).columns == ["invoice_NUMBER"]


def test_missing_required_columns_fail_before_reading(spark):
    df = spark.createDataFrame([("1",)], ["Invoice"])
    with pytest.raises(ValueError) as err:
        normalise_transactions(df)
    message = str(err.value)
    assert "missing" in message
    assert "['invoice_ts', 'price', 'quantity', 'stock_code']" in message


def test_absent_optional_columns_become_null(spark):
    df = spark.createDataFrame([("1", "12345", 3, datetime(2024, 1, 1), 1.5)],
                               ["Invoice", "StockCode", "Quantity", "InvoiceDate", "Price"])
    row = normalise_transactions(df).first()
    assert row["description"] is None and row["customer_id"] is None and row["country"] is None


def test_nan_price_becomes_null_and_text_time_is_parsed(spark):
    df = spark.createDataFrame(
        [("1", "12345", 3, "2024-01-02 10:30:00", float("nan")),
         ("2", "12345", 3, "2024-01-02 11:00:00", 2.0)],
        "Invoice string, StockCode string, Quantity long, InvoiceDate string, Price double",
    )
    rows = sorted(coerce_types(rename_aliases(df)).collect(), key=lambda r: r["invoice"])
    assert rows[0]["price"] is None and rows[1]["price"] == 2.0
    assert rows[0]["invoice_ts"] == datetime(2024, 1, 2, 10, 30)
    assert not any(isinstance(r["price"], float) and math.isnan(r["price"]) for r in rows)


def test_unparseable_timestamp_fails(spark):
    df = spark.createDataFrame([("1", "12345", 3, "02/01/2024 10:30", 2.0)],
                               "Invoice string, StockCode string, Quantity long, "
                               "InvoiceDate string, Price double")
    with pytest.raises((CapturedException, PySparkException, Exception)):
        coerce_types(rename_aliases(df)).collect()


def test_snapshot_is_reused_without_reading_the_export(spark, tmp_path):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
            "CustomerID", "Country"]
    first = spark.createDataFrame([ROW], cols)
    path = str(tmp_path / "snapshot")
    assert raw_snapshot(spark, first, path).count() == 1
    # A different export is ignored while a committed snapshot exists.
    second = spark.createDataFrame([ROW, ROW], cols)
    assert raw_snapshot(spark, second, path).count() == 1
    assert raw_snapshot(spark, second, path, refresh=True).count() == 2


def test_unfinished_snapshot_counts_as_absent(spark, tmp_path):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
            "CustomerID", "Country"]
    base = str(tmp_path / "snapshot")
    partial = f"{base}/{storage.version_name()}"
    spark.createDataFrame([ROW], cols).write.parquet(partial)
    storage.remove_own(spark, partial + "/_SUCCESS")  # as if the write had died
    assert raw_snapshot(spark, spark.createDataFrame([ROW] * 3, cols), base).count() == 3


def test_load_raw_table_replaces_whole(spark, tmp_path):
    cols = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
            "CustomerID", "Country"]
    raw = normalise_transactions(spark.createDataFrame([ROW, ROW], cols))
    location = str(tmp_path / "raw")
    assert load_raw_table(spark, raw, location) == 2
    assert load_raw_table(spark, raw.limit(1), location) == 1
