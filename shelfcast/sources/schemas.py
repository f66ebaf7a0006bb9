"""Declared schemas of the tables the jobs read and write.

Types are fixed once, at the edge: every read names its schema, so no job
depends on inference and every column is pruned at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Current invoice-line export, headers as the source writes them.
EXPORT_SCHEMA = _schema(
    ("Invoice", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("Price", DoubleType()),
    ("CustomerID", DoubleType()),
    ("Country", StringType()),
)

# Older workbook extract: text timestamps and another customer header.
LEGACY_EXPORT_SCHEMA = _schema(
    ("Invoice", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", StringType()),
    ("Price", DoubleType()),
    ("Customer_ID", DoubleType()),
    ("Country", StringType()),
)

# Normalised raw invoice lines.
RAW_SCHEMA = _schema(
    ("invoice", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", LongType()),
    ("invoice_ts", TimestampNTZType()),
    ("price", DoubleType()),
    ("customer_id", DoubleType()),
    ("country", StringType()),
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Cleaned ("staged") invoice lines.
STAGED_SCHEMA = _schema(
    ("invoice", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", LongType()),
    ("invoice_ts", TimestampNTZType()),
    ("invoice_date", DateType()),
    ("price", DoubleType()),
    ("revenue", DoubleType()),
    ("customer_id", DoubleType()),
    ("country", StringType()),
)
STAGED_COLUMNS = STAGED_SCHEMA.fieldNames()

# Daily sales fact; the external demand feed has the same shape.
DAILY_SCHEMA = _schema(
    ("stock_code", StringType()),
    ("invoice_date", DateType()),
    ("units_sold", LongType()),
    ("revenue", DoubleType()),
    ("n_orders", LongType()),
)
DAILY_COLUMNS = DAILY_SCHEMA.fieldNames()

# Which own product each code of the demand feed stands for.
FEED_PRODUCT_SCHEMA = _schema(("feed_code", StringType()), ("product_code", StringType()))

# One training run's report.
REPORT_FIELDS = (
    ("mae", DoubleType()),
    ("rmse", DoubleType()),
    ("baseline_mae", DoubleType()),
    ("mae_improvement_pct", DoubleType()),
    ("n_train", LongType()),
    ("n_test", LongType()),
    ("n_series", LongType()),
    ("trained_at", DoubleType()),
)
TRAINING_REPORT_SCHEMA = _schema(*REPORT_FIELDS)

# Stored reports of challenger runs, one per run.
CHALLENGER_REPORT_SCHEMA = _schema(
    ("run_id", LongType()),
    ("model_key", StringType()),
    *REPORT_FIELDS,
    ("model_path", StringType()),
)

# Current champion per model key.
CHAMPION_SCHEMA = _schema(("model_key", StringType()), *REPORT_FIELDS, ("model_path", StringType()))
CHAMPION_COLUMNS = CHAMPION_SCHEMA.fieldNames()

# Schemas of the tables a job folder holds, by table name.
TABLE_SCHEMAS = {
    "invoice_lines": EXPORT_SCHEMA,
    "invoice_lines_legacy": LEGACY_EXPORT_SCHEMA,
    "demand_history": DAILY_SCHEMA,
    "feed_products": FEED_PRODUCT_SCHEMA,
    "challenger_reports": CHALLENGER_REPORT_SCHEMA,
    "champion_metrics": CHAMPION_SCHEMA,
}
