"""Normalise invoice-line exports to the raw contract.

An export arrives with the source system's headers and loose types. These
operators map headers exactly (case matters), check that the required
columns exist before any row is read, and cast once to the raw schema. They
are narrow projections: no shuffle, no job until an action runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import RAW_COLUMNS, RAW_SCHEMA

# Source header -> raw column name. Exact, case-sensitive matches; the three
# customer headers are the spellings seen across export versions.
HEADER_ALIASES = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Customer_ID": "customer_id",
    "Country": "country",
}

# Columns a raw table cannot do without.
REQUIRED_COLUMNS = ("invoice", "stock_code", "quantity", "invoice_ts", "price")

# Text form of timestamps in workbook extracts.
LEGACY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def renamed_columns(columns: list[str]) -> list[str]:
    """Column names after the exact header renames."""
    renamed = [HEADER_ALIASES.get(c, c) for c in columns]
    seen: dict[str, str] = {}
    for source, target in zip(columns, renamed):
        if target in seen:
            raise ValueError(
                f"columns {seen[target]!r} and {source!r} both map to {target!r}"
            )
        seen[target] = source
    return renamed


def rename_aliases(df: DataFrame) -> DataFrame:
    """Rename source headers to raw names; values and types are untouched.

    Renaming is positional (``toDF``), so it is exact even when the session
    resolves column names case-insensitively. Two headers mapping to one name
    are rejected rather than silently merged.
    """
    return df.toDF(*renamed_columns(df.columns))


def missing_required_columns(columns: list[str]) -> list[str]:
    """Sorted required raw columns absent from ``columns``."""
    return sorted(set(REQUIRED_COLUMNS) - set(columns))


def require_columns(df: DataFrame) -> DataFrame:
    """Fail when a required column is missing; a schema check, no job runs."""
    missing = missing_required_columns(df.columns)
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def _timestamp_ntz(c: Column, dtype: str) -> Column:
    """Wall-clock timestamp without time zone from text or a timestamp."""
    if dtype == "string":
        parsed = F.to_timestamp_ntz(c, F.lit(LEGACY_TIMESTAMP_FORMAT))
        # With ANSI mode off the parser returns NULL; fail either way.
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable invoice timestamp: "), c)),
        ).otherwise(parsed)
    return c.cast("timestamp_ntz")


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast renamed columns to the raw schema.

    Identifiers become text unchanged, ``invoice_ts`` a timestamp without
    time zone (text is parsed, and an unparseable value fails the job), a NaN
    price becomes NULL. Optional raw columns that are absent are added as
    NULL; columns outside the raw contract follow unchanged.
    """
    dtypes = dict(df.dtypes)
    out = []
    for field in RAW_SCHEMA.fields:
        name = field.name
        if name not in dtypes:
            out.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        c = F.col(f"`{name}`")
        if name == "invoice_ts":
            c = _timestamp_ntz(c, dtypes[name])
        elif name == "price":
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        else:
            c = c.cast(field.dataType)
        out.append(c.alias(name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in RAW_COLUMNS]
    return df.select(*out, *extra)


def normalise_transactions(df: DataFrame) -> DataFrame:
    """Renames, required-column check and casts, as one projection."""
    return coerce_types(require_columns(rename_aliases(df)))


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Stack normalised extracts by column name, keeping every row."""
    if not extracts:
        raise ValueError("union_extracts needs at least one extract")
    out = extracts[0]
    for other in extracts[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
