"""Data-quality checks of four kinds, evaluated as Spark aggregates.

- ``not_null``: rows where the column is NULL.
- ``accepted_range``: rows whose value is below the bound (or on it, when
  the bound is exclusive); NULL passes.
- ``unique``: values held by more than one row; NULL is ignored.
- ``unique_combination``: combinations held by more than one row; NULLs take
  part and group together.

Row-level checks of one table are answered together by a single global
aggregate (one ``count_if`` per check, partial counts per task). Uniqueness
checks are a ``groupBy`` on the checked columns with map-side counting, so a
value that repeats a million times costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check of one table."""

    table: str
    kind: str  # not_null | accepted_range | unique | unique_combination
    columns: tuple[str, ...]
    min_value: float | None = None
    inclusive: bool = True

    @property
    def name(self) -> str:
        return f"{self.kind}:{','.join(self.columns)}"

    def violation(self) -> Column:
        """Row-level condition under which a row fails (row-level kinds)."""
        c = F.col(self.columns[0])
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_range":
            bad = c < self.min_value if self.inclusive else c <= self.min_value
            return F.coalesce(bad, F.lit(False))
        raise ValueError(f"{self.kind} is not a row-level check")

    @property
    def row_level(self) -> bool:
        return self.kind in ("not_null", "accepted_range")


def not_null(table: str, column: str) -> Check:
    return Check(table, "not_null", (column,))


def accepted_range(table: str, column: str, min_value: float, inclusive: bool = True) -> Check:
    return Check(table, "accepted_range", (column,), min_value, inclusive)


def unique(table: str, column: str) -> Check:
    return Check(table, "unique", (column,))


def unique_combination(table: str, *columns: str) -> Check:
    return Check(table, "unique_combination", tuple(columns))


def repeated_values(df: DataFrame, columns: tuple[str, ...] | list[str],
                    ignore_nulls: bool = False) -> DataFrame:
    """Values (or combinations) held by more than one row, with ``n_rows``."""
    cols = list(columns)
    if ignore_nulls:
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def row_check_counts(df: DataFrame, checks: list[Check],
                     scopes: dict[str, Column] | None = None) -> DataFrame:
    """Failures of row-level checks, in one pass over ``df``.

    ``scopes`` maps a check's table to the condition selecting that table's
    rows within ``df``; this lets one pass check a table and a filtered
    view of it (raw lines and the clean lines among them) together.
    """
    scopes = scopes or {}

    def failing(ch: Check) -> Column:
        scope = scopes.get(ch.table)
        return ch.violation() if scope is None else scope & ch.violation()

    aggs = [F.count_if(failing(ch)).alias(f"_c{i}") for i, ch in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = ", ".join(
        f"'{ch.table}', '{ch.name}', `_c{i}`" for i, ch in enumerate(checks)
    )
    return counts.select(
        F.expr(f"stack({len(checks)}, {rows}) as (table_name, check_name, failures)")
    )


def group_check_count(df: DataFrame, check: Check) -> DataFrame:
    """Number of repeated values (or combinations) of one uniqueness check."""
    repeated = repeated_values(df, check.columns, ignore_nulls=check.kind == "unique")
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.table).alias("table_name"), F.lit(check.name).alias("check_name"), "failures"
    )


def finish_report(report: DataFrame) -> DataFrame:
    """Typed report columns with the ``passed`` flag."""
    return report.select(
        "table_name",
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Report ``(table_name, check_name, failures, passed)``, one row per check."""
    parts = []
    for table, df in tables.items():
        mine = [c for c in checks if c.table == table]
        row_level = [c for c in mine if c.row_level]
        if row_level:
            parts.append(row_check_counts(df, row_level))
        parts += [group_check_count(df, c) for c in mine if not c.row_level]
    return finish_report(reduce(DataFrame.unionByName, parts))


def offending_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Rows failing any row-level check, with the names of the checks failed."""
    names = [F.when(c.violation(), F.lit(c.name)) for c in checks if c.row_level]
    flagged = df.withColumn("failed_checks", F.filter(F.array(*names), lambda x: x.isNotNull()))
    return flagged.where(F.size("failed_checks") > 0)


def counts_from_offending(offending: DataFrame, checks: list[Check]) -> DataFrame:
    """Report of row-level checks computed from their offending rows alone.

    Every failing row is among the offending rows, tagged with the checks it
    fails, so the checked table itself need not be scanned again.
    """
    aggs = [
        F.count_if(F.array_contains("failed_checks", c.name)).alias(f"_c{i}")
        for i, c in enumerate(checks)
    ]
    rows = ", ".join(f"'{c.table}', '{c.name}', `_c{i}`" for i, c in enumerate(checks))
    report = offending.agg(*aggs).select(
        F.expr(f"stack({len(checks)}, {rows}) as (table_name, check_name, failures)")
    )
    return report.select(
        "table_name",
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def rows_in_repeated_combinations(df: DataFrame, check: Check) -> DataFrame:
    """Rows whose checked combination occurs more than once, with the check.

    NULLs group together in a combination, so they match each other here too.
    """
    keys = repeated_values(df, check.columns, ignore_nulls=check.kind == "unique")
    keys = keys.select(*(F.col(c).alias(f"_{c}") for c in check.columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in check.columns))
    return df.join(keys, same, "left_semi").withColumn(
        "failed_checks", F.array(F.lit(check.name))
    )


class QualityCheckFailed(RuntimeError):
    """Raised when a data-quality check fails; the run must stop."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityCheckFailed`` when any check of ``report`` failed.

    Only the failing rows (at most one per check) reach the driver.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(f"{r['table_name']} {r['check_name']}: {r['failures']}" for r in failed)
        raise QualityCheckFailed(f"data-quality checks failed: {detail}")
    return report


# The checks run before every training: raw, staged, dimension and fact.
PIPELINE_CHECKS = [
    not_null("raw_transactions", "invoice"),
    not_null("raw_transactions", "quantity"),
    not_null("raw_transactions", "price"),
    not_null("raw_transactions", "invoice_ts"),
    accepted_range("stg_transactions", "quantity", 1),
    accepted_range("stg_transactions", "price", 0, inclusive=False),
    not_null("dim_product", "stock_code"),
    unique("dim_product", "stock_code"),
    not_null("fct_daily_sales", "stock_code"),
    not_null("fct_daily_sales", "invoice_date"),
    not_null("fct_daily_sales", "units_sold"),
    accepted_range("fct_daily_sales", "units_sold", 1),
    unique_combination("fct_daily_sales", "stock_code", "invoice_date"),
]

# The fact's checks, applied to any daily feed.
DAILY_FACT_CHECKS = [
    not_null("daily", "stock_code"),
    not_null("daily", "invoice_date"),
    not_null("daily", "units_sold"),
    accepted_range("daily", "units_sold", 1),
    unique_combination("daily", "stock_code", "invoice_date"),
]
