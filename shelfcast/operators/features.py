"""Leakage-safe features of daily series.

A series is the rows of one ``stock_code`` ordered by ``invoice_date``. Lags
and rolling means count rows, not calendar days: a sparse series (no row on
days without sales) is used as it is, and a row's features depend only on
earlier rows of its own series.

Plan shape. Repeated feed rows are dropped first, with map-side partial
de-duplication, so copies of one row never pile up in one task however
many there are. All lags and rolling means then share one window
specification, which Spark evaluates with one sort inside one shuffle by
``stock_code``. A series has at most one row per day, which bounds every
window partition by the length of the calendar, however skewed the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import day_of_week_monday0, month_of
from shelfcast.sources import storage

SERIES = "stock_code"
ORDER = "invoice_date"
TARGET = "units_sold"
LAGS = (1, 7, 28)
ROLLING = (7, 28)
# Model predictors, in the order the model sees them.
FEATURES = (
    "lag_1",
    "lag_7",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_28",
    "day_of_week",
    "month",
    "series_id",
)
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def series_window():
    return Window.partitionBy(SERIES).orderBy(ORDER)


def distinct_daily_rows(daily: DataFrame) -> DataFrame:
    """One row per (series, day).

    Repeated rows of a feed are identical copies, so keeping one per key is
    exact. Each task drops its own copies before the shuffle.
    """
    return daily.dropDuplicates([SERIES, ORDER])


def lag_columns(lags=LAGS) -> list[Column]:
    w = series_window()
    return [F.lag(TARGET, k).over(w).cast("double").alias(f"lag_{k}") for k in lags]


def rolling_mean_columns(windows=ROLLING) -> list[Column]:
    """Mean of up to n preceding rows, the current row excluded; NULL if none."""
    w = series_window()
    return [
        F.avg(TARGET).over(w.rowsBetween(-n, -1)).alias(f"rolling_mean_{n}") for n in windows
    ]


def calendar_columns() -> list[Column]:
    return [
        day_of_week_monday0(ORDER).alias("day_of_week"),
        month_of(ORDER).alias("month"),
    ]


def lag_features(daily: DataFrame) -> DataFrame:
    rows = distinct_daily_rows(daily)
    return rows.select(SERIES, ORDER, TARGET, *lag_columns())


def rolling_mean_features(daily: DataFrame) -> DataFrame:
    rows = distinct_daily_rows(daily)
    return rows.select(SERIES, ORDER, TARGET, *rolling_mean_columns())


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.dropDuplicates([SERIES, ORDER]).select(SERIES, ORDER, *calendar_columns())


def series_order(daily: DataFrame) -> DataFrame:
    """Distinct rows sorted by series, then date (a range-partitioned sort)."""
    return daily.dropDuplicates([SERIES, ORDER]).orderBy(SERIES, ORDER)


def series_ids(daily: DataFrame) -> DataFrame:
    """Dictionary of zero-based ranks of the distinct codes, in code order.

    A rank over all codes would need every code in one task. Instead the
    codes are range-partitioned and sorted, each row gets its index inside
    its partition, and a per-partition offset (the number of codes in
    earlier partitions) is added. The offset table has one row per
    partition, so it is small whatever the number of codes, and is
    broadcast. The numbered codes are checkpointed first so that the
    partition layout the offsets describe cannot change on recomputation.
    """
    codes = daily.select(SERIES).distinct()
    numbered = (
        codes.repartitionByRange(SERIES)
        .sortWithinPartitions(SERIES)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    numbered = storage.checkpointed(numbered)
    part = F.shiftright("_row", _ROW_BITS)
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(SERIES, (F.col("_off") + local).cast("int").alias("series_id"))
    )


def attach_series_id(daily: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each row's series id; a code missing from the dictionary gets NULL."""
    return daily.join(dictionary.select(SERIES, "series_id"), SERIES, "left").select(
        *daily.columns, "series_id"
    )


def drop_warmup(frame: DataFrame, longest_lag: int = max(LAGS)) -> DataFrame:
    """Drop rows without a full-length lag: the first rows of every series."""
    return frame.where(F.col(f"lag_{longest_lag}").isNotNull())


def feature_frame(daily: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Daily rows with lags, rolling means, calendar fields and series ids.

    Series are numbered over all codes before warm-up rows are dropped, so a
    code's id does not depend on how long its series is. Pass the stored
    dictionary of a model to number new data the way the model saw it.
    """
    rows = distinct_daily_rows(daily)
    if dictionary is None:
        dictionary = series_ids(rows)
    passthrough = [c for c in daily.columns if c not in (SERIES, ORDER, TARGET)]
    features = rows.select(
        SERIES,
        ORDER,
        TARGET,
        *passthrough,
        *lag_columns(),
        *rolling_mean_columns(),
        *calendar_columns(),
    )
    return drop_warmup(attach_series_id(features, dictionary))


def feature_matrix(frame: DataFrame) -> DataFrame:
    """Keys and the predictors in model order; target and same-day values out."""
    return frame.select(SERIES, ORDER, *FEATURES)
