"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week_monday0(col: Column | str) -> Column:
    """Day of week from 0 (Monday) to 6 (Sunday), as INT."""
    return F.weekday(col).cast("int")


def month_of(col: Column | str) -> Column:
    """Month from 1 to 12, as INT."""
    return F.month(col).cast("int")
