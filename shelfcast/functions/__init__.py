"""Column expressions shared by the operators; all run inside the JVM."""

from shelfcast.functions.calendar import day_of_week_monday0, month_of
from shelfcast.functions.numeric import (
    floor_at_zero,
    gain_pct,
    python_round,
    python_round_text,
    shortest_decimal_text,
)
from shelfcast.functions.text import (
    starts_with_five_digits,
    starts_with_upper_c,
    trim_space_separators,
)

__all__ = [
    "day_of_week_monday0",
    "floor_at_zero",
    "gain_pct",
    "month_of",
    "python_round",
    "python_round_text",
    "shortest_decimal_text",
    "starts_with_five_digits",
    "starts_with_upper_c",
    "trim_space_separators",
]
