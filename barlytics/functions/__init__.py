"""Column-level helpers: safe division, NaN handling and UTC time arithmetic."""

from barlytics.functions.exprs import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    div,
    elapsed_days,
    flag,
    minus_years,
    missing,
    nan_to_null,
    normalize_symbol,
    utc_date,
    utc_day,
    utc_floor,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "div",
    "elapsed_days",
    "flag",
    "minus_years",
    "missing",
    "nan_to_null",
    "normalize_symbol",
    "utc_date",
    "utc_day",
    "utc_floor",
    "utc_hour",
    "utc_weekday",
]
