"""Column expressions shared by the operators.

All arithmetic that divides by data goes through :func:`div`, so a zero or
missing divisor gives NULL instead of an ANSI error. Time helpers work on the
UTC instant directly, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num, den)


def missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def normalize_symbol(c: str | Column) -> Column:
    """Symbols compare in upper case, without white space around them."""
    return F.upper(F.btrim(col(c), F.lit(" \t\n\r\v\f")))


def utc_floor(ts: str | Column, micros: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``micros`` since the epoch."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts: str | Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    return utc_floor(ts, MICROS_PER_DAY)


def utc_date(ts: str | Column) -> Column:
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_weekday(ts: str | Column) -> Column:
    """Weekday of the UTC date, Monday = 0 through Sunday = 6."""
    return F.weekday(utc_date(ts))


def minus_years(ts: str | Column, years: int) -> Column:
    """The same UTC time of day ``years`` calendar years earlier.

    A 29 February maps to 28 February, as ``add_months`` does.
    """
    ts = col(ts)
    us = F.unix_micros(ts)
    time_of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.add_months(utc_date(ts), -12 * years)
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + time_of_day)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``: floor of elapsed time over 24 hours."""
    return F.floor((F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_DAY))
