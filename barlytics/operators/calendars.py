"""Trading sessions of a class of instruments, and bars within an instrument's listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import minus_years, utc_date


def listed(day: Column) -> Column:
    """Whether an instrument is listed on ``day``: from ``listed_on`` on and before ``delisted_on``, if it has one."""
    return (day >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (day < F.col("delisted_on")))


def missing_sessions(bars: DataFrame, invalid: DataFrame, instruments: DataFrame) -> DataFrame:
    """Sessions on which a listed instrument has no bar, with the number of invalid deliveries for it.

    A session of a class is a date on which any of its instruments has a bar. The dates of each class travel as one
    array: there are as many as calendar days, however many instruments or bars there are.
    """
    own = instruments.select("symbol", "asset_class", "listed_on", "delisted_on")
    present = bars.select("symbol", utc_date("ts").alias("session_date")).distinct()
    dates = present.join(own.select("symbol", "asset_class"), "symbol").groupBy("asset_class").agg(F.collect_set("session_date").alias("dates"))
    expected = own.join(F.broadcast(dates), "asset_class").select("symbol", "asset_class", F.explode(F.filter("dates", listed)).alias("session_date"))
    rejected = invalid.groupBy("symbol", utc_date("ts").alias("session_date")).agg(F.count(F.lit(1)).alias("deliveries"))
    absent = expected.join(present, ["symbol", "session_date"], "left_anti").join(rejected, ["symbol", "session_date"], "left")
    return absent.select("symbol", "session_date", "asset_class", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"))


def trailing_bars_by_class(bars: DataFrame, instruments: DataFrame, asset_class: str | None = None, lookback_years: int = 2) -> DataFrame:
    """Bars of listed instruments in a trailing period that ends at the latest such bar of their class.

    An empty selection raises ``ValueError``.
    """
    if asset_class is not None:
        instruments = instruments.where(F.col("asset_class") == asset_class)
    own = instruments.select("symbol", "asset_class", "listed_on", "delisted_on")
    rows = bars.join(own, "symbol").where(listed(utc_date("ts"))).select("asset_class", *bars.columns)
    starts = rows.groupBy("asset_class").agg(minus_years(F.max("ts"), lookback_years).alias("_start"))
    rows = rows.join(F.broadcast(starts), "asset_class").where(F.col("ts") >= F.col("_start")).drop("_start")
    if rows.isEmpty():
        raise ValueError("no bars selected: check the asset class and the lookback period")
    return rows
