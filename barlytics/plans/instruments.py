"""Jobs that read the bars together with the master list of instruments, and bars adjusted for dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.adjustments import dividend_factors
from barlytics.operators.calendars import missing_sessions as absent_sessions
from barlytics.operators.calendars import trailing_bars_by_class
from barlytics.plans.ingest import clean_bar_table, quarantine_bars
from barlytics.sources.bars import OHLCV
from barlytics.sources.tables import read_table

INSTRUMENT_FIELDS = ["symbol", "asset_class", "listed_on", "delisted_on"]


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session on which a listed instrument should have a clean bar but has none."""
    bars = clean_bar_table(spark, root, ["close"])
    return absent_sessions(bars, quarantine_bars(spark, root), read_table(spark, root, "instruments", INSTRUMENT_FIELDS))


def symbol_scan_by_asset_class(spark: SparkSession, root: str, asset_class: str | None = None, lookback_years: int = 2) -> DataFrame:
    """Clean bars of the trailing ``lookback_years`` of each asset class, for its listed instruments."""
    bars = clean_bar_table(spark, root, OHLCV).select(*OHLCV)
    return trailing_bars_by_class(bars, read_table(spark, root, "instruments", INSTRUMENT_FIELDS), asset_class, lookback_years)


def dividend_adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with prices scaled so that dividends leave no gap; each symbol's newest prices stay."""
    bars = dividend_factors(clean_bar_table(spark, root, [*OHLCV, "dividends"]))
    prices = [(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return bars.select("symbol", "ts", *prices, "volume", "factor")
