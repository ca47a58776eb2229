"""Jobs over the raw feeds: clean tables, quarantines, scans and tick roll-ups.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import utc_day, utc_hour
from barlytics.operators.reconciliation import TOLERANCE_PCT, reconcile
from barlytics.sources import bars as B
from barlytics.sources import signals as S
from barlytics.sources import sinks
from barlytics.sources import ticks as K
from barlytics.sources.tables import raw_bars, raw_signals, raw_ticks

TICK_BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "trades"]


def clean_bar_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Clean bars; ``columns`` narrows the kept bar columns and the scan."""
    return B.clean_bars(raw_bars(spark, root), columns)


def clean_signal_table(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_signals(raw_signals(spark, root), clean_bar_table(spark, root))


def clean_tick_table(spark: SparkSession, root: str) -> DataFrame:
    return K.clean_ticks(raw_ticks(spark, root))


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean bar table: latest valid delivery per (symbol, ts)."""
    return clean_bar_table(spark, root).select(*B.CLEAN_BAR_COLUMNS)


def quarantine_bars(spark: SparkSession, root: str) -> DataFrame:
    """Invalid bar deliveries with the first rule each breaks."""
    return B.quarantine_bars(raw_bars(spark, root))


def scan_bars(spark: SparkSession, root: str, symbols: list[str] | None = None, lookback_years: int = 2) -> DataFrame:
    """Clean bars of the trailing ``lookback_years`` ending at the latest bar."""
    return B.scan_bars(clean_bar_table(spark, root), symbols, lookback_years)


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, first and last bar time per symbol."""
    return B.series_summary(clean_bar_table(spark, root))


def ingest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, validated trade prints."""
    return clean_tick_table(spark, root)


def ingest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid signal per (model, symbol, ts) on a clean bar."""
    return clean_signal_table(spark, root).select(*S.SIGNAL_COLUMNS)


def quarantine_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals left out of the clean table, with the reason."""
    return S.quarantine_signals(raw_signals(spark, root), clean_bar_table(spark, root))


def roll_up_ticks(ticks: DataFrame, bucket) -> DataFrame:
    """OHLCV bars from prints: first and last price by (ts, tick_id), extremes, size sum, count.

    Every aggregate is a partial aggregate, so a symbol that carries a large
    share of prints is combined map-side before the shuffle on (symbol, bar).
    """
    order = F.struct("ts", "tick_id")
    return (
        ticks.withColumn("bar_ts", bucket(F.col("ts")))
        .groupBy("symbol", "bar_ts")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .withColumnRenamed("bar_ts", "ts")
        .select(*TICK_BAR_COLUMNS)
    )


def tick_bars_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars from clean prints."""
    return roll_up_ticks(clean_tick_table(spark, root), utc_hour)


def tick_bars_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars from clean prints."""
    return roll_up_ticks(clean_tick_table(spark, root), utc_day)


def bar_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each daily bar with the period in which it was current.

    Writes the table ``bar_history`` to ``out_dir``, by default a new folder on the session's shared storage.
    ``sources.bars.bars_known_at`` gives the bars of any past moment from it.
    """
    return sinks.write_new(spark, B.bar_versions(raw_bars(spark, root)), "bar_history", out_dir)


def reconcile_bars_with_ticks(spark: SparkSession, root: str, tolerance: float = TOLERANCE_PCT) -> DataFrame:
    """Wrong bars, absent bars and stray prints: each daily bar against the prints of its day."""
    return reconcile(clean_bar_table(spark, root, ["high", "low"]), clean_tick_table(spark, root), tolerance)


def write_clean_bars(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Upsert the clean bars into the table at ``path``, partitioned by bar month.

    A later valid delivery replaces the stored bar; a rerun writes the same rows.
    """
    bars = clean_bar_table(spark, root).withColumn("bar_month", F.date_format("ts", "yyyy-MM"))
    return sinks.upsert(spark, bars, path, ["symbol", "ts"], ["ingested_at"], "bar_month")


def write_clean_ticks(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Upsert the clean prints by ``tick_id`` into the table at ``path``, partitioned by trade date.

    Prints are keyed by id, so a restarted or repeated run neither loses nor repeats one.
    """
    ticks = clean_tick_table(spark, root).withColumn("trade_date", F.date_format(utc_day("ts"), "yyyy-MM-dd"))
    return sinks.upsert(spark, ticks, path, ["tick_id"], ["received_at"], "trade_date")


def write_clean_signals(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Upsert the clean signals by (model, symbol, ts), partitioned by bar month."""
    sig = clean_signal_table(spark, root).withColumn("bar_month", F.date_format("ts", "yyyy-MM"))
    return sinks.upsert(spark, sig, path, ["model", "symbol", "ts"], ["issued_at", "signal_id"], "bar_month")
