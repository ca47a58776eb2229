"""Readers for the raw feeds.

Every table is one Parquet dataset under a root folder, named after the table.
Readers select only the columns downstream operators use, so the scan's
``ReadSchema`` stays narrow and filters can reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BAR_FIELDS = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "ingested_at"]
TICK_FIELDS = ["tick_id", "symbol", "ts", "price", "size", "side", "venue", "received_at"]
SIGNAL_FIELDS = ["signal_id", "model", "symbol", "ts", "p_up", "issued_at"]
STRATEGY_FIELDS = ["strategy_id", "initial_capital", "position_size", "confidence_threshold", "trading_fee", "hold_days"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars", BAR_FIELDS)


def raw_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks", TICK_FIELDS)


def raw_signals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signals", SIGNAL_FIELDS)


def strategy_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "strategy_grid", STRATEGY_FIELDS)
