"""Validation and de-duplication of raw daily bar deliveries.

A feed delivers bars in arrival order. Some bars arrive again later with
revised values, some rows are exact repeats, and some are broken. The clean
bar table keeps, per (symbol, ts), the latest *valid* delivery; every invalid
delivery is listed in the quarantine with the first rule it breaks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import minus_years, missing, normalize_symbol

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
CLEAN_BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "ingested_at"]
OHLCV = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def bar_violation() -> Column:
    """The first rule a delivery breaks, or NULL for a valid delivery.

    Rules in order: ``missing_value``, ``nonpositive_price``, ``inverted_range``,
    ``negative_volume``.
    """
    o, h, lo, c, v = (F.col(x) for x in PRICE_COLUMNS)
    any_missing = missing(o) | missing(h) | missing(lo) | missing(c) | missing(v)
    return (
        F.when(any_missing, F.lit("missing_value"))
        .when((lo <= 0) | (c <= 0), F.lit("nonpositive_price"))
        .when((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h), F.lit("inverted_range"))
        .when(v < 0, F.lit("negative_volume"))
    )


def _normalized(raw: DataFrame) -> DataFrame:
    return raw.withColumn("symbol", normalize_symbol("symbol"))


def clean_bars(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest valid delivery per (symbol, ts).

    ``columns`` limits the kept bar columns (default: all); a narrower set
    narrows the Parquet scan, as the chosen delivery's values travel in one
    struct that column pruning cannot see into.

    Validity is judged per delivery before de-duplication, so an invalid later
    delivery never hides an earlier valid one. ``max_by`` is a partial
    aggregate: repeats and revisions collapse map-side before the shuffle, and
    a hot symbol does not concentrate in one reducer because the key is
    (symbol, ts).
    """
    keep = [c for c in CLEAN_BAR_COLUMNS[2:] if columns is None or c in columns]
    return _latest_valid(raw, ["symbol", "ts"], keep)


def _latest_valid(raw: DataFrame, key: list[str], keep: list[str]) -> DataFrame:
    """The latest valid delivery per ``key``, with its columns ``keep``."""
    valid = _normalized(raw).filter(bar_violation().isNull())
    payload = F.struct(*[F.col(c) for c in keep])
    # Ties on ingested_at are exact repeats; the extra fields make the choice deterministic.
    rank = F.struct("ingested_at", "close", "high", "low", "open", "volume")
    return valid.groupBy(*key).agg(F.max_by(payload, rank).alias("b")).select(*key, *[F.col(f"b.{c}").alias(c) for c in keep])


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of each bar, from the delivery that brought it (``valid_from``) to the next one's (``valid_to``).

    A valid delivery opens a version if any of its values differs from the one before; NULL equals NULL and NaN equals NaN.
    The current version has no ``valid_to``.
    """
    values = [c for c in CLEAN_BAR_COLUMNS[2:] if c != "ingested_at"]
    deliveries = _latest_valid(raw, ["symbol", "ts", "ingested_at"], values)
    in_order = Window.partitionBy("symbol", "ts").orderBy("ingested_at")
    bar = F.struct(*values)
    changes = deliveries.withColumn("_before", F.lag(bar).over(in_order)).where(~bar.eqNullSafe(F.col("_before")))
    return changes.select(
        "symbol",
        "ts",
        F.row_number().over(in_order).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        *values,
    )


def bars_known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The bars as they stood at ``moment``, to rerun a forecast or backtest on what was known then."""
    at = F.lit(moment)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(current).drop("version", "valid_from", "valid_to")


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Every distinct invalid delivery with the first rule it breaks."""
    return (
        _normalized(raw)
        .withColumn("reason", bar_violation())
        .filter(F.col("reason").isNotNull())
        .select("symbol", "ts", "ingested_at", "reason")
        .dropDuplicates(["symbol", "ts", "ingested_at"])
    )


def scan_bars(clean: DataFrame, symbols: list[str] | None = None, lookback_years: int | None = 2) -> DataFrame:
    """Clean bars of a trailing lookback ending at the latest bar of the chosen symbols.

    ``lookback_years=None`` keeps the whole history. The bounds are two scalars
    fetched by one global aggregate; as literals, the time filter is pushed
    below the de-duplication into the Parquet scan. An empty selection raises
    ``ValueError``.
    """
    bars = clean.select(*OHLCV)
    if symbols is not None:
        bars = bars.filter(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    if lookback_years is not None:
        row = bars.agg(F.max("ts").alias("as_of")).select("as_of", minus_years("as_of", lookback_years).alias("cutoff")).first()
        if row is None or row["as_of"] is None:
            raise ValueError("no bars selected: check the symbols and the lookback period")
        bars = bars.filter((F.col("ts") >= F.lit(row["cutoff"])) & (F.col("ts") <= F.lit(row["as_of"])))
    if bars.isEmpty():
        raise ValueError("no bars selected: check the symbols and the lookback period")
    return bars


def series_summary(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count and first and last bar time per series."""
    by = by or ["symbol"]
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
