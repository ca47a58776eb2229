"""Feature tables: bars, returns, technical indicators and forward labels.

Two profiles exist. ``full`` has 54 features, including Wilder-smoothed RSI
and ATR, ADX, population-deviation Bollinger bands and composite scores.
``basic`` has 34, with plain-mean RSI and ATR, sample-deviation bands and a
MACD seeded on the first bar. Columns of the same name differ in formula
between the two, so a profile is always chosen explicitly.

Plan shape: clean bars -> row positions -> chunks with history copies -> one
grouped pass over (symbol, chunk) for rolling windows and recurrences
-> composites -> owned rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators import composites as comp
from barlytics.operators import rolling
from barlytics.operators import windows as win
from barlytics.operators.recursive import recursive_pass, warmup_rows
from barlytics.operators.sequence import CHUNK_ROWS, number_rows, own_rows, segment
from barlytics.operators.windows import Series
from barlytics.sources.bars import OHLCV

KEY = ["symbol", "ts"]
BAR = ["open", "high", "low", "close", "volume"]
RETURNS = ["returns", "log_returns"]
LABELS = ["future_close", "target", "price_change_pct"]

COMMON_FEATURES = (
    [f"sma_{n}" for n in win.SMA_PERIODS]
    + [f"ema_{n}" for n in win.SMA_PERIODS]
    + [f"price_to_sma{n}" for n in win.PRICE_TO_SMA_PERIODS]
    + [f"volatility_{n}" for n in win.VOLATILITY_PERIODS]
    + [f"momentum_{n}" for n in win.MOMENTUM_PERIODS]
    + [f"roc_{n}" for n in win.ROC_PERIODS]
    + ["dayofweek_sin", "dayofweek_cos"]
)
FULL_FEATURES = COMMON_FEATURES + [
    "macd", "macd_signal", "macd_diff",
    "adx", "adx_pos", "adx_neg",
    "cci", "rsi", "stoch_k", "stoch_d", "williams_r", "roc_ta",
    "bb_high", "bb_low", "bb_mid", "bb_width", "bb_pct", "bb_high_indicator", "bb_low_indicator",
    "atr", "keltner_high", "keltner_low", "keltner_mid",
    "obv", "cmf", "vwap", "volume_sma_7", "volume_ratio",
    "trend_strength", "momentum_score", "volatility_score",
]
BASIC_FEATURES = COMMON_FEATURES + [
    "rsi", "macd", "macd_signal", "macd_diff",
    "bb_mid", "bb_high", "bb_low", "bb_width",
    "atr", "volume_sma_7", "volume_ratio",
]
FEATURES = {"full": FULL_FEATURES, "basic": BASIC_FEATURES}
INT_COLUMNS = {"bb_high_indicator", "bb_low_indicator", "trend_strength", "momentum_score", "volatility_score", "target"}

# History each chunk needs: enough for the recurrences to forget their start,
# which also covers the longest rolling frame (200 rows) and stacked frames.
HISTORY_ROWS = warmup_rows() + 64
HORIZON = 7


def feature_columns(profile: str) -> list[str]:
    if profile not in FEATURES:
        raise ValueError(f"unknown profile {profile!r}; use 'full' or 'basic'")
    return list(FEATURES[profile])


def layout(bars: DataFrame, back: int, ahead: int, chunk_rows: int = CHUNK_ROWS, keys: list[str] | None = None):
    """Rows numbered per series and cut into chunks with history copies, and their :class:`Series`."""
    keys = keys or ["symbol"]
    seg = segment(number_rows(bars, keys), back=back, ahead=ahead, chunk_rows=chunk_rows)
    return seg, Series(part=[*keys, "chunk"], order="seq")


def with_obv(df: DataFrame, s: Series) -> DataFrame:
    """On-balance volume from the first bar of each series.

    Inside a chunk the running sum covers owned rows; the owned totals of all
    earlier chunks come from a small (symbol, chunk) table and are added on.
    """
    part = [c for c in s.part if c != "chunk"]
    df = win.obv_step(df, s)
    own_step = F.when(F.col("own"), F.col("_obv_step")).otherwise(F.lit(0.0))
    df = df.withColumn("_obv_local", F.sum(own_step).over(s.running()))
    totals = df.filter("own").groupBy(*s.part).agg(F.sum("_obv_step").alias("_obv_total"))
    earlier = Window.partitionBy(*part).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*s.part, F.coalesce(F.sum("_obv_total").over(earlier), F.lit(0.0)).alias("_obv_carry"))
    return (
        df.join(carry, s.part, "left")
        .withColumn("obv", F.col("_obv_local") + F.coalesce(F.col("_obv_carry"), F.lit(0.0)))
        .drop("_obv_step", "_obv_local", "_obv_carry")
    )


def feature_table(
    clean: DataFrame, profile: str = "full", chunk_rows: int = CHUNK_ROWS, keep_position: bool = False
) -> DataFrame:
    """One row per clean bar with bars, returns, the profile's features and labels.

    ``keep_position`` adds ``row_index``, the bar's 0-based position in its series.
    """
    features = feature_columns(profile)
    df, s = layout(clean.select(*OHLCV), back=HISTORY_ROWS, ahead=HORIZON, chunk_rows=chunk_rows)
    df = win.weekday_encoding(df)
    if profile == "full":
        df = with_obv(df, s)
        df = recursive_pass(df, ["ema", "macd", "rsi_wilder", "atr_wilder", "adx"], s.part, rolling.FULL)
        df = comp.trend_strength(df)
        df = comp.momentum_score(df)
        df = comp.volatility_score(df)
    else:
        df = recursive_pass(df, ["ema", "macd_basic"], s.part, rolling.BASIC)
    df = own_rows(df)
    out = [*KEY, *BAR, *RETURNS, *features, *LABELS]
    cols = [F.col(c).cast("int") if c in INT_COLUMNS else F.col(c) for c in out]
    if keep_position:
        cols.append(F.col("seq").alias("row_index"))
    return df.select(*cols)


def indicator_table(
    clean: DataFrame,
    build: Callable[[DataFrame, Series], DataFrame],
    columns: list[str],
    back: int,
    ahead: int = 0,
    families: list[str] | None = None,
    post: Callable[[DataFrame], DataFrame] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Key columns plus ``columns`` computed by ``build``, recurrences and ``post``."""
    df, s = layout(clean.select(*OHLCV), back=back, ahead=ahead, chunk_rows=chunk_rows)
    df = build(df, s)
    if families:
        df = recursive_pass(df, families, s.part)
    if post is not None:
        df = post(df)
    df = own_rows(df)
    return df.select(*KEY, *[F.col(c).cast("int") if c in INT_COLUMNS else F.col(c) for c in columns])
