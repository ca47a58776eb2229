"""Per-bar indicator tables over the clean bars, one function per indicator family.

Each returns (symbol, ts) plus the indicator's columns, one row per clean bar.
Only the history an indicator needs is copied across chunk borders: a 14-row
frame copies 13 rows, a recurrence copies enough rows to forget its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import div
from barlytics.operators import composites as comp
from barlytics.operators import windows as win
from barlytics.plans.features import (
    FULL_FEATURES,
    HISTORY_ROWS,
    HORIZON,
    KEY,
    feature_table,
    indicator_table,
    with_obv,
)
from barlytics.plans.ingest import clean_bar_table
from barlytics.sources.bars import OHLCV


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bar_table(spark, root, OHLCV)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log return against the previous clean bar."""
    return indicator_table(_bars(spark, root), win.bar_returns, ["returns", "log_returns"], back=1)


def sma(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"sma_{n}" for n in win.SMA_PERIODS]
    return indicator_table(_bars(spark, root), win.sma, cols, back=max(win.SMA_PERIODS) - 1)


def price_to_sma(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"price_to_sma{n}" for n in win.PRICE_TO_SMA_PERIODS]
    return indicator_table(_bars(spark, root), win.price_to_sma, cols, back=max(win.PRICE_TO_SMA_PERIODS) - 1)


def volatility(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"volatility_{n}" for n in win.VOLATILITY_PERIODS]
    return indicator_table(
        _bars(spark, root), lambda d, s: win.volatility(win.bar_returns(d, s), s), cols, back=max(win.VOLATILITY_PERIODS)
    )


def momentum(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"momentum_{n}" for n in win.MOMENTUM_PERIODS]
    return indicator_table(_bars(spark, root), win.momentum, cols, back=max(win.MOMENTUM_PERIODS))


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"roc_{n}" for n in win.ROC_PERIODS] + ["roc_ta"]
    return indicator_table(_bars(spark, root), win.rate_of_change, cols, back=max(win.ROC_PERIODS))


def cci(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.cci, ["cci"], back=19)


def stochastic(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.stochastic, ["stoch_k", "stoch_d"], back=15)


def williams_r(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.williams_r, ["williams_r"], back=13)


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    cols = ["bb_mid", "bb_high", "bb_low", "bb_width", "bb_pct", "bb_high_indicator", "bb_low_indicator"]
    return indicator_table(_bars(spark, root), win.bollinger, cols, back=19)


def bollinger_basic(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.bollinger_basic, ["bb_mid", "bb_high", "bb_low", "bb_width"], back=19)


def true_range(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.true_range, ["true_range"], back=1)


def atr_basic(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(
        _bars(spark, root), lambda d, s: win.atr_basic(win.true_range(d, s), s), ["atr"], back=14
    )


def rsi_basic(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.rsi_basic, ["rsi"], back=14)


def keltner(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.keltner, ["keltner_mid", "keltner_high", "keltner_low"], back=19)


def obv(spark: SparkSession, root: str) -> DataFrame:
    """On-balance volume, carried exactly across chunks."""
    return indicator_table(_bars(spark, root), with_obv, ["obv"], back=1)


def cmf(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.cmf, ["cmf"], back=19)


def vwap(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.vwap, ["vwap"], back=13)


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), win.volume_ratio, ["volume_sma_7", "volume_ratio"], back=6)


def forward_labels(spark: SparkSession, root: str) -> DataFrame:
    """Close 7 rows ahead, up-or-not, and percent change; NULL on the last 7 bars."""
    return indicator_table(
        _bars(spark, root),
        lambda d, s: win.forward_labels(d, s, HORIZON),
        ["future_close", "target", "price_change_pct"],
        back=0,
        ahead=HORIZON,
    )


def weekday_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of the UTC weekday; a per-row projection, no shuffle."""
    return win.weekday_encoding(_bars(spark, root).select(*KEY)).select(*KEY, "dayofweek_sin", "dayofweek_cos")


def ema(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"ema_{n}" for n in win.SMA_PERIODS]
    return indicator_table(_bars(spark, root), lambda d, s: d, cols, back=HISTORY_ROWS, families=["ema"])


def macd(spark: SparkSession, root: str) -> DataFrame:
    cols = ["macd", "macd_signal", "macd_diff"]
    return indicator_table(_bars(spark, root), lambda d, s: d, cols, back=HISTORY_ROWS, families=["macd"])


def macd_basic(spark: SparkSession, root: str) -> DataFrame:
    cols = ["macd", "macd_signal", "macd_diff"]
    return indicator_table(_bars(spark, root), lambda d, s: d, cols, back=HISTORY_ROWS, families=["macd_basic"])


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), lambda d, s: d, ["rsi"], back=HISTORY_ROWS, families=["rsi_wilder"])


def atr_wilder(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(_bars(spark, root), lambda d, s: d, ["atr"], back=HISTORY_ROWS, families=["atr_wilder"])


def adx(spark: SparkSession, root: str) -> DataFrame:
    cols = ["adx", "adx_pos", "adx_neg"]
    return indicator_table(_bars(spark, root), lambda d, s: d, cols, back=HISTORY_ROWS, families=["adx"])


def trend_strength(spark: SparkSession, root: str) -> DataFrame:
    return indicator_table(
        _bars(spark, root),
        lambda d, s: win.sma(d, s, (7, 21, 50)),
        ["trend_strength"],
        back=HISTORY_ROWS,
        families=["macd"],
        post=comp.trend_strength,
    )


def momentum_score(spark: SparkSession, root: str) -> DataFrame:
    def build(d, s):
        d = win.stochastic(d, s)
        d = win.williams_r(d, s)
        return win.rate_of_change(d, s, (7,), ta_period=None)

    return indicator_table(
        _bars(spark, root), build, ["momentum_score"], back=HISTORY_ROWS, families=["rsi_wilder"], post=comp.momentum_score
    )


def volatility_score(spark: SparkSession, root: str) -> DataFrame:
    def build(d, s):
        d = win.bollinger(d, s)
        return d.withColumn("bb_width_mean_20", s.mean(F.col("bb_width"), 20))

    return indicator_table(
        _bars(spark, root), build, ["volatility_score"], back=HISTORY_ROWS, families=["atr_wilder"], post=comp.volatility_score
    )


def above_sma21_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often the close is higher 7 bars later, above versus below the 21-bar mean."""
    def build(d, s):
        return win.forward_labels(win.sma(d, s, (21,)), s, HORIZON)

    t = indicator_table(_bars(spark, root), build, ["close", "sma_21", "target"], back=20, ahead=HORIZON)
    return (
        t.filter(F.col("sma_21").isNotNull() & F.col("target").isNotNull())
        .withColumn("side", F.when(F.col("close") > F.col("sma_21"), F.lit("above")).otherwise(F.lit("below")))
        .groupBy("symbol", "side")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("up"))
        .withColumn("up_rate", 100 * div(F.col("up"), F.col("rows")))
    )


def feature_table_basic(spark: SparkSession, root: str) -> DataFrame:
    """Bars, returns, the 34 basic-profile features and the labels."""
    return feature_table(_bars(spark, root), "basic")


def feature_table_full(spark: SparkSession, root: str) -> DataFrame:
    """Bars, returns, the 54 full-profile features and the labels."""
    return feature_table(_bars(spark, root), "full")


def latest_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest full-profile row, with a count of missing features.

    ``max_by`` per symbol is a partial aggregate, so even a very long series is
    reduced map-side instead of being sorted in one task.
    """
    ft = feature_table_full(spark, root)
    missing = sum(F.col(c).isNull().cast("int") for c in FULL_FEATURES).cast("int")
    newest = F.max_by(F.struct("ts", "close", missing.alias("missing")), "ts")
    return (
        ft.groupBy("symbol")
        .agg(newest.alias("r"))
        .select("symbol", "r.ts", "r.close", (F.col("r.missing") == 0).alias("complete"), "r.missing")
    )
