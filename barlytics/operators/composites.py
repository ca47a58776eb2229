"""Composite scores: counts of bullish or elevated conditions per bar.

A comparison with a NULL side counts 0, so every score is a non-null integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import flag



def trend_strength(df: DataFrame) -> DataFrame:
    """0-4: close above sma_21, sma_7 above sma_21, sma_21 above sma_50, MACD above its signal."""
    sma7, sma21, sma50 = F.col("sma_7"), F.col("sma_21"), F.col("sma_50")
    score = flag(F.col("close") > sma21) + flag(sma7 > sma21) + flag(sma21 > sma50) + flag(F.col("macd_diff") > 0)
    return df.withColumn("trend_strength", score.cast("int"))


def momentum_score(df: DataFrame) -> DataFrame:
    """0-4: RSI above 50, %K above 50, 7-bar rate of change positive, Williams %R above -50."""
    score = (
        flag(F.col("rsi") > 50)
        + flag(F.col("stoch_k") > 50)
        + flag(F.col("roc_7") > 0)
        + flag(F.col("williams_r") > -50)
    )
    return df.withColumn("momentum_score", score.cast("int"))


def volatility_score(df: DataFrame) -> DataFrame:
    """0-2: band width above its 20-bar mean, ATR above its 14-bar mean.

    Needs ``bb_width_mean_20`` and ``atr_mean_14``.
    """
    score = flag(F.col("bb_width") > F.col("bb_width_mean_20")) + flag(F.col("atr") > F.col("atr_mean_14"))
    return df.withColumn("volatility_score", score.cast("int"))
