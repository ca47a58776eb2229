"""Rolling-window indicators over row positions.

Every function takes a DataFrame with the bar columns and a :class:`Series`
that names the partition and order columns, and returns it with new columns.
Frames count rows, not days. A rolling value is NULL until its frame holds the
full number of non-null inputs, as a trailing pandas ``rolling(n)`` would be.
All frames share one partitioning, so Spark evaluates them in adjacent Window
operators over a single shuffle and a single sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions import div, flag, utc_weekday

SMA_PERIODS = (7, 14, 21, 50, 200)
PRICE_TO_SMA_PERIODS = (7, 21, 50)
VOLATILITY_PERIODS = (7, 21)
MOMENTUM_PERIODS = (7, 14, 21)
ROC_PERIODS = (7, 14, 21)


@dataclass(frozen=True)
class Series:
    """Where one series lives: its partition columns and its position column."""

    part: list[str] = field(default_factory=lambda: ["symbol"])
    order: str = "seq"

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.part).orderBy(self.order)

    def rows(self, n: int) -> WindowSpec:
        """The current row and the ``n - 1`` before it."""
        return self.ordered().rowsBetween(-(n - 1), 0)

    def running(self) -> WindowSpec:
        return self.ordered().rowsBetween(Window.unboundedPreceding, 0)

    def full(self, agg: Column, x: Column, n: int) -> Column:
        """``agg`` over the last ``n`` rows, NULL unless all ``n`` hold a value of ``x``."""
        w = self.rows(n)
        return F.when(F.count(x).over(w) == n, agg.over(w))

    def mean(self, x: Column, n: int) -> Column:
        return self.full(F.avg(x), x, n)

    def lag(self, x: str | Column, n: int = 1) -> Column:
        return F.lag(x, n).over(self.ordered())

    def lead(self, x: str | Column, n: int = 1) -> Column:
        return F.lead(x, n).over(self.ordered())


def _c() -> Column:
    return F.col("close")


def _h() -> Column:
    return F.col("high")


def _l() -> Column:
    return F.col("low")


def _v() -> Column:
    return F.col("volume")


def typical_price() -> Column:
    return (_h() + _l() + _c()) / 3


def bar_returns(df: DataFrame, s: Series) -> DataFrame:
    ratio = div(_c(), s.lag("close"))
    return df.withColumn("returns", ratio - 1).withColumn("log_returns", F.ln(ratio))


def sma(df: DataFrame, s: Series, periods=SMA_PERIODS) -> DataFrame:
    return df.withColumns({f"sma_{n}": s.mean(_c(), n) for n in periods})


def price_to_sma(df: DataFrame, s: Series, periods=PRICE_TO_SMA_PERIODS) -> DataFrame:
    return df.withColumns({f"price_to_sma{n}": div(_c(), s.mean(_c(), n)) for n in periods})


def volatility(df: DataFrame, s: Series, periods=VOLATILITY_PERIODS) -> DataFrame:
    """Sample deviation of simple returns; needs ``returns``."""
    r = F.col("returns")
    return df.withColumns({f"volatility_{n}": s.full(F.stddev_samp(r), r, n) for n in periods})


def momentum(df: DataFrame, s: Series, periods=MOMENTUM_PERIODS) -> DataFrame:
    return df.withColumns({f"momentum_{n}": _c() - s.lag("close", n) for n in periods})


def rate_of_change(df: DataFrame, s: Series, periods=ROC_PERIODS, ta_period: int | None = 12) -> DataFrame:
    def roc(n: int) -> Column:
        prev = s.lag("close", n)
        return 100 * div(_c() - prev, prev)

    cols = {f"roc_{n}": roc(n) for n in periods}
    if ta_period is not None:
        cols["roc_ta"] = roc(ta_period)
    return df.withColumns(cols)


def cci(df: DataFrame, s: Series, n: int = 20, constant: float = 0.015) -> DataFrame:
    """Commodity channel index; the mean deviation is taken from the frame's own mean.

    NULL when all prices of the frame are equal: their rounded mean may differ from them.
    """
    tp = typical_price()
    w = s.rows(n)
    frame = F.collect_list(tp).over(w)
    mean_tp = F.avg(tp).over(w)
    mad = F.aggregate(frame, F.lit(0.0), lambda acc, x: acc + F.abs(x - mean_tp)) / n
    value = div(tp - mean_tp, F.lit(constant) * mad)
    moved = F.max(tp).over(w) > F.min(tp).over(w)
    return df.withColumn("cci", F.when((F.count(tp).over(w) == n) & moved, value))


def _extremes(s: Series, n: int) -> tuple[Column, Column, Column]:
    w = s.rows(n)
    return F.max(_h()).over(w), F.min(_l()).over(w), F.count(_c()).over(w) == n


def stochastic(df: DataFrame, s: Series, n: int = 14, smooth: int = 3) -> DataFrame:
    hh, ll, ready = _extremes(s, n)
    df = df.withColumn("stoch_k", F.when(ready, 100 * div(_c() - ll, hh - ll)))
    return df.withColumn("stoch_d", s.mean(F.col("stoch_k"), smooth))


def williams_r(df: DataFrame, s: Series, n: int = 14) -> DataFrame:
    hh, ll, ready = _extremes(s, n)
    return df.withColumn("williams_r", F.when(ready, -100 * div(hh - _c(), hh - ll)))


def bollinger(df: DataFrame, s: Series, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands at ``k`` population deviations, with percent width, position and breakout flags.

    When all closes of the frame are equal, the bands are that close exactly, without rounding.
    """
    flat = F.max(_c()).over(s.rows(n)) == F.min(_c()).over(s.rows(n))
    mid = s.full(F.avg(_c()), _c(), n)
    mid = F.when(mid.isNotNull() & flat, _c()).otherwise(mid)
    dev = s.full(F.stddev_pop(_c()), _c(), n)
    dev = F.when(dev.isNotNull() & flat, F.lit(0.0)).otherwise(dev)
    df = df.withColumns({"bb_mid": mid, "_bb_dev": dev})
    high = F.col("bb_mid") + k * F.col("_bb_dev")
    low = F.col("bb_mid") - k * F.col("_bb_dev")
    df = df.withColumns({"bb_high": high, "bb_low": low})
    return df.withColumns(
        {
            "bb_width": 100 * div(F.col("bb_high") - F.col("bb_low"), F.col("bb_mid")),
            "bb_pct": div(_c() - F.col("bb_low"), F.col("bb_high") - F.col("bb_low")),
            "bb_high_indicator": flag(_c() > F.col("bb_high")),
            "bb_low_indicator": flag(_c() < F.col("bb_low")),
        }
    ).drop("_bb_dev")


def bollinger_basic(df: DataFrame, s: Series, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands at ``k`` sample deviations; width relative to the middle band."""
    df = df.withColumns({"bb_mid": s.mean(_c(), n), "_bb_dev": s.full(F.stddev_samp(_c()), _c(), n)})
    df = df.withColumns(
        {"bb_high": F.col("bb_mid") + k * F.col("_bb_dev"), "bb_low": F.col("bb_mid") - k * F.col("_bb_dev")}
    )
    return df.withColumn("bb_width", div(F.col("bb_high") - F.col("bb_low"), F.col("bb_mid"))).drop("_bb_dev")


def true_range(df: DataFrame, s: Series, name: str = "true_range") -> DataFrame:
    prev = s.lag("close")
    # greatest skips NULLs, so the first bar's range is high - low
    return df.withColumn(name, F.greatest(_h() - _l(), F.abs(_h() - prev), F.abs(_l() - prev)))


def atr_basic(df: DataFrame, s: Series, n: int = 14) -> DataFrame:
    """Plain mean of the true range; needs ``true_range``."""
    return df.withColumn("atr", s.mean(F.col("true_range"), n))


def rsi_basic(df: DataFrame, s: Series, n: int = 14) -> DataFrame:
    d = F.coalesce(_c() - s.lag("close"), F.lit(0.0))
    df = df.withColumns({"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))})
    g = s.mean(F.col("_gain"), n)
    lo = s.mean(F.col("_loss"), n)
    rsi = F.when((lo == 0) & (g > 0), F.lit(100.0)).otherwise(100 - div(F.lit(100.0), 1 + div(g, lo)))
    return df.withColumn("rsi", rsi).drop("_gain", "_loss")


def keltner(df: DataFrame, s: Series, n: int = 20) -> DataFrame:
    """Original Keltner channel; the outer bands average partial frames."""
    w = s.rows(n)
    return df.withColumns(
        {
            "keltner_mid": s.mean(typical_price(), n),
            "keltner_high": F.avg((4 * _h() - 2 * _l() + _c()) / 3).over(w),
            "keltner_low": F.avg((-2 * _h() + 4 * _l() + _c()) / 3).over(w),
        }
    )


def obv_step(df: DataFrame, s: Series) -> DataFrame:
    """Each bar's signed volume: minus when the close fell, plus otherwise."""
    return df.withColumn("_obv_step", F.when(_c() < s.lag("close"), -_v()).otherwise(_v()))


def cmf(df: DataFrame, s: Series, n: int = 20) -> DataFrame:
    m = F.when(_h() == _l(), F.lit(0.0)).otherwise(div(2 * _c() - _l() - _h(), _h() - _l()))
    w = s.rows(n)
    value = div(F.sum(m * _v()).over(w), F.sum(_v()).over(w))
    return df.withColumn("cmf", F.when(F.count(_c()).over(w) == n, value))


def vwap(df: DataFrame, s: Series, n: int = 14) -> DataFrame:
    w = s.rows(n)
    value = div(F.sum(typical_price() * _v()).over(w), F.sum(_v()).over(w))
    return df.withColumn("vwap", F.when(F.count(_c()).over(w) == n, value))


def volume_ratio(df: DataFrame, s: Series, n: int = 7) -> DataFrame:
    df = df.withColumn("volume_sma_7" if n == 7 else f"volume_sma_{n}", s.mean(_v(), n))
    return df.withColumn("volume_ratio", div(_v(), F.col("volume_sma_7" if n == 7 else f"volume_sma_{n}")))


def forward_labels(df: DataFrame, s: Series, horizon: int = 7) -> DataFrame:
    """Close ``horizon`` rows ahead, whether it is strictly higher, and the percent change."""
    future = s.lead("close", horizon)
    return df.withColumns(
        {
            "future_close": future,
            "target": F.when(future.isNotNull(), flag(future > _c())),
            "price_change_pct": 100 * div(future - _c(), _c()),
        }
    )


def weekday_encoding(df: DataFrame) -> DataFrame:
    angle = 2 * F.pi() * utc_weekday("ts") / 7
    return df.withColumns({"dayofweek_sin": F.sin(angle), "dayofweek_cos": F.cos(angle)})
