"""Rolling-window indicators of one run of bars, as numpy columns.

These are the indicators of :mod:`barlytics.operators.windows` for tables that need all of them. A Spark window adds up every
frame again for every row, so a table with twenty frames of up to 200 rows spends nearly all of its time there. Here a
frame takes one vector operation per row of its width, over all rows at once, and adds in the same order.

Every function takes the bar columns of a run in order and returns its new columns. NaN stands for a missing value: frames
that are not full yet, and zero divisors.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
from pyspark import cloudpickle

from barlytics.operators.windows import MOMENTUM_PERIODS, PRICE_TO_SMA_PERIODS, ROC_PERIODS, SMA_PERIODS, VOLATILITY_PERIODS

# Ship this module's functions to Python workers by value, so the package need
# not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]


def _frames(x: np.ndarray, n: int) -> list[np.ndarray]:
    """The first, second, ... ``n``-th value of every full frame."""
    full = max(len(x) - n + 1, 0)
    return [x[k : k + full] for k in range(n)]


def _at_frame_end(values: np.ndarray, rows: int) -> np.ndarray:
    return np.concatenate([np.full(rows - len(values), np.nan), values])


def total(x: np.ndarray, n: int) -> np.ndarray:
    first, *others = _frames(x, n)
    out = first.copy()
    for other in others:
        out += other
    return _at_frame_end(out, len(x))


def mean(x: np.ndarray, n: int) -> np.ndarray:
    return total(x, n) / n


def partial_mean(x: np.ndarray, n: int) -> np.ndarray:
    """As :func:`mean`, with the rows there are for the first ``n - 1`` frames."""
    out, head = mean(x, n), x[: n - 1]
    out[: n - 1] = np.cumsum(head) / np.arange(1, len(head) + 1)
    return out


def highest(x: np.ndarray, n: int) -> np.ndarray:
    return _at_frame_end(reduce(np.maximum, _frames(x, n)), len(x))


def lowest(x: np.ndarray, n: int) -> np.ndarray:
    return _at_frame_end(reduce(np.minimum, _frames(x, n)), len(x))


def deviation(x: np.ndarray, n: int, freedom: int) -> np.ndarray:
    """Standard deviation with divisor ``n - freedom``, without sums of squares that could cancel out."""
    average = squares = np.zeros(max(len(x) - n + 1, 0))
    for k, value in enumerate(_frames(x, n), 1):
        delta = value - average
        average = average + delta / k
        squares = squares + delta * (delta - delta / k)
    return _at_frame_end(np.sqrt(squares / (n - freedom)), len(x))


def earlier(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` rows before."""
    return _at_frame_end(x[: max(len(x) - n, 0)], len(x))


def div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.full(len(b), np.nan), where=b != 0)


def typical_price(b: Columns) -> np.ndarray:
    return (b["high"] + b["low"] + b["close"]) / 3


def bar_returns(b: Columns) -> Columns:
    ratio = div(b["close"], earlier(b["close"], 1))
    return {"returns": ratio - 1, "log_returns": np.log(ratio)}


def sma(b: Columns) -> Columns:
    out = {f"sma_{n}": mean(b["close"], n) for n in SMA_PERIODS}
    return out | {f"price_to_sma{n}": div(b["close"], out[f"sma_{n}"]) for n in PRICE_TO_SMA_PERIODS}


def volatility(b: Columns) -> Columns:
    returns = bar_returns(b)["returns"]
    return {f"volatility_{n}": deviation(returns, n, 1) for n in VOLATILITY_PERIODS}


def momentum(b: Columns) -> Columns:
    return {f"momentum_{n}": b["close"] - earlier(b["close"], n) for n in MOMENTUM_PERIODS}


def rate_of_change(b: Columns) -> Columns:
    before = {f"roc_{n}": earlier(b["close"], n) for n in ROC_PERIODS} | {"roc_ta": earlier(b["close"], 12)}
    return {name: 100 * div(b["close"] - then, then) for name, then in before.items()}


def cci(b: Columns, n: int = 20, constant: float = 0.015) -> Columns:
    price = typical_price(b)
    average = mean(price, n)
    apart = reduce(np.add, [np.abs(x - average[n - 1 :]) for x in _frames(price, n)])
    value = div(price - average, constant * (_at_frame_end(apart, len(price)) / n))
    return {"cci": np.where(highest(price, n) > lowest(price, n), value, np.nan)}


def oscillators(b: Columns, n: int = 14, smooth: int = 3) -> Columns:
    """Stochastic %K with its mean %D, and Williams %R."""
    high, low = highest(b["high"], n), lowest(b["low"], n)
    k = 100 * div(b["close"] - low, high - low)
    return {"stoch_k": k, "stoch_d": mean(k, smooth), "williams_r": -100 * div(high - b["close"], high - low)}


def bollinger(b: Columns, n: int = 20, k: float = 2.0) -> Columns:
    close = b["close"]
    flat = highest(close, n) == lowest(close, n)
    mid = np.where(flat, close, mean(close, n))
    dev = np.where(flat, 0.0, deviation(close, n, 0))
    high, low = mid + k * dev, mid - k * dev
    width = 100 * div(high - low, mid)
    return {
        "bb_mid": mid, "bb_high": high, "bb_low": low, "bb_width": width, "bb_pct": div(close - low, high - low),
        "bb_high_indicator": (close > high) * 1.0, "bb_low_indicator": (close < low) * 1.0, "bb_width_mean_20": mean(width, 20),
    }


def bollinger_basic(b: Columns, n: int = 20, k: float = 2.0) -> Columns:
    mid, dev = mean(b["close"], n), deviation(b["close"], n, 1)
    high, low = mid + k * dev, mid - k * dev
    return {"bb_mid": mid, "bb_high": high, "bb_low": low, "bb_width": div(high - low, mid)}


def keltner(b: Columns, n: int = 20) -> Columns:
    high, low, close = b["high"], b["low"], b["close"]
    return {
        "keltner_mid": mean(typical_price(b), n),
        "keltner_high": partial_mean((4 * high - 2 * low + close) / 3, n),
        "keltner_low": partial_mean((-2 * high + 4 * low + close) / 3, n),
    }


def volume_flow(b: Columns) -> Columns:
    """Chaikin money flow, volume-weighted price, mean volume and the ratio to it."""
    high, low, close, volume = b["high"], b["low"], b["close"], b["volume"]
    flow = np.where(high == low, 0.0, div(2 * close - low - high, high - low)) * volume
    usual = mean(volume, 7)
    return {
        "cmf": div(total(flow, 20), total(volume, 20)),
        "vwap": div(total(typical_price(b) * volume, 14), total(volume, 14)),
        "volume_sma_7": usual,
        "volume_ratio": div(volume, usual),
    }


def true_range_mean(b: Columns, n: int = 14) -> Columns:
    high, low, before = b["high"], b["low"], earlier(b["close"], 1)
    return {"atr": mean(np.fmax(high - low, np.fmax(np.abs(high - before), np.abs(low - before))), n)}


def rsi_basic(b: Columns, n: int = 14) -> Columns:
    change = np.nan_to_num(b["close"] - earlier(b["close"], 1), nan=0.0)
    gain, loss = mean(np.maximum(change, 0.0), n), mean(np.maximum(-change, 0.0), n)
    return {"rsi": np.where((loss == 0) & (gain > 0), 100.0, 100 - div(np.full(len(gain), 100.0), 1 + div(gain, loss)))}


def forward_labels(b: Columns, horizon: int = 7) -> Columns:
    """Close ``horizon`` rows ahead, whether it is strictly higher, and the percent change."""
    close = b["close"]
    future = np.concatenate([close[horizon:], np.full(min(horizon, len(close)), np.nan)])
    return {
        "future_close": future,
        "target": np.where(np.isnan(future), np.nan, future > close),
        "price_change_pct": 100 * div(future - close, close),
    }


COMMON = [bar_returns, sma, volatility, momentum, rate_of_change, forward_labels]
FULL = [*COMMON, cci, oscillators, bollinger, keltner, volume_flow]
BASIC = [*COMMON, bollinger_basic, true_range_mean, rsi_basic, volume_flow]


def rolling_columns(bars: Columns, indicators: list) -> Columns:
    out: Columns = {}
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for indicator in indicators:
            out |= indicator(bars)
    return out
