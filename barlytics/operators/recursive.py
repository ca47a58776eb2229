"""Recursive indicators: each value depends on the previous output.

EMA, MACD, Wilder's RSI, ATR and ADX are first-order linear recurrences
``y = c * y[-1] + b`` with a constant ``c``. No window frame expresses them, so
they run in one grouped pass per (series, chunk), after all window
columns exist. The pass receives the chunk's copied history rows as well; it
starts every recurrence at the first row it sees. For the chunk that starts a
series this is the exact definition. For a later chunk the history is at least
:func:`warmup_rows` long, which makes the influence of the start below one part
in 2**60 of the value, beneath double precision, by the first owned row.

Inside the pass the recurrences use ``pandas.Series.ewm(adjust=False)``, a
compiled loop, so no Python code runs per row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barlytics.operators.rolling import rolling_columns

# Ship this module's functions to Python workers by value, so the package need
# not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMA_SPANS = (7, 14, 21, 50, 200)

# The names each recurrence family adds.
OUTPUTS = {
    "ema": [f"ema_{s}" for s in EMA_SPANS],
    "macd": ["macd", "macd_signal", "macd_diff"],
    "macd_basic": ["macd", "macd_signal", "macd_diff"],
    "rsi_wilder": ["rsi"],
    "atr_wilder": ["atr", "atr_mean_14"],
    "adx": ["adx", "adx_pos", "adx_neg"],
}


def warmup_rows(longest_span: int = max(EMA_SPANS), tolerance: float = 2.0**-60) -> int:
    """Rows after which a recurrence with decay ``1 - 2/(span+1)`` forgets its start."""
    decay = 1 - 2 / (longest_span + 1)
    return int(math.ceil(math.log(tolerance) / math.log(decay)))


def _ewm(x: np.ndarray, alpha: float) -> np.ndarray:
    """``y0 = x0``, then ``y = (1 - alpha) * y[-1] + alpha * x``."""
    if len(x) == 0:
        return x.astype("float64")
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _seeded(seed: float, rest: np.ndarray, alpha: float) -> np.ndarray:
    return _ewm(np.concatenate([[seed], rest]), alpha)


def _true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.fmax(high - low, np.fmax(np.abs(high - prev), np.abs(low - prev)))
    return tr


def ema_columns(close: np.ndarray) -> dict[str, np.ndarray]:
    return {f"ema_{s}": _ewm(close, 2 / (s + 1)) for s in EMA_SPANS}


def macd_columns(close: np.ndarray, warm: bool, fast: int = 12, slow: int = 26, signal: int = 9) -> dict[str, np.ndarray]:
    """MACD line, signal and difference.

    ``warm=True`` shows the line from row ``slow - 1`` and seeds the signal
    there, showing it ``signal - 1`` rows later; ``warm=False`` seeds and shows
    everything from the first row.
    """
    n = len(close)
    line = _ewm(close, 2 / (fast + 1)) - _ewm(close, 2 / (slow + 1))
    sig = np.full(n, np.nan)
    if not warm:
        sig = _ewm(line, 2 / (signal + 1))
        return {"macd": line, "macd_signal": sig, "macd_diff": line - sig}
    start = slow - 1
    if n > start:
        sig[start:] = _ewm(line[start:], 2 / (signal + 1))
    idx = np.arange(n)
    shown_line = np.where(idx >= start, line, np.nan)
    shown_sig = np.where(idx >= start + signal - 1, sig, np.nan)
    return {"macd": shown_line, "macd_signal": shown_sig, "macd_diff": shown_line - shown_sig}


def rsi_wilder_columns(close: np.ndarray, n_: int = 14) -> dict[str, np.ndarray]:
    d = np.concatenate([[0.0], np.diff(close)])
    g = _ewm(np.maximum(d, 0.0), 1 / n_)
    lo = _ewm(np.maximum(-d, 0.0), 1 / n_)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(lo == 0, 100.0, 100 - 100 / (1 + g / lo))
    rsi[: n_ - 1] = np.nan
    return {"rsi": rsi}


def atr_wilder_columns(high: np.ndarray, low: np.ndarray, close: np.ndarray, n_: int = 14) -> dict[str, np.ndarray]:
    n = len(close)
    tr = _true_range(high, low, close)
    atr = np.zeros(n)
    if n >= n_:
        atr[n_ - 1 :] = _seeded(tr[:n_].sum() / n_, tr[n_:], 1 / n_)
    mean = pd.Series(atr).rolling(n_).mean().to_numpy()
    return {"atr": atr, "atr_mean_14": mean}


def adx_columns(high: np.ndarray, low: np.ndarray, close: np.ndarray, n_: int = 14) -> dict[str, np.ndarray]:
    n = len(close)
    pos = np.zeros(n)
    neg = np.zeros(n)
    adx = np.zeros(n)
    if n > n_:
        tr = _true_range(high, low, close)
        up = np.concatenate([[0.0], high[1:] - high[:-1]])
        down = np.concatenate([[0.0], low[:-1] - low[1:]])
        pdm = np.where((up > 0) & (up > down), up, 0.0)
        ndm = np.where((down > 0) & (down > up), down, 0.0)

        def smooth(x: np.ndarray) -> np.ndarray:
            # S on row n_ is the sum over rows 1..n_, then S = S - S/n_ + x
            return _seeded(x[1 : n_ + 1].sum(), n_ * x[n_ + 1 :], 1 / n_)

        s_tr, s_p, s_n = smooth(tr), smooth(pdm), smooth(ndm)
        with np.errstate(divide="ignore", invalid="ignore"):
            dp = np.where(s_tr == 0, 0.0, 100 * s_p / s_tr)
            dn = np.where(s_tr == 0, 0.0, 100 * s_n / s_tr)
            dx = np.where(dp + dn == 0, 0.0, 100 * np.abs(dp - dn) / (dp + dn))
        pos[n_ + 1 :] = dp[1:]
        neg[n_ + 1 :] = dn[1:]
        first_adx = 2 * n_ - 1
        if n > first_adx:
            tail = _seeded(dx[: n_].mean(), dx[n_:], 1 / n_)
            adx[first_adx:] = tail
    return {"adx": adx, "adx_pos": pos, "adx_neg": neg}


def _compute(rows: pa.Table, families: list[str], rolling: list) -> dict[str, np.ndarray]:
    """The new columns of one run of bars, which are in order."""
    bars = {c: rows[c].to_numpy().astype("float64", copy=False) for c in ("high", "low", "close", "volume") if c in rows.column_names}
    close, high, low = bars["close"], bars.get("high"), bars.get("low")
    out: dict[str, np.ndarray] = rolling_columns(bars, rolling) if rolling else {}
    for fam in families:
        if fam == "ema":
            out.update(ema_columns(close))
        elif fam == "macd":
            out.update(macd_columns(close, warm=True))
        elif fam == "macd_basic":
            out.update(macd_columns(close, warm=False))
        elif fam == "rsi_wilder":
            out.update(rsi_wilder_columns(close))
        elif fam == "atr_wilder":
            out.update(atr_wilder_columns(high, low, close))
        elif fam == "adx":
            out.update(adx_columns(high, low, close))
    return out


def _passed_on(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    """A column as the pass returns it: times in UTC, and NULL for NaN as in the new columns."""
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    return pa.array(column.to_numpy(), from_pandas=True) if pa.types.is_float64(column.type) else column


def recursive_pass(df: DataFrame, families: list[str], part: list[str], rolling: Sequence = ()) -> DataFrame:
    """Add the columns of each recurrence family, grouped by ``part`` and ordered by ``seq``.

    ``rolling`` lists functions of :mod:`barlytics.operators.rolling` whose columns are added in the same pass.

    All other columns pass through unchanged, so the pass can run last, on the
    partitioning the window operators already produced. Groups travel as Arrow tables: for a few years of daily
    bars, a pandas frame of so many columns would take several times as long to build as its values.
    """
    rolling = list(rolling)
    new = [name for fam in families for name in OUTPUTS[fam]]
    new += rolling_columns({c: np.ones(1) for c in ("high", "low", "close", "volume")}, rolling)
    kept = [f for f in df.schema.fields if f.name not in new]
    new = list(dict.fromkeys(new))
    schema = T.StructType(kept + [T.StructField(name, T.DoubleType(), True) for name in new])

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("seq")
        made = _compute(rows, families, rolling)
        columns = {name: _passed_on(rows[name]) for name in rows.column_names}
        return pa.table(columns | {name: pa.array(made[name], pa.float64(), from_pandas=True) for name in new})

    return df.select(*[f.name for f in kept]).groupBy(*part).applyInArrow(run, schema=schema)
