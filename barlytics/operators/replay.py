"""Past forecasts as they would have been made, from the outcomes known at the time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barlytics.operators.analogs import BAND


def known_forecasts(series: pd.DataFrame, horizon: int, band: float = BAND) -> pd.DataFrame:
    """``mean``, ``q25`` and ``q75`` of the change forecast for each scored bar of one series, NaN without a forecast.

    ``bar`` is a bar's position in its symbol. The outcome of a row is known ``horizon`` bars later. Known rows
    with the same prediction and a confidence within ``band`` make the forecast; without any, the known rows that
    went the predicted way do.
    """
    series = series.sort_values("bar", ignore_index=True)
    bar, confidence, prediction, target, change = (series[c].to_numpy() for c in ("bar", "confidence", "prediction", "target", "price_change_pct"))
    known = np.searchsorted(bar, bar - horizon, "right")
    found = np.full((len(series), 3), np.nan)
    for i, n in enumerate(known.tolist()):
        like = (prediction[:n] == prediction[i]) & (np.abs(confidence[:n] - confidence[i]) <= band)
        if not like.any():
            like = target[:n] == prediction[i]
        if like.any():
            own = change[:n][like]
            found[i] = own.mean(), *np.quantile(own, [0.25, 0.75])
    return series.assign(mean=found[:, 0], q25=found[:, 1], q75=found[:, 2])


def replay_forecasts(scored: DataFrame, horizon: int) -> DataFrame:
    """(``model``, ``symbol``, ``ts``, ``price_change_pct``, ``mean``, ``q25``, ``q75``) per labelled row.

    One task holds one model's signals for one symbol, a row per daily bar.
    """
    schema = "model string, symbol string, ts timestamp, price_change_pct double, mean double, q25 double, q75 double"
    names = [field.split()[0] for field in schema.split(", ")]
    rows = scored.select("model", "symbol", "ts", "bar", "confidence", "prediction", "target", "price_change_pct")
    return rows.groupBy("model", "symbol").applyInPandas(lambda series: known_forecasts(series, horizon)[names], schema)
