"""Replayed forecasts and the portfolio against plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barlytics.operators.replay import known_forecasts
from barlytics.plans import track_record as R
from barlytics.plans.track_record import portfolio
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def series():
    r = np.random.default_rng(3)
    bar = np.sort(r.choice(200, 120, replace=False))
    p = np.round(r.random(120), 2)
    change = r.standard_normal(120)
    return pd.DataFrame({"bar": bar, "confidence": np.maximum(p, 1 - p), "prediction": (p > 0.5) * 1, "target": (change > 0) * 1, "price_change_pct": change})


def test_forecasts_use_known_outcomes_only(series):
    got = known_forecasts(series.sample(frac=1, random_state=1), 7)
    for i, row in series.iterrows():
        known = series[series["bar"] + 7 <= row["bar"]]
        like = known[(known["prediction"] == row["prediction"]) & ((known["confidence"] - row["confidence"]).abs() <= 0.10)]
        like = like if len(like) else known[known["target"] == row["prediction"]]
        want = [like["price_change_pct"].mean(), *like["price_change_pct"].quantile([0.25, 0.75])] if len(like) else [np.nan] * 3
        np.testing.assert_allclose(got.loc[i, ["mean", "q25", "q75"]].astype(float), want, rtol=1e-12)


def test_later_bars_change_no_earlier_forecast(series):
    whole, first = known_forecasts(series, 7), known_forecasts(series.head(70), 7)
    pd.testing.assert_frame_equal(whole.head(70), first)


def test_track_record_counts_every_labelled_signal(spark):
    root = data_dir("sf0.001")
    got = R.forecast_track_record(spark, root).toPandas().set_index(["model", "symbol"])
    rows = R.S.scored_signals(spark, root).where("target is not null").groupBy("model", "symbol").count().toPandas().set_index(["model", "symbol"])
    assert (got["forecasts"] + got["skipped"]).sort_index().equals(rows["count"].sort_index())
    assert got["range_hit_rate"].dropna().between(0, 100).all() and (got["mae"] >= got["bias"].abs() - 1e-12).all()


def test_portfolio_adds_accounts_with_different_calendars(spark):
    """Three accounts: one starts late, one ends early, one has two rows on a day."""
    at = lambda day, hour=0: dt.datetime(2024, 1, 1 + day, hour)
    accounts = {"A": [(0, 0, 110.0), (1, 0, 90.0)], "B": [(2, 0, 150.0), (4, 0, 100.0)], "C": [(0, 0, 100.0), (2, 3, 80.0), (2, 9, 70.0), (4, 0, 120.0)]}
    rows = [("m", s, "x", at(d, h), 100.0, v) for s, own in accounts.items() for d, h, v in own]
    equity = spark.createDataFrame(rows, "model string, symbol string, strategy_id string, ts timestamp, initial_capital double, portfolio_value double")
    got = portfolio(equity).orderBy("date").collect()
    peak = 0.0
    for row, day in zip(got, [0, 1, 2, 4], strict=True):
        value = sum(([100.0] + [v for d, _, v in own if d <= day])[-1] for own in accounts.values())
        peak = max(peak, value)
        assert (row.date, row.symbols) == (at(day).date(), 3)
        np.testing.assert_allclose([row.portfolio_value, row.total_return, row.drawdown], [value, 100 * (value / 300 - 1), 100 * (value - peak) / peak], atol=1e-9)


def test_portfolio_moves_one_row_per_date_and_matches_the_accounts(spark):
    root = data_dir("sf0.001")
    got = R.portfolio_equity(spark, root)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan.split("MapCoGroupsInPandas")[0] and "lag(" not in plan.split("MapCoGroupsInPandas")[0]
    labelled = R.S.scored_signals(spark, root).where("target is not null")
    key = ["model", "strategy_id", "date"]
    # Chunks of few rows, so that accounts cross them.
    want = portfolio(R.T.Backtest(labelled, R.T.strategies(R.strategy_grid(spark, root)), chunk_rows=40).equity()).toPandas().sort_values(key, ignore_index=True)
    got = got.toPandas().sort_values(key, ignore_index=True)
    assert got[[*key, "symbols"]].equals(want[[*key, "symbols"]])
    for c in ["portfolio_value", "total_return", "drawdown"]:
        np.testing.assert_allclose(got[c], want[c], rtol=1e-9, atol=1e-9)
