"""Feature tables: chunked and single-chunk plans agree, worked examples, edge cases."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.conftest import assert_frames_match

from barlytics.operators import recursive as rc
from barlytics.operators import windows as win
from barlytics.operators.sequence import number_rows
from barlytics.operators.splits import complete_rows
from barlytics.plans import features as ft
from barlytics.plans import indicators as I
from barlytics.plans.ingest import clean_bar_table

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"


def bars_frame(spark, symbol, closes, highs=None, lows=None, volumes=None, start=dt.datetime(1990, 1, 1)):
    n = len(closes)
    highs = highs if highs is not None else [c * 1.01 for c in closes]
    lows = lows if lows is not None else [c * 0.99 for c in closes]
    volumes = volumes if volumes is not None else [1000.0] * n
    rows = [
        (symbol, start + dt.timedelta(days=i), float(closes[i]), float(highs[i]), float(lows[i]), float(closes[i]), float(volumes[i]))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def random_walk(n, seed):
    rng = np.random.default_rng(seed)
    return 100 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))


def test_profiles_have_their_feature_counts():
    assert len(ft.FULL_FEATURES) == 54 and len(set(ft.FULL_FEATURES)) == 54
    assert len(ft.BASIC_FEATURES) == 34 and len(set(ft.BASIC_FEATURES)) == 34


def test_basic_table_columns(spark, sf001):
    cols = I.feature_table_basic(spark, sf001).columns
    assert cols[:9] == ["symbol", "ts", "open", "high", "low", "close", "volume", "returns", "log_returns"]
    assert cols[9:-3] == ft.BASIC_FEATURES
    assert cols[-3:] == ["future_close", "target", "price_change_pct"]


@pytest.mark.parametrize("profile", ["full", "basic"])
def test_small_chunks_match_one_chunk(spark, sf001, profile):
    clean = clean_bar_table(spark, sf001)
    one = ft.feature_table(clean, profile).toPandas()
    many = ft.feature_table(clean, profile, chunk_rows=97).toPandas()
    # Running volume sums (about 1e6 per bar) add in another order across chunk carries.
    assert_frames_match(many, one, ["symbol", "ts"], rtol=1e-12, atol=1e-6)


def test_recurrences_forget_their_start_across_chunks(spark):
    # Made-up random walks long enough that later chunks start from truncated history.
    df = bars_frame(spark, "LONG", random_walk(20_000, 1)).unionByName(bars_frame(spark, "SHORT", random_walk(300, 2)))
    cols = ["ema_200", "ema_7", "macd", "macd_signal", "rsi", "atr", "adx", "adx_pos", "obv", "sma_200", "future_close"]
    one = ft.feature_table(df, "full").select("symbol", "ts", *cols).toPandas()
    many = ft.feature_table(df, "full", chunk_rows=5_000).select("symbol", "ts", *cols).toPandas()
    assert_frames_match(many, one, ["symbol", "ts"], rtol=1e-10, atol=1e-9)


def test_feature_pass_builds_no_pandas_frames(spark, sf001):
    plan = ft.feature_table(clean_bar_table(spark, sf001))._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" in plan and "InPandas" not in plan


def test_features_do_not_depend_on_the_session_zone(spark):
    bars = bars_frame(spark, "X", random_walk(60, 4)).persist()
    columns = [F.unix_micros("ts").alias("at"), "sma_50", "ema_7", "obv"]
    zone, read = spark.conf.get("spark.sql.session.timeZone"), {}
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            read[name] = sorted(ft.feature_table(bars).select(*columns).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert read["UTC"] == read["America/New_York"] and sum(r.sma_50 is None for r in read["UTC"]) == 49


def five_bars(spark):
    # Made-up five bars from Monday 2024-01-01 with open equal to close.
    close = [10, 12, 12, 9, 15]
    return bars_frame(
        spark, "X", close, highs=[11, 13, 12, 10, 16], lows=[9, 10, 12, 8, 14], volumes=[100, 200, 0, 300, 400],
        start=dt.datetime(2024, 1, 1),
    )


def by_row(spark, build):
    df = number_rows(five_bars(spark), ["symbol"])
    s = win.Series(part=["symbol"])
    return build(df, s).orderBy("seq").toPandas()


def approx(values, expected):
    got = [None if pd.isna(v) else v for v in values]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or (g is not None and e is not None and g == pytest.approx(e, abs=1e-6))


def test_five_bar_windows(spark):
    approx(by_row(spark, win.bar_returns).returns, [None, 0.2, 0, -0.25, 0.666667])
    approx(by_row(spark, lambda d, s: win.sma(d, s, (3,))).sma_3, [None, None, 11.333333, 11, 12])
    approx(by_row(spark, lambda d, s: win.stochastic(d, s, 3)).stoch_k, [None, None, 75, 20, 87.5])
    b = by_row(spark, lambda d, s: win.bollinger(d, s, 3, 1.0))
    approx(b.bb_high - b.bb_mid, [None, None, 0.942809, 1.414214, 2.449490])
    bb = by_row(spark, lambda d, s: win.bollinger_basic(d, s, 3, 1.0))
    approx(bb.bb_high - bb.bb_mid, [None, None, 1.154701, 1.732051, 3])
    approx(by_row(spark, win.true_range).true_range, [2, 3, 0, 4, 7])
    approx(by_row(spark, lambda d, s: win.atr_basic(win.true_range(d, s), s, 3)).atr, [None, None, 1.666667, 2.333333, 3.666667])
    approx(by_row(spark, lambda d, s: win.rsi_basic(d, s, 3)).rsi, [None, None, 100, 40, 66.666667])
    approx(by_row(spark, lambda d, s: ft.with_obv(d.withColumns({"chunk": d.seq * 0, "own": d.seq >= 0}), win.Series(["symbol", "chunk"]))).obv,
           [100, 300, 300, 0, 400])
    approx(by_row(spark, lambda d, s: win.cmf(d, s, 3)).cmf, [None, None, 0.222222, 0.133333, 0])
    approx(by_row(spark, lambda d, s: win.vwap(d, s, 3)).vwap, [None, None, 11.111111, 10.066667, 12.428571])


def test_five_bar_recurrences():
    close = np.array([10, 12, 12, 9, 15], dtype=float)
    high = np.array([11, 13, 12, 10, 16], dtype=float)
    low = np.array([9, 10, 12, 8, 14], dtype=float)
    approx(rc._ewm(close, 0.5), [10, 11, 11.5, 10.25, 12.625])
    approx(rc.atr_wilder_columns(high, low, close, 3)["atr"], [0, 0, 1.666667, 2.444444, 3.962963])


def test_warmup_and_labels(spark):
    for n, kept in [(206, 0), (207, 1)]:
        df = ft.feature_table(bars_frame(spark, "W", random_walk(n, n)), "full")
        assert complete_rows(df, ft.FULL_FEATURES).count() == kept


def test_constant_price_and_zero_volume(spark):
    df = bars_frame(spark, "C", [50.0] * 30, highs=[50.0] * 30, lows=[50.0] * 30, volumes=[0.0] * 10 + [5.0] * 20)
    t = ft.feature_table(df, "full").orderBy("ts").toPandas()
    assert (t.target.dropna() == 0).all()
    assert (t.rsi.dropna() == 100).all() and t.rsi[:13].isna().all()
    assert list(t.obv[:12]) == [0.0] * 10 + [5.0, 10.0]
    assert t.volume_ratio[:10].isna().all()
    b = ft.feature_table(df, "basic").toPandas()
    assert b.rsi.isna().all()


@pytest.mark.parametrize("profile", ["full", "basic"])
def test_rolling_columns_equal_windows_without_adding_up_each_frame(spark, odd, profile):
    bars = clean_bar_table(spark, odd)
    table = ft.feature_table(bars, profile)
    assert not re.search(r"RowFrame, -\d+, currentrow", table._jdf.queryExecution().optimizedPlan().toString())
    df, s = number_rows(bars.select(*ft.OHLCV), ["symbol"]), win.Series(part=["symbol"])
    full = [win.cci, win.stochastic, win.williams_r, win.bollinger, win.keltner, win.cmf, win.vwap]
    basic = [win.true_range, win.atr_basic, win.rsi_basic, win.bollinger_basic]
    for indicator in [win.bar_returns, win.sma, win.price_to_sma, win.volatility, win.momentum, win.rate_of_change, win.forward_labels, win.volume_ratio, *(full if profile == "full" else basic)]:
        df = indicator(df, s)
    shared = ["symbol", "ts", *[c for c in table.columns if c in df.columns and c not in ft.BAR and c not in ("symbol", "ts")]]
    assert len(shared) > 30
    assert_frames_match(table.select(*shared).toPandas(), df.select(*shared).toPandas(), ["symbol", "ts"], rtol=1e-12, atol=1e-12)
