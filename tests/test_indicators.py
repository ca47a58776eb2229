"""Each ingest job and indicator table against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from tests.conftest import check_against_sql

from barlytics.plans import indicators as I
from barlytics.plans import indicators_sql as Q
from barlytics.plans import ingest as G
from barlytics.plans import ingest_sql as GQ

BAR_KEY = ["symbol", "ts"]

CASES = [
    (G.ingest_bars, GQ.CLEAN_BARS_SQL, BAR_KEY),
    (G.quarantine_bars, GQ.QUARANTINE_BARS_SQL, ["symbol", "ts", "ingested_at"]),
    (G.quarantine_signals, GQ.QUARANTINE_SIGNALS_SQL, ["signal_id"]),
    (G.series_summary, GQ.SERIES_SUMMARY_SQL, ["symbol"]),
    (G.scan_bars, GQ.SCAN_BARS_SQL, BAR_KEY),
    (G.ingest_ticks, GQ.CLEAN_TICKS_SQL, ["tick_id"]),
    (G.tick_bars_hourly, GQ.TICK_BARS_HOURLY_SQL, BAR_KEY),
    (G.tick_bars_daily, GQ.TICK_BARS_DAILY_SQL, BAR_KEY),
    (G.ingest_signals, GQ.CLEAN_SIGNALS_SQL, ["model", "symbol", "ts"]),
    (I.bar_returns, Q.BAR_RETURNS_SQL, BAR_KEY),
    (I.sma, Q.SMA_SQL, BAR_KEY),
    (I.price_to_sma, Q.PRICE_TO_SMA_SQL, BAR_KEY),
    (I.volatility, Q.VOLATILITY_SQL, BAR_KEY),
    (I.momentum, Q.MOMENTUM_SQL, BAR_KEY),
    (I.rate_of_change, Q.RATE_OF_CHANGE_SQL, BAR_KEY),
    (I.cci, Q.CCI_SQL, BAR_KEY),
    (I.stochastic, Q.STOCHASTIC_SQL, BAR_KEY),
    (I.williams_r, Q.WILLIAMS_R_SQL, BAR_KEY),
    (I.bollinger, Q.BOLLINGER_SQL, BAR_KEY),
    (I.bollinger_basic, Q.BOLLINGER_BASIC_SQL, BAR_KEY),
    (I.true_range, Q.TRUE_RANGE_SQL, BAR_KEY),
    (I.atr_basic, Q.ATR_BASIC_SQL, BAR_KEY),
    (I.rsi_basic, Q.RSI_BASIC_SQL, BAR_KEY),
    (I.keltner, Q.KELTNER_SQL, BAR_KEY),
    (I.obv, Q.OBV_SQL, BAR_KEY),
    (I.cmf, Q.CMF_SQL, BAR_KEY),
    (I.vwap, Q.VWAP_SQL, BAR_KEY),
    (I.volume_ratio, Q.VOLUME_RATIO_SQL, BAR_KEY),
    (I.forward_labels, Q.FORWARD_LABELS_SQL, BAR_KEY),
    (I.weekday_encoding, Q.WEEKDAY_ENCODING_SQL, BAR_KEY),
    (I.above_sma21_hit_rate, Q.ABOVE_SMA21_HIT_RATE_SQL, ["symbol", "side"]),
    (I.ema, Q.EMA_SQL, BAR_KEY),
    (I.macd, Q.MACD_SQL, BAR_KEY),
    (I.macd_basic, Q.MACD_BASIC_SQL, BAR_KEY),
    (I.rsi_wilder, Q.RSI_WILDER_SQL, BAR_KEY),
    (I.atr_wilder, Q.ATR_WILDER_SQL, BAR_KEY),
    (I.adx, Q.ADX_SQL, BAR_KEY),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    check_against_sql(job(spark, sf001), sql, sf001, keys, rtol=1e-8, atol=1e-8)


@pytest.mark.parametrize("job,sql,keys", CASES[:13], ids=[c[0].__name__ for c in CASES[:13]])
def test_odd_tables(spark, odd, job, sql, keys):
    check_against_sql(job(spark, odd), sql, odd, keys, rtol=1e-8, atol=1e-8)
