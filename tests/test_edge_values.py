"""Flat prices, padded symbols, very large groups, and a feed that arrives in several files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.functions import normalize_symbol
from barlytics.operators import metrics as mt
from barlytics.operators import windows as win
from barlytics.sources import sinks


@pytest.mark.parametrize("price", [0.1, 50.0, 1 / 3])
def test_flat_prices_break_out_of_no_band(spark, price):
    day = dt.datetime(2024, 1, 1)
    rows = [("A", i, day + dt.timedelta(days=i), price, price, price) for i in range(25)]
    bars = spark.createDataFrame(rows, "symbol string, seq long, ts timestamp, high double, low double, close double")
    out = win.bollinger(win.cci(bars, win.Series()), win.Series()).orderBy("seq").collect()[19:]
    assert all(r.cci is None and r.bb_pct is None for r in out)
    assert {(r.bb_high, r.bb_mid, r.bb_low, r.bb_width, r.bb_high_indicator, r.bb_low_indicator) for r in out} == {(price, price, price, 0.0, 0, 0)}


def test_symbols_lose_any_white_space_around_them(spark):
    df = spark.createDataFrame([("\t btc-usd\r\n",), ("BTC-USD",), (" b c ",)], "symbol string")
    assert [r[0] for r in df.select(normalize_symbol("symbol")).collect()] == ["BTC-USD", "BTC-USD", "B C"]


def test_auc_of_billions_of_pairs_does_not_overflow(spark, monkeypatch):
    """Counts of four billion rows per class and score, put in place of the counting aggregate."""
    scores = spark.createDataFrame([("m", 0.2, 0), ("m", 0.8, 1), ("m", 0.5, 0), ("m", 0.5, 1)], "model string, p_up double, target int")
    count_if = F.count_if
    monkeypatch.setattr(mt.F, "count_if", lambda c: count_if(c) * F.lit(4_000_000_000))
    assert mt.roc_auc(scores, ["model"]).first().roc_auc == pytest.approx(0.875)
    assert mt.roc_auc_approx(scores, ["model"], tolerance=1.0).first().roc_auc == pytest.approx(0.875)


def test_upserts_of_a_stream_keep_earlier_partitions(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for month in ("2024-01", "2024-02", "2024-03"):
        spark.createDataFrame([(month, 1, month)], "id string, version int, month string").coalesce(1).write.mode("append").parquet(feed)

    def merge(batch, _epoch):
        sinks.upsert(batch.sparkSession, batch, table, ["id"], ["version"], "month")

    stream = spark.readStream.schema("id string, version int, month string").option("maxFilesPerTrigger", 1).parquet(feed)
    stream.writeStream.foreachBatch(merge).option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(table).count() == 3
