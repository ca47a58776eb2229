"""Versions of bars, and bars against prints: compared with SQL, with the clean table of past moments, and worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from barlytics.operators.reconciliation import reconcile
from barlytics.plans import ingest as G
from barlytics.plans import ingest_sql as GQ
from barlytics.sources import bars as B
from barlytics.sources.tables import raw_bars
from tests.conftest import assert_frames_match, check_against_sql, data_dir


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, table):
    root = data_dir(table)
    check_against_sql(G.bar_history(spark, root), GQ.BAR_HISTORY_SQL, root, ["symbol", "ts", "version"])
    check_against_sql(G.reconcile_bars_with_ticks(spark, root), GQ.RECONCILE_BARS_WITH_TICKS_SQL, root, ["symbol", "date"])


def test_history_gives_the_clean_bars_of_any_moment(spark):
    raw = raw_bars(spark, data_dir("sf0.001")).cache()
    versions = B.bar_versions(raw).cache()
    assert versions.where("version > 1").count() > 0
    for moment in (dt.datetime(2020, 1, 1), dt.datetime(2022, 7, 1, 9), dt.datetime(2024, 3, 5), dt.datetime(2030, 1, 1)):
        then = B.clean_bars(raw.where(raw["ingested_at"] <= moment)).drop("ingested_at")
        assert_frames_match(B.bars_known_at(versions, moment).toPandas(), then.toPandas(), ["symbol", "ts"])


def test_only_changed_values_open_a_version(spark):
    nan, day = float("nan"), dt.datetime(2024, 1, 2)
    deliveries = [(1, 10.0, nan), (2, 10.0, nan), (2, 10.0, nan), (3, 11.0, nan), (4, -1.0, nan), (5, 11.0, None), (6, 10.0, nan)]
    rows = [(" a ", day, c, c, c, c, 1.0, d, 0.0, day + dt.timedelta(days=n)) for n, c, d in reversed(deliveries)]
    schema = "symbol string, ts timestamp, open double, high double, low double, close double, volume double, dividends double, stock_splits double, ingested_at timestamp"
    got = B.bar_versions(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    days = lambda t: None if t is None else (t - day).days
    assert [(r.symbol, r.version, days(r.valid_from), days(r.valid_to), r.close) for r in got] == [
        ("A", 1, 1, 3, 10.0), ("A", 2, 3, 5, 11.0), ("A", 3, 5, 6, 11.0), ("A", 4, 6, None, 10.0),
    ]


def test_each_status(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    bars = [("A", at(1, 0), 9.0, 10.0), ("A", at(2, 0), 1.0, 1.0), ("A", at(2, 5), 9.0, 10.0), ("A", at(3, 0), 9.0, 10.0), ("A", at(5, 0), 9.0, 10.0)]
    prints = [("A", at(1, 3), 10.005), ("A", at(1, 4), 9.5), ("A", at(2, 3), 11.0), ("A", at(2, 4), 8.1), ("A", at(2, 5), 8.1), ("B", at(4, 1), 5.0)]
    bars = spark.createDataFrame(bars, "symbol string, ts timestamp, low double, high double")
    prints = spark.createDataFrame(prints, "symbol string, ts timestamp, price double")
    got = {(r.symbol, r.date.day): (r.prints, r.stray_prints, r.max_deviation_pct and round(r.max_deviation_pct, 6), r.status) for r in reconcile(bars, prints).collect()}
    assert got == {
        ("A", 1): (2, 0, 0.05, "consistent"), ("A", 2): (3, 3, 10.0, "stray"), ("A", 3): (0, 0, None, "no_prints"), ("B", 4): (1, None, None, "no_bar"),
    }
    assert reconcile(bars, prints.limit(0)).count() == 0
