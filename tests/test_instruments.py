"""Sessions, scans by asset class and dividend adjustment: against SQL, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barlytics.operators.adjustments import dividend_factors
from barlytics.operators.calendars import missing_sessions, trailing_bars_by_class
from barlytics.plans import instruments as N
from barlytics.plans import instruments_sql as NQ
from tests.conftest import check_against_sql, data_dir


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, key", [("missing_sessions", "session_date"), ("symbol_scan_by_asset_class", "ts"), ("dividend_adjusted_bars", "ts")])
def test_jobs_match_sql(spark, table, name, key):
    check_against_sql(getattr(N, name)(spark, data_dir(table)), getattr(NQ, f"{name.upper()}_SQL"), data_dir(table), ["symbol", key])


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def bars_of(spark, rows):
    return spark.createDataFrame([(s, day(n), c, d) for s, n, c, d in rows], "symbol string, ts timestamp, close double, dividends double")


def test_dividends_scale_earlier_prices_only(spark):
    rows = [("A", 0, 100.0, 5.0), ("A", 1, 100.0, 0.0), ("A", 2, 90.0, 10.0), ("A", 3, 80.0, 90.0), ("A", 4, 60.0, 20.0), ("A", 5, 60.0, None)]
    rows += [("B", 0, 10.0, float("nan")), ("B", 1, 10.0, float("nan")), ("B", 2, 10.0, -1.0)]
    expected = {"A": [0.675, 0.675, 0.75, 0.75, 1, 1], "B": [1, 1, 1]}
    for chunk_rows in (2, 3, 1 << 17):
        got = dividend_factors(bars_of(spark, rows), chunk_rows).orderBy("symbol", "ts").toPandas()
        for symbol, factors in expected.items():
            np.testing.assert_allclose(got[got["symbol"] == symbol]["factor"], factors, rtol=1e-15)


def listing(spark, rows):
    utc = lambda n: None if n is None else day(n).date()
    return spark.createDataFrame([(s, c, utc(a), utc(b)) for s, c, a, b in rows], "symbol string, asset_class string, listed_on date, delisted_on date")


def test_sessions_come_from_the_class_and_the_listing(spark):
    bars = bars_of(spark, [("A", n, 1.0, 0.0) for n in (0, 1, 2, 5)] + [("B", 1, 1.0, 0.0), ("X", 3, 1.0, 0.0)])
    instruments = listing(spark, [("A", "equity", 0, None), ("B", "equity", 1, 5), ("C", "equity", 2, None), ("X", "fx", 0, None)])
    invalid = bars_of(spark, [("B", 2, 0.0, 0.0), ("B", 2, -1.0, 0.0), ("A", 3, 0.0, 0.0)])
    got = {(r.symbol, (r.session_date - day(0).date()).days): r.deliveries for r in missing_sessions(bars, invalid, instruments).collect()}
    assert got == {("B", 2): 2, ("C", 2): 0, ("C", 5): 0}


def test_each_class_has_its_own_period(spark):
    bars = bars_of(spark, [("A", n, 1.0, 0.0) for n in (0, 366, 731)] + [("X", n, 1.0, 0.0) for n in (0, 366, 400)])
    instruments = listing(spark, [("A", "equity", 0, None), ("X", "fx", 0, 400), ("Y", "bond", 0, None)])
    got = {(r.symbol, (r.ts - day(0)).days) for r in trailing_bars_by_class(bars, instruments, lookback_years=1).collect()}
    assert got == {("A", 366), ("A", 731), ("X", 0), ("X", 366)}
    with pytest.raises(ValueError):
        trailing_bars_by_class(bars, instruments, "bond")
