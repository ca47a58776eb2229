"""Backtest tables against an independent bar-by-bar account simulation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barlytics.plans import strategy as T
from barlytics.plans.signals import scored_signals
from barlytics.sources.tables import strategy_grid

DAY = pd.Timedelta(days=1)


def simulate(series: pd.DataFrame, st: dict) -> tuple[list[dict], list[float]]:
    """Walk the decision rows one at a time with an explicit account state."""
    series = series.sort_values("ts").reset_index(drop=True)
    n = len(series)
    capital = st["initial_capital"]
    s, f = st["position_size"], st["trading_fee"]
    trades, values = [], []
    holding, units, cash, entry_j = False, 0.0, 0.0, -1
    for j in range(0, n - 7):
        row = series.iloc[j]
        if not holding and row.prediction == 1 and row.p_up >= st["confidence_threshold"]:
            units = capital * s * (1 - f) / row.close
            cash = capital * (1 - s)
            holding, entry_j = True, j
        elif holding:
            held = (row.ts - series.ts[entry_j]) // DAY
            if held >= st["hold_days"] or j == n - 8:
                after = cash + units * row.close * (1 - f)
                trades.append({"entry_row": entry_j, "exit_row": j, "capital_after": after})
                capital, holding = after, False
        values.append(cash + units * row.close if holding else capital)
    if holding:
        after = cash + units * series.close[n - 1] * (1 - f)
        trades.append({"entry_row": entry_j, "exit_row": n - 1, "capital_after": after})
    return trades, values


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    labelled = scored_signals(spark, sf001).filter("target IS NOT NULL")
    strats = T.strategies(strategy_grid(spark, sf001))
    bt = T.Backtest(labelled, strats)
    trades = bt.trades().toPandas()
    equity = bt.equity().toPandas()
    return labelled.toPandas(), strats, trades, equity


def test_trades_and_equity_match_simulation(backtest):
    labelled, strats, trades, equity = backtest
    chosen = [s for s in strats if s["strategy_id"] == "default"] + strats[1:45:11]
    checked = 0
    for (model, symbol), series in labelled.groupby(["model", "symbol"]):
        for st in chosen:
            exp_trades, exp_values = simulate(series, st)
            got = trades[(trades.model == model) & (trades.symbol == symbol) & (trades.strategy_id == st["strategy_id"])]
            got = got.sort_values("trade_no")
            assert list(got.entry_row) == [t["entry_row"] for t in exp_trades]
            assert list(got.exit_row) == [t["exit_row"] for t in exp_trades]
            np.testing.assert_allclose(got.capital_after, [t["capital_after"] for t in exp_trades], rtol=1e-12)
            eq = equity[(equity.model == model) & (equity.symbol == symbol) & (equity.strategy_id == st["strategy_id"])]
            np.testing.assert_allclose(eq.sort_values("seq").portfolio_value, exp_values, rtol=1e-12)
            checked += 1
    assert checked > 0


def test_trades_never_overlap(backtest):
    _, _, trades, _ = backtest
    for _, g in trades.groupby(["model", "symbol", "strategy_id"]):
        g = g.sort_values("trade_no")
        assert (g.entry_row.to_numpy()[1:] > g.exit_row.to_numpy()[:-1]).all()
        assert (g.exit_row > g.entry_row).all()


def test_summary_identities(spark, sf001):
    summ = T.strategy_summary(spark, sf001).toPandas()
    assert len(summ) == summ[["model", "symbol", "strategy_id"]].drop_duplicates().shape[0]
    grid = strategy_grid(spark, sf001).toPandas().set_index("strategy_id")
    k = summ.strategy_id.map(grid.initial_capital)
    np.testing.assert_allclose(summ.total_return, 100 * (summ.final_capital / k - 1), rtol=1e-12)
    np.testing.assert_allclose(summ.alpha, summ.total_return - summ.buy_hold_return, rtol=1e-12, atol=1e-12)
    assert ((summ.win_rate >= 0) & (summ.win_rate <= 100)).all()
    assert (summ.max_drawdown <= 0).all()
    assert (summ[summ.total_trades == 0].buy_hold_return == 0).all()


def test_worked_example(spark):
    # Made-up series: 24 days, close 100, then 110 from day 7, then 99 from day 15; p_up 0.9 throughout.
    days = pd.date_range("2024-01-01", periods=24, freq="D")
    close = [100.0] * 7 + [110.0] * 8 + [99.0] * 9
    rows = [("m", "X", d.to_pydatetime(), c, 0.9, 1, None, None, 1) for d, c in zip(days, close)]
    df = spark.createDataFrame(
        rows,
        "model string, symbol string, ts timestamp, close double, p_up double, prediction int,"
        " future_close double, price_change_pct double, target int",
    )
    default = [{"strategy_id": "default", "initial_capital": 10000.0, "position_size": 0.95,
                "confidence_threshold": 0.55, "trading_fee": 0.001, "hold_days": 7}]
    bt = T.Backtest(df, default)
    t = bt.trades().orderBy("trade_no").toPandas()
    assert list(t.entry_row) == [0, 8, 16] and list(t.exit_row) == [7, 15, 23]
    np.testing.assert_allclose(t.units, [94.905, 94.293384, 94.638169], rtol=1e-6)
    np.testing.assert_allclose(t.profit_loss, [949.05, -1037.227227, 0.0], atol=1e-5)
    np.testing.assert_allclose(t.capital_after, [10929.110450, 9872.165523, 9853.417787], rtol=1e-9)
    eq = bt.equity().orderBy("seq").toPandas().portfolio_value.to_numpy()
    np.testing.assert_allclose(eq[:7], 9990.5, rtol=1e-12)
    np.testing.assert_allclose(eq[[7, 8, 15, 16]], [10929.110450, 10918.727795, 9872.165523, 9862.786966], rtol=1e-9)
    # The same series cut into chunks of 9 rows (the span bound) gives the same ledger.
    chunked = T.Backtest(df, default, chunk_rows=4)
    assert chunked.span() == 9
    c = chunked.trades().orderBy("trade_no").toPandas()
    assert list(c.entry_row) == [0, 8, 16] and list(c.exit_row) == [7, 15, 23]
    assert list(c.exit_reason) == list(t.exit_reason)
    np.testing.assert_allclose(c.capital_after, t.capital_after, rtol=1e-12)
    s = T.summary(bt).first()
    assert s.total_return == pytest.approx(-1.465822, abs=1e-6)
    assert s.buy_hold_return == pytest.approx(-1.0)
    assert s.win_rate == pytest.approx(100 / 3)
    assert s.max_drawdown == pytest.approx(-9.756727, abs=1e-6)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_entry_signals_match_sql(spark, tables, request):
    from tests.conftest import check_against_sql

    from barlytics.plans.signals_sql import ENTRY_SIGNALS_SQL

    root = request.getfixturevalue(tables)
    keys = ["model", "symbol", "strategy_id", "ts"]
    check_against_sql(T.entry_signals(spark, root), ENTRY_SIGNALS_SQL, root, keys, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trades_and_ledger_match_recursive_sql(spark, tables, request):
    from tests.conftest import check_against_sql

    from barlytics.plans.strategy_sql import SELECT_TRADES_SQL, TRADE_LEDGER_SQL

    root = request.getfixturevalue(tables)
    keys = ["model", "symbol", "strategy_id", "trade_no"]
    check_against_sql(T.select_trades(spark, root), SELECT_TRADES_SQL, root, keys)
    check_against_sql(T.trade_ledger(spark, root), TRADE_LEDGER_SQL, root, keys, rtol=1e-10, atol=1e-8)


ACCOUNT_CASES = [
    ("equity_curve", "EQUITY_CURVE_SQL", ["model", "symbol", "strategy_id", "ts"]),
    ("cumulative_return", "CUMULATIVE_RETURN_SQL", ["model", "symbol", "strategy_id", "ts"]),
    ("drawdown", "DRAWDOWN_SQL", ["model", "symbol", "strategy_id", "ts"]),
    ("trade_stats", "TRADE_STATS_SQL", ["model", "symbol", "strategy_id"]),
    ("strategy_summary", "STRATEGY_SUMMARY_SQL", ["model", "symbol", "strategy_id"]),
    ("best_strategy", "BEST_STRATEGY_SQL", ["model", "symbol"]),
    ("first_trades", "FIRST_TRADES_SQL", ["model", "symbol", "strategy_id", "trade_no"]),
    ("trade_markers", "TRADE_MARKERS_SQL", ["model", "symbol", "strategy_id", "trade_no", "marker"]),
    ("trade_return_histogram", "TRADE_RETURN_HISTOGRAM_SQL", ["model", "symbol", "strategy_id", "bin"]),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", ACCOUNT_CASES, ids=[c[0] for c in ACCOUNT_CASES])
def test_account_tables_match_sql(spark, tables, job, sql, keys, request):
    from tests.conftest import check_against_sql

    from barlytics.plans import strategy_sql

    root = request.getfixturevalue(tables)
    check_against_sql(getattr(T, job)(spark, root), getattr(strategy_sql, sql), root, keys, rtol=1e-10, atol=1e-8)


def test_buy_and_hold_matches_sql(spark, sf001):
    from tests.conftest import check_against_sql

    from barlytics.plans.signals_sql import BUY_AND_HOLD_SQL

    check_against_sql(T.buy_and_hold(spark, sf001), BUY_AND_HOLD_SQL, sf001, ["model", "symbol"], rtol=1e-10, atol=1e-10)


@pytest.mark.parametrize("chunk_rows", [16, 45])
def test_chunked_series_match_whole_series(spark, odd, chunk_rows):
    """Series walked in chunks and stitched give the same ledger as one pass per series."""
    labelled = scored_signals(spark, odd).filter("target IS NOT NULL")
    strats = T.strategies(strategy_grid(spark, odd))
    whole_bt, chunked_bt = T.Backtest(labelled, strats), T.Backtest(labelled, strats, chunk_rows=chunk_rows)
    assert max(chunk_rows, chunked_bt.span()) < chunked_bt.rows.agg(F.max("n")).first()[0] < whole_bt.chunk_rows
    whole, chunked = whole_bt.trades().toPandas(), chunked_bt.trades().toPandas()
    keys = ["model", "symbol", "strategy_id", "trade_no"]
    whole = whole.sort_values(keys).reset_index(drop=True)
    chunked = chunked.sort_values(keys).reset_index(drop=True)
    assert len(whole) == len(chunked) > 0
    # Some trades must straddle a chunk boundary for the stitch to be exercised.
    assert ((whole.entry_row // chunk_rows) != (whole.exit_row // chunk_rows)).any()
    for col in whole.columns:
        if whole[col].dtype.kind == "f":
            np.testing.assert_allclose(chunked[col], whole[col], rtol=1e-9, atol=1e-9, err_msg=col)
        else:
            assert (chunked[col].astype(str) == whole[col].astype(str)).all(), col
    # Equity and peaks carried across chunks match those of whole series.
    cols = ["model", "symbol", "strategy_id", "seq", "portfolio_value", "peak"]
    a = whole_bt.equity().select(*cols).toPandas().sort_values(cols[:4]).reset_index(drop=True)
    b = chunked_bt.equity().select(*cols).toPandas().sort_values(cols[:4]).reset_index(drop=True)
    assert len(a) == len(b) > 0
    for col in ["seq", "portfolio_value", "peak"]:
        np.testing.assert_allclose(b[col], a[col], rtol=1e-9, atol=1e-9, err_msg=col)


def test_chunked_intraday_series(spark):
    """Several bars a day make a trade span many rows; chunks must still stitch exactly."""
    # Made-up series: 400 bars, three a day at varying hours, random walk close and signals.
    rng = np.random.default_rng(11)
    start = pd.Timestamp("2024-01-01")
    ts = [start + pd.Timedelta(days=i // 3, hours=int(h)) for i, h in zip(range(400), rng.integers(0, 24, 400))]
    ts = sorted(set(ts))
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, len(ts))))
    p_up = rng.uniform(0.3, 0.9, len(ts))
    rows = [
        ("m", "X", t.to_pydatetime(), float(c), float(p), int(p > 0.5), None, None, 1)
        for t, c, p in zip(ts, close, p_up)
    ]
    df = spark.createDataFrame(
        rows,
        "model string, symbol string, ts timestamp, close double, p_up double, prediction int,"
        " future_close double, price_change_pct double, target int",
    )
    strats = [
        {"strategy_id": f"h{h}", "initial_capital": 1000.0, "position_size": 0.9,
         "confidence_threshold": t, "trading_fee": 0.002, "hold_days": h}
        for h, t in [(0, 0.5), (1, 0.6), (3, 0.55), (5, 0.7)]
    ]
    whole = T.Backtest(df, strats).trades().toPandas()
    chunked_bt = T.Backtest(df, strats, chunk_rows=5)
    span = chunked_bt.span()
    assert span > 8
    chunked = chunked_bt.trades().toPandas()
    keys = ["strategy_id", "trade_no"]
    whole, chunked = whole.sort_values(keys).reset_index(drop=True), chunked.sort_values(keys).reset_index(drop=True)
    assert len(whole) == len(chunked) > 0
    assert list(whole.entry_row) == list(chunked.entry_row)
    assert list(whole.exit_row) == list(chunked.exit_row)
    assert list(whole.exit_reason) == list(chunked.exit_reason)
    np.testing.assert_allclose(chunked.capital_after, whole.capital_after, rtol=1e-9)
    # Trades cross chunk boundaries of the chunk size actually used.
    assert ((whole.entry_row // span) != (whole.exit_row // span)).any()


def test_trades_and_equity_are_written_once(spark, odd, tmp_path):
    for table in (T.trade_ledger, T.equity_curve):
        rows = table(spark, odd, str(tmp_path)).count()
        assert spark.read.parquet(str(tmp_path / table.__name__)).count() == rows
        with pytest.raises(AnalysisException):
            table(spark, odd, str(tmp_path))
        assert spark.read.parquet(str(tmp_path / table.__name__)).count() == rows
