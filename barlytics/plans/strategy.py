"""Backtests of a long-only rule over scored signals, for a grid of strategies.

Every (model, symbol) series of labelled score rows is traded under every
strategy of the grid, each with its own capital. Series are cut into chunks that
are walked in parallel, and a small table of account states per chunk links
them, so no task holds a whole long series. Trades and equity curves each take
one grouped pass over the chunks; summaries aggregate the trades alone.

The grid is a small settings table. It is fetched once, its size checked
against :data:`MAX_STRATEGIES`, and attached to the plan as a literal array,
so no join is needed to apply it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.functions import div
from barlytics.operators import metrics as mt
from barlytics.operators.sequence import CHUNK_ROWS, number_rows, segment
from barlytics.operators.trades import (
    ACCOUNT_SCHEMA,
    HORIZON,
    MICROS_PER_DAY,
    STATE_SCHEMA,
    TRADE_SCHEMA,
    TRANSITION_SCHEMA,
    chunk_account,
    chunk_ledger,
    chunk_transitions,
    stitch_chunks,
)
from barlytics.plans.signals import scored_signals
from barlytics.sources.sinks import write_new
from barlytics.sources.tables import strategy_grid

MAX_STRATEGIES = 10_000
SERIES = ["model", "symbol"]
KEYS = ["model", "symbol", "strategy_id"]
STRATEGY_FIELDS = ["strategy_id", "initial_capital", "position_size", "confidence_threshold", "trading_fee", "hold_days"]

LEDGER_COLUMNS = [
    "model", "symbol", "strategy_id", "trade_no", "entry_date", "exit_date", "actual_exit_date",
    "entry_price", "exit_price", "actual_exit_price", "confidence", "actual_change_pct",
    "profit_loss", "profit_loss_pct", "net_profit_loss", "units", "capital_after", "type",
]


def strategies(grid: DataFrame, limit: int = MAX_STRATEGIES) -> list[dict]:
    """The grid as a list of settings; raises when it is larger than ``limit``."""
    rows = grid.select(*STRATEGY_FIELDS).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"strategy grid has more than {limit} rows; split it into several runs")
    return [r.asDict() for r in rows]


def _grid_array(strats: list[dict]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(s["strategy_id"]).alias("strategy_id"),
                F.lit(float(s["initial_capital"])).alias("initial_capital"),
                F.lit(float(s["confidence_threshold"])).alias("confidence_threshold"),
            )
            for s in strats
        ]
    )


def with_grid(df: DataFrame, strats: list[dict]) -> DataFrame:
    """Every row once per strategy, with its id, initial capital and threshold."""
    return df.withColumn("_st", F.explode(_grid_array(strats))).select("*", "_st.*").drop("_st")


class Backtest:
    """The tables of one backtest run: series positions, trades and equity."""

    def __init__(self, labelled: DataFrame, strats: list[dict], chunk_rows: int = CHUNK_ROWS):
        self.strats = strats
        self.chunk_rows = chunk_rows
        rows = labelled.select("model", "symbol", "ts", "close", "p_up", "prediction", "future_close", "price_change_pct")
        numbered = number_rows(rows, SERIES)
        sizes = numbered.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
        # Trades, equity, keys and buy-and-hold all read these rows; keep them once.
        self.rows = numbered.join(sizes, SERIES).withColumn("ts_us", F.unix_micros("ts")).persist(StorageLevel.MEMORY_AND_DISK)
        self.decisions = self.rows.filter(F.col("seq") <= F.col("n") - 1 - HORIZON)

    def span(self) -> int:
        """Most positions one trade can cover.

        A trade held ``h`` days ends by the first row at least ``h`` days after
        entry, so it covers at most the rows of ``h + 1`` calendar days (and at
        least the seven rows of a final liquidation). The bound comes from
        per-day row counts, whose size is set by the calendar, not the data.
        """
        longest_hold = max((int(s["hold_days"]) for s in self.strats), default=0)
        day = F.floor(F.col("ts_us") / F.lit(MICROS_PER_DAY))
        per_day = self.rows.groupBy(*SERIES, day.alias("_day")).agg(F.count(F.lit(1)).alias("_k"))
        w = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(0, longest_hold)
        most = per_day.select(F.sum("_k").over(w).alias("_w")).agg(F.max("_w")).first()[0]
        return max(int(most or 0), HORIZON) + 1

    def _walked(self, write: Callable, schema: StructType) -> DataFrame:
        """What ``write`` makes of every chunk and of the accounts' states before it."""
        strats, span = self.strats, self.span()
        size = max(self.chunk_rows, span)
        parts = segment(self.rows, back=span, ahead=span, chunk_rows=size)
        capital = {s["strategy_id"]: float(s["initial_capital"]) for s in strats}

        def transitions(pdf):
            return chunk_transitions(pdf, strats, size, span)

        def stitch(pdf):
            return stitch_chunks(pdf, capital[pdf["strategy_id"].iloc[0]])

        def written(rows, states):
            return write(rows, states, strats, size)

        followed = parts.filter(F.col("n") > size).groupBy(*SERIES, "chunk").applyInPandas(transitions, schema=TRANSITION_SCHEMA)
        states = followed.groupBy(*KEYS).applyInPandas(stitch, schema=STATE_SCHEMA)
        return parts.groupBy(*SERIES, "chunk").cogroup(states.groupBy(*SERIES, "chunk")).applyInPandas(written, schema=schema)

    def trades(self) -> DataFrame:
        """Every trade of every series and strategy, with its ledger columns."""
        return self._walked(chunk_ledger, TRADE_SCHEMA)

    def equity(self) -> DataFrame:
        """Account value on each decision row, after that row's entry or exit, with its peak so far."""
        return self._walked(chunk_account, ACCOUNT_SCHEMA)

    def keys(self) -> DataFrame:
        """(model, symbol, strategy) for every series with a decision row."""
        pairs = self.decisions.select(*SERIES).distinct()
        return with_grid(pairs, self.strats)


def _backtest(spark: SparkSession, root: str) -> Backtest:
    labelled = scored_signals(spark, root).filter(F.col("target").isNotNull())
    return Backtest(labelled, strategies(strategy_grid(spark, root)))


def entry_signals(spark: SparkSession, root: str) -> DataFrame:
    """Decision rows where each strategy would open a long position."""
    bt = _backtest(spark, root)
    willing = F.filter(_grid_array(bt.strats), lambda s: F.col("p_up") >= s["confidence_threshold"])
    rising = bt.decisions.filter(F.col("prediction") == 1).withColumn("_st", F.explode(willing))
    return rising.select(*SERIES, "_st.strategy_id", "ts", "p_up", "close")


def select_trades(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping trades with entry and actual exit rows and the exit reason."""
    return _backtest(spark, root).trades().select(
        *KEYS, "trade_no", "entry_date", "actual_exit_date", "entry_row", "exit_row", "exit_reason"
    )


def trade_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Money, units and outcome of each trade, compounding per (model, symbol, strategy).

    The trades are written to a new table ``trade_ledger`` below ``out_dir`` and returned from there.
    """
    return write_new(spark, _backtest(spark, root).trades().select(*LEDGER_COLUMNS), "trade_ledger", out_dir)


def equity_curve(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Account value on each decision row, written to a new table ``equity_curve`` below ``out_dir``."""
    return write_new(spark, _backtest(spark, root).equity().select(*KEYS, "ts", "portfolio_value"), "equity_curve", out_dir)


def cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    eq = _backtest(spark, root).equity()
    return eq.select(*KEYS, "ts", (100 * (F.col("portfolio_value") / F.col("initial_capital") - 1)).alias("cumulative_return"))


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Highest account value so far and the percent decline from it, on each decision row."""
    decline = 100 * div(F.col("portfolio_value") - F.col("peak"), F.col("peak"))
    return _backtest(spark, root).equity().select(*KEYS, "ts", "peak", decline.alias("drawdown"))


def stats(keys: DataFrame, trades: DataFrame) -> DataFrame:
    """Trade counts, win rate, mean win and loss, payoff ratio, final capital and largest drawdown for every key."""
    pl = F.col("profit_loss")
    g = trades.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(pl > 0).alias("wins"),
        F.count_if(pl <= 0).alias("losses"),
        F.avg(F.when(pl > 0, pl)).alias("avg_win"),
        F.avg(F.when(pl <= 0, pl)).alias("avg_loss"),
        F.max_by("capital_after", "trade_no").alias("final_capital"),
        F.min("worst_drawdown").alias("max_drawdown"),
    )
    j = keys.join(g, KEYS, "left")
    total = F.coalesce(F.col("total_trades"), F.lit(0)).cast("long")
    avg_win = F.coalesce(F.col("avg_win"), F.lit(0.0))
    avg_loss = F.coalesce(F.col("avg_loss"), F.lit(0.0))
    return j.select(
        *KEYS,
        "initial_capital",
        total.alias("total_trades"),
        F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins"),
        F.coalesce(F.col("losses"), F.lit(0)).cast("long").alias("losses"),
        F.coalesce(100 * div(F.col("wins"), F.col("total_trades")), F.lit(0.0)).alias("win_rate"),
        avg_win.alias("avg_win"),
        avg_loss.alias("avg_loss"),
        F.when(avg_loss != 0, F.abs(avg_win / avg_loss)).alias("payoff_ratio"),
        F.coalesce(F.col("final_capital"), F.col("initial_capital")).alias("final_capital"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


def trade_stats(spark: SparkSession, root: str) -> DataFrame:
    bt = _backtest(spark, root)
    return stats(bt.keys(), bt.trades()).select(
        *KEYS, "total_trades", "wins", "losses", "win_rate", "avg_win", "avg_loss", "payoff_ratio"
    )


def buy_hold(rows: DataFrame) -> DataFrame:
    """Percent change in close from a series' first to its last labelled row."""
    g = rows.groupBy(*SERIES).agg(F.min_by("close", "ts").alias("_first"), F.max_by("close", "ts").alias("_last"))
    return g.select(*SERIES, (100 * (div(F.col("_last"), F.col("_first")) - 1)).alias("buy_hold_return"))


def buy_and_hold(spark: SparkSession, root: str) -> DataFrame:
    labelled = scored_signals(spark, root).filter(F.col("target").isNotNull())
    return buy_hold(labelled)


def summary(bt: Backtest, trades: DataFrame | None = None) -> DataFrame:
    """One row per series and strategy; ``trades`` are the backtest's trades if they are stored already."""
    j = stats(bt.keys(), trades or bt.trades()).join(buy_hold(bt.rows), SERIES, "left")
    total_return = 100 * (F.col("final_capital") / F.col("initial_capital") - 1)
    bh_used = F.when(F.col("total_trades") > 0, F.col("buy_hold_return")).otherwise(F.lit(0.0))
    return j.select(
        *KEYS,
        "final_capital",
        total_return.alias("total_return"),
        bh_used.alias("buy_hold_return"),
        (total_return - bh_used).alias("alpha"),
        "total_trades",
        "win_rate",
        "max_drawdown",
    )


def strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary(_backtest(spark, root))


def trade_markers(spark: SparkSession, root: str) -> DataFrame:
    """An entry and a planned-exit point per trade, for charting."""
    t = _backtest(spark, root).trades()
    outcome = F.when(F.col("profit_loss") > 0, F.lit("win")).otherwise(F.lit("loss"))
    points = F.array(
        F.struct(F.lit("entry").alias("marker"), F.col("entry_date").alias("ts"), F.col("entry_price").alias("price")),
        F.struct(F.lit("exit").alias("marker"), F.col("exit_date").alias("ts"), F.col("exit_price").alias("price")),
    )
    return t.select(*KEYS, "trade_no", "profit_loss", outcome.alias("outcome"), F.inline(points)).select(
        *KEYS, "trade_no", "marker", "ts", "price", "profit_loss", "outcome"
    )


def trade_return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return mt.equal_width_histogram(_backtest(spark, root).trades(), KEYS, "profit_loss_pct", 20)


def first_trades(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` trades of each (model, symbol, strategy)."""
    return (
        _backtest(spark, root)
        .trades()
        .filter(F.col("trade_no") <= k)
        .select(*KEYS, "trade_no", "entry_date", "entry_price", "exit_price", "profit_loss", "profit_loss_pct", "confidence")
    )


def best_strategies(summ: DataFrame) -> DataFrame:
    """Per (model, symbol), the strategy with the highest total return; ties to the smallest id.

    Strategies that differ in their capital alone tie: their returns are equal but for rounding.
    """
    pick = F.min_by(
        F.struct("strategy_id", "total_return", "alpha", "total_trades", "max_drawdown"),
        F.struct(-F.round("total_return", 9), F.col("strategy_id")),
    )
    return summ.groupBy(*SERIES).agg(pick.alias("_b"), F.count(F.lit(1)).alias("strategies")).select(
        *SERIES, "_b.strategy_id", "_b.total_return", "_b.alpha", "_b.total_trades", "_b.max_drawdown", "strategies"
    )


def best_strategy(spark: SparkSession, root: str) -> DataFrame:
    return best_strategies(strategy_summary(spark, root))
