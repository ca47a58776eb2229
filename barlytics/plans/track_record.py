"""How past forecasts turned out, and the whole panel as one portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions import div, utc_date
from barlytics.operators.replay import replay_forecasts
from barlytics.operators.sequence import number_rows
from barlytics.plans import signals as S
from barlytics.plans import strategy as T
from barlytics.plans.features import HORIZON
from barlytics.plans.ingest import clean_bar_table
from barlytics.sources.tables import strategy_grid


def forecast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Replays the weekly forecast on every past signal and reports how often its range and size were right."""
    bars = number_rows(clean_bar_table(spark, root, ["close"]).select("symbol", "ts"), ["symbol"], name="bar")
    scored = S.scored_signals(spark, root).where("target is not null").join(bars, ["symbol", "ts"])
    rows = replay_forecasts(scored, HORIZON)
    made = ~F.isnan("mean") & F.col("mean").isNotNull()
    actual = F.col("price_change_pct")
    return rows.groupBy("model", "symbol").agg(
        F.count_if(made).alias("forecasts"),
        F.count_if(~made).alias("skipped"),
        (100 * F.avg(F.when(made, actual.between(F.col("q25"), F.col("q75")).cast("double")))).alias("range_hit_rate"),
        F.avg(F.when(made, F.abs(actual - F.col("mean")))).alias("mae"),
        F.avg(F.when(made, actual - F.col("mean"))).alias("bias"),
    )


def portfolio(equity: DataFrame) -> DataFrame:
    """Value, return and drawdown per model, strategy and date of all accounts in ``equity`` together.

    An account counts with its latest value, or its initial capital before the first. So only the days on which an
    account has a row are read: their changes of value are added up by date, and then over time.
    """
    account = ["model", "symbol", "strategy_id"]
    days = equity.groupBy(*account, utc_date("ts").alias("date")).agg(
        F.max_by("portfolio_value", "ts").alias("value"), F.first("initial_capital").alias("initial_capital")
    )
    before = F.lag("value").over(Window.partitionBy(*account).orderBy("date"))
    days = days.withColumn("change", F.col("value") - F.coalesce(before, F.col("initial_capital"))).withColumn("opened", before.isNull())
    return portfolio_of_changes(days)


def portfolio_of_changes(days: DataFrame) -> DataFrame:
    """As :func:`portfolio`, from the changes of each account's value and whether a row is the account's first (``opened``)."""
    whole = ["model", "strategy_id"]
    dates = days.groupBy(*whole, "date").agg(
        F.sum("change").alias("change"), F.sum(F.when(F.col("opened"), F.col("initial_capital"))).alias("capital"), F.count_if("opened").alias("opened")
    )
    everything, so_far = Window.partitionBy(*whole), Window.partitionBy(*whole).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dates = dates.withColumn("symbols", F.sum("opened").over(everything)).withColumn("invested", F.sum("capital").over(everything))
    dates = dates.withColumn("portfolio_value", F.col("invested") + F.sum("change").over(so_far))
    peak = F.max("portfolio_value").over(so_far)
    return dates.select(
        *whole,
        "date",
        "symbols",
        "portfolio_value",
        (100 * (div(F.col("portfolio_value"), F.col("invested")) - 1)).alias("total_return"),
        (100 * div(F.col("portfolio_value") - peak, peak)).alias("drawdown"),
    )


def portfolio_equity(spark: SparkSession, root: str) -> DataFrame:
    """The backtest accounts of all symbols as one portfolio, per model and strategy.

    The walk of an account gives its changes of value, so they are added up by date before any row moves to another task.
    """
    labelled = S.scored_signals(spark, root).where("target is not null")
    equity = T.Backtest(labelled, T.strategies(strategy_grid(spark, root))).equity()
    return portfolio_of_changes(equity.withColumns({"date": utc_date("ts"), "opened": F.col("seq") == 0}))
