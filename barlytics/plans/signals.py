"""Evaluation of issued model signals against realised outcomes, and forecasts from them.

Clean signals are joined to the clean bars and their forward labels. The
labelled rows (those with a known seven-bar outcome) feed the classification
metrics and the analog-based magnitude estimates; each symbol's newest bar,
which has no outcome yet, is the forecast probe.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.operators import analogs as an
from barlytics.operators import metrics as mt
from barlytics.operators.windows import forward_labels
from barlytics.plans.features import HORIZON, indicator_table
from barlytics.plans.ingest import clean_bar_table, clean_signal_table
from barlytics.session import keep
from barlytics.sources.bars import OHLCV

# Tie order for choosing a model: first in this list, then other names ascending.
MODEL_ORDER = ["random_forest", "gradient_boosting", "logistic_regression"]

SCORE_COLUMNS = [
    "model", "symbol", "ts", "p_up", "prediction", "confidence", "close", "future_close", "target", "price_change_pct",
]


def predicted(p_up: Column) -> tuple[Column, Column]:
    """Class (1 when p_up > 0.5, a tie predicts 0) and confidence max(p, 1 - p)."""
    return F.when(p_up > 0.5, F.lit(1)).when(p_up.isNotNull(), F.lit(0)), F.greatest(p_up, 1 - p_up)


def model_rank(model: Column) -> Column:
    """Position of a model in :data:`MODEL_ORDER`; unknown names sort after, by name."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), model)
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def labelled_bars(clean_bars: DataFrame) -> DataFrame:
    """(symbol, ts, close) with the seven-bar forward labels."""
    return indicator_table(
        clean_bars,
        lambda d, s: forward_labels(d, s, HORIZON),
        ["close", "future_close", "target", "price_change_pct"],
        back=0,
        ahead=HORIZON,
    )


def score(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach prediction, confidence, close and outcome to each signal."""
    pred, conf = predicted(F.col("p_up"))
    return (
        signals.select("model", "symbol", "ts", "p_up")
        .join(labels, ["symbol", "ts"])
        .withColumns({"prediction": pred, "confidence": conf})
        .select(*SCORE_COLUMNS)
    )


def scored_signals(spark: SparkSession, root: str) -> DataFrame:
    bars = clean_bar_table(spark, root, OHLCV)
    return score(clean_signal_table(spark, root), labelled_bars(bars))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return scored_signals(spark, root).filter(F.col("target").isNotNull())


def score_signals(spark: SparkSession, root: str) -> DataFrame:
    """Every clean signal with prediction, confidence and realised seven-bar outcome."""
    return scored_signals(spark, root)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.classification_metrics(_labelled(spark, root), ["model"])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_auc(_labelled(spark, root), ["model"])


def roc_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    return mt.roc_auc_approx(_labelled(spark, root), ["model", "symbol"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mt.confusion_matrix(_labelled(spark, root), ["model"])


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return mt.classification_report(_labelled(spark, root), ["model"])


def accuracy_by_confidence(spark: SparkSession, root: str) -> DataFrame:
    return mt.accuracy_by_confidence(_labelled(spark, root), ["model"])


def choose_best(aucs: DataFrame, by: list[str] | None = None, metric: str = "roc_auc") -> DataFrame:
    """The model with the highest non-null metric per group; ties by :data:`MODEL_ORDER`, then name."""
    by = by or []
    ranked = aucs.filter(F.col(metric).isNotNull())
    order = F.struct(-F.col(metric), model_rank(F.col("model")), F.col("model"))
    pick = F.min_by(F.struct("model", metric), order)
    return ranked.groupBy(*by).agg(pick.alias("_b")).select(*by, "_b.model", f"_b.{metric}")


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest exact ROC AUC over the labelled clean signals."""
    return choose_best(roc_auc(spark, root))


def latest_signals(bars: DataFrame, signals: DataFrame) -> DataFrame:
    """Per (model, symbol) with a clean signal: the symbol's newest bar and that bar's signal, if any."""
    newest = bars.groupBy("symbol").agg(F.max_by(F.struct("ts", "close"), "ts").alias("_n")).select(
        "symbol", "_n.ts", "_n.close"
    )
    pairs = signals.select("model", "symbol").distinct()
    pred, conf = predicted(F.col("p_up"))
    return (
        pairs.join(newest, "symbol")
        .join(signals.select("model", "symbol", "ts", "p_up"), ["model", "symbol", "ts"], "left")
        .withColumns({"prediction": pred, "confidence": conf})
        .select("model", "symbol", "ts", "close", "p_up", "prediction", "confidence")
    )


def latest_signal(spark: SparkSession, root: str) -> DataFrame:
    return latest_signals(clean_bar_table(spark, root), clean_signal_table(spark, root))


def leaderboard(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Classification metrics and exact AUC per ``by`` + model, ranked within ``by`` by AUC."""
    keys = ["model", *by]
    labelled = keep(labelled)
    m = mt.classification_metrics(labelled, keys).join(mt.roc_auc(labelled, keys).drop("positives", "negatives"), keys)
    order = Window.partitionBy(*by).orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model"))
    return m.withColumn("rank", F.row_number().over(order))


def model_symbol_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    lb = leaderboard(_labelled(spark, root), ["symbol"])
    return lb.select("model", "symbol", "rows", "accuracy", "precision", "recall", "f1_score", "roc_auc", "rank")


def change_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the seven-bar change by model, symbol and realised direction.

    ``percentile_approx`` keeps a bounded sketch per group; with ``accuracy``
    10,000 the rank error is at most 0.01% of the group's rows.
    """
    q = F.percentile_approx("price_change_pct", [0.25, 0.5, 0.75], accuracy)
    return (
        _labelled(spark, root)
        .groupBy("model", "symbol", "target")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("model", "symbol", "target", "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))
    )


ANALOG_GROUP = ["model", "symbol", "prediction"]


def analog_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean seven-bar change of each labelled signal's analogs, as its predicted change."""
    return an.analog_mean(_labelled(spark, root), ANALOG_GROUP).select(
        "model", "symbol", "ts", "analogs", "predicted_change_pct"
    )


def residual_table(labelled: DataFrame) -> DataFrame:
    a = an.analog_mean(labelled, ANALOG_GROUP)
    return (
        a.select("model", "symbol", "ts", F.col("price_change_pct").alias("actual_change_pct"), "predicted_change_pct")
        .dropna(subset=["actual_change_pct", "predicted_change_pct"])
        .withColumn("residual", F.col("actual_change_pct") - F.col("predicted_change_pct"))
    )


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return residual_table(_labelled(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mt.regression_metrics(residuals(spark, root), ["model"])


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return mt.equal_width_histogram(residuals(spark, root), ["model"], "residual", 30)


def _probes(spark: SparkSession, root: str) -> DataFrame:
    return latest_signal(spark, root).filter(F.col("p_up").isNotNull())


def analog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of past changes among the analogs of each symbol's latest signal."""
    return analog_probe_stats(_probes(spark, root), _labelled(spark, root))


def analog_probe_stats(probes: DataFrame, labelled: DataFrame) -> DataFrame:
    stats = an.probe_analogs(probes, labelled, ANALOG_GROUP)
    out = probes.select(*ANALOG_GROUP).join(stats, ANALOG_GROUP, "left")
    return out.select(
        "model",
        "symbol",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("analogs"),
        "mean_change",
        "std_change",
        "median_change",
        "q25_change",
        "q75_change",
    )


def fallback_stats(labelled: DataFrame) -> DataFrame:
    """Distribution of changes per (model, symbol, realised class), both classes present."""
    stats = an.distribution(labelled, ["model", "symbol", "target"])
    grid = labelled.select("model", "symbol").distinct().withColumn("target", F.explode(F.array(F.lit(0), F.lit(1))))
    zero = F.lit(0.0)
    empty = F.col("rows").isNull()
    return grid.join(stats, ["model", "symbol", "target"], "left").select(
        "model",
        "symbol",
        "target",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        *[
            F.when(empty, zero).otherwise(F.col(c)).alias(c)
            for c in ["mean_change", "std_change", "median_change", "q25_change", "q75_change"]
        ],
    )


def analog_fallback(spark: SparkSession, root: str) -> DataFrame:
    return fallback_stats(_labelled(spark, root))


def forecast(probes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Direction, probabilities, expected change and price range per probe."""
    # Both distributions read the labelled rows; keep them once.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    stats = analog_probe_stats(probes, labelled)
    fb = fallback_stats(labelled).withColumnRenamed("target", "prediction")
    fb = fb.select("model", "symbol", "prediction", *[F.col(c).alias(f"fb_{c}") for c in fb.columns if c.endswith("_change")])
    j = probes.join(stats, ["model", "symbol"]).join(fb, ANALOG_GROUP, "left")
    use = F.col("analogs") > 0

    def pick(c: str) -> Column:
        return F.when(use, F.col(c)).otherwise(F.col(f"fb_{c}"))

    mean, med, std, q25, q75 = (pick(c) for c in ["mean_change", "median_change", "std_change", "q25_change", "q75_change"])
    close = F.col("close")
    return j.select(
        "model",
        "symbol",
        F.when(F.col("prediction") == 1, F.lit("INCREASE")).otherwise(F.lit("DECREASE")).alias("prediction"),
        (100 * F.col("confidence")).alias("confidence"),
        (100 * F.col("p_up")).alias("probability_increase"),
        (100 * (1 - F.col("p_up"))).alias("probability_decrease"),
        mean.alias("expected_change_pct"),
        med.alias("expected_change_median_pct"),
        std.alias("expected_change_std"),
        q25.alias("expected_range_low"),
        q75.alias("expected_range_high"),
        close.alias("current_price"),
        (close * (1 + mean / 100)).alias("expected_price"),
        (close * (1 + q25 / 100)).alias("expected_price_range_low"),
        (close * (1 + q75 / 100)).alias("expected_price_range_high"),
    )


def next_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-bar forecast per symbol and model from the latest signal and its analogs."""
    return forecast(_probes(spark, root), _labelled(spark, root))


def projection(fc: DataFrame, amount: float = 1000.0) -> DataFrame:
    return fc.select(
        "model",
        "symbol",
        F.lit(float(amount)).alias("amount"),
        (amount * F.col("expected_change_pct") / 100).alias("expected_profit"),
        (amount * F.col("expected_range_low") / 100).alias("profit_low"),
        (amount * F.col("expected_range_high") / 100).alias("profit_high"),
    )


def investment_projection(spark: SparkSession, root: str, amount: float = 1000.0) -> DataFrame:
    """Profit of a fixed investment at the forecast's expected change and range."""
    return projection(next_week_forecast(spark, root), amount)
