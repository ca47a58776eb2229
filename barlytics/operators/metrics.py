"""Classification and regression metrics over scores tables.

A scores table has a predicted class, a probability ``p_up`` and a realised
``target`` per row. Every metric takes the grouping keys (model, symbol, fold,
...) and is computed with partial aggregates, so a group that holds a large
share of all rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions import div
from barlytics.operators.ranks import running_totals

# Edges of the five probability bins, from 0.5 to 1.0, each closed below and open above.
CONFIDENCE_BIN_EDGES = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def _zero_div(num: Column, den: Column) -> Column:
    return F.coalesce(div(num, den), F.lit(0.0))


def _counts(scores: DataFrame, by: list[str]) -> DataFrame:
    t, p = F.col("target"), F.col("prediction")
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
    )


def classification_metrics(scores: DataFrame, by: list[str]) -> DataFrame:
    """Rows, accuracy, and precision, recall and F1 of class 1; 0 on a zero divisor."""
    c = _counts(scores, by)
    precision = _zero_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _zero_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        *by,
        "rows",
        div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _zero_div(2 * precision * recall, precision + recall).alias("f1_score"),
    )


def confusion_matrix(scores: DataFrame, by: list[str]) -> DataFrame:
    """All four (target, prediction) cells per group, zero-filled."""
    c = _counts(scores, by)
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("target"), F.lit(p).alias("prediction"), F.col(n).alias("rows"))
            for t, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return c.select(*by, F.inline(cells))


def classification_report(scores: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means."""
    c = _counts(scores, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ["tp", "fp", "fn", "tn", "rows"])

    def cls(good: Column, false_pos: Column, false_neg: Column):
        p = _zero_div(good, good + false_pos)
        r = _zero_div(good, good + false_neg)
        return p, r, _zero_div(2 * p * r, p + r)

    p1, r1, f1 = cls(tp, fp, fn)
    p0, r0, f0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = div(tp + tn, n)

    def row(label: str, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("Decrease", p0, r0, f0, s0),
        row("Increase", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n), div(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(*by, F.inline(rows))


def accuracy_by_confidence(scores: DataFrame, by: list[str], on: str = "p_up") -> DataFrame:
    """Rows and percent accuracy in five bins of ``on`` from 0.5 to 1.0; empty bins give 0 and 0."""
    x = F.col(on)
    hit = F.col("prediction") == F.col("target")
    aggs = []
    edges = CONFIDENCE_BIN_EDGES
    for i in range(5):
        inside = (x >= edges[i]) & (x < edges[i + 1])
        aggs += [F.count_if(inside).alias(f"n{i}"), F.count_if(inside & hit).alias(f"h{i}")]
    c = scores.groupBy(*by).agg(*aggs)
    bins = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("bin"),
                F.lit(edges[i]).alias("bin_low"),
                F.lit(edges[i + 1]).alias("bin_high"),
                F.col(f"n{i}").alias("rows"),
                (100 * _zero_div(F.col(f"h{i}"), F.col(f"n{i}"))).alias("accuracy"),
            )
            for i in range(5)
        ]
    )
    return c.select(*by, F.inline(bins))


def _score_bucket(score: Column, buckets: int) -> Column:
    return F.least(F.greatest(F.floor(score * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def roc_auc(scores: DataFrame, by: list[str], score: str = "p_up") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half; NULL with one class.

    AUC is the share of (positive, negative) pairs ranked correctly. Rows are counted per distinct score, and running
    totals of the negatives tell how many lie below each score, also where most scores of a large group are close together.
    """
    per_score = scores.groupBy(*by, score).agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg")
    )
    ranked = running_totals(per_score, by, [score], ["neg"])
    g = ranked.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_upto") - 0.5 * F.col("neg"))).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return g.select(*by, "positives", "negatives", F.when(pairs > 0, F.col("_wins") / pairs).alias("roc_auc"))


def roc_auc_approx(
    scores: DataFrame, by: list[str], score: str = "p_up", bins: int = 1024, tolerance: float = 0.01
) -> DataFrame:
    """AUC from per-bin class counts, within ``tolerance`` of the exact value on every group.

    One aggregation by (group, bin) gives the estimate: pairs in different bins
    are ordered exactly, pairs in the same bin count half. The same counts bound
    the error by half the share of same-bin pairs; groups whose bound exceeds
    ``tolerance`` are recomputed with :func:`roc_auc`, so every row meets it.
    """
    s = F.col(score)
    per_bin = scores.groupBy(*by, _score_bucket(s, bins).alias("_b")).agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg")
    )
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("_neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    g = ranked.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_same"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    est = g.select(
        *by,
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("_wins") / pairs).alias("roc_auc"),
        F.when(pairs > 0, 0.5 * F.col("_same") / pairs).otherwise(F.lit(0.0)).alias("_bound"),
    )
    loose = est.filter(F.col("_bound") > tolerance).select(*by)
    exact = roc_auc(scores.join(loose, by, "left_semi"), by, score)
    return est.filter(F.col("_bound") <= tolerance).drop("_bound").unionByName(exact)


def regression_metrics(res: DataFrame, by: list[str], actual: str = "actual_change_pct", resid: str = "residual") -> DataFrame:
    """R squared, mean absolute error and root mean squared error per group."""
    a, r = F.col(actual), F.col(resid)
    g = res.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(r * r).alias("_ss_res"),
        (F.var_pop(a) * F.count(a)).alias("_ss_tot"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg(r * r).alias("_mse"),
    )
    return g.select(
        *by,
        "rows",
        F.when(F.col("_ss_tot") != 0, 1 - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
    )


def equal_width_histogram(df: DataFrame, by: list[str], value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the group's minimum to maximum.

    Each bin includes its lower edge; the last also its upper edge. When all
    values are equal the range is the value -0.5 to +0.5. Every group gets all
    ``bins`` rows; empty bins count 0.
    """
    v = F.col(value)
    rng = df.groupBy(*by).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    rng = rng.select(
        *by,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = (
        df.join(rng, by)
        .withColumn("bin", F.least(F.floor((v - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = rng.select(*by, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
    )
    return grid.join(binned, [*by, "bin"], "left").select(
        *by, "bin", "bin_low", "bin_high", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
