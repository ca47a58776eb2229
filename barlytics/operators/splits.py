"""Time-ordered splits of training rows and per-feature scaling.

Splits never shuffle: the holdout's test part is the latest fifth of the bar
times, shared by all symbols, so no symbol's future trains a model evaluated
on another symbol's past. Walk-forward folds follow each symbol's own row
positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.exprs import utc_date
from barlytics.operators.sequence import number_rows

HORIZON = 7


def complete_rows(features: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a label and every feature present."""
    cond = F.col("target").isNotNull()
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def holdout_day(per_day: list[tuple], test_size: float) -> tuple:
    """The day that holds the cutoff, and the cutoff's place among that day's times, newest first.

    ``per_day`` has each day with its number of distinct times.
    """
    total = sum(n for _, n in per_day)
    left = min(total, int(math.ceil(test_size * total)))
    for day, n in sorted(per_day, reverse=True):
        if left <= n:
            break
        left -= n
    return day, left


def holdout_cutoff(rows: DataFrame, test_size: float = 0.2):
    """The earliest bar time of the test part: the latest ceil(test_size * m) of m distinct times.

    Times are counted per day, and only those of the cutoff's day are ranked.
    """
    times = rows.select("ts").where("ts is not null").distinct().withColumn("day", utc_date("ts"))
    per_day = [(r["day"], r["count"]) for r in times.groupBy("day").count().collect()]
    if not per_day:
        return None
    day, place = holdout_day(per_day, test_size)
    newest = times.where(F.col("day") == F.lit(day)).orderBy(F.col("ts").desc()).limit(place)
    return newest.agg(F.min("ts")).first()[0]


def holdout_split(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """``split`` = 'test' for the latest distinct bar times, else 'train'."""
    cutoff = holdout_cutoff(rows, test_size)
    is_test = F.lit(False) if cutoff is None else F.col("ts") >= F.lit(cutoff)
    return rows.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def positions(rows: DataFrame, train_frac: float = 0.7) -> DataFrame:
    """Rows with ``position`` in their series, the series size ``n`` and ``t0 = floor(train_frac * n)``."""
    numbered = number_rows(rows, ["symbol"], name="position")
    sizes = numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    t0 = F.floor(F.col("n").cast("double") * F.lit(float(train_frac))).cast("long")
    return numbered.join(sizes, "symbol").withColumn("t0", t0)


def walk_forward_folds(rows: DataFrame, train_frac: float = 0.7, every: int = 30) -> DataFrame:
    """Decision rows of an expanding-window test, with fold number and training range.

    Per symbol over its n rows: ``t0 = floor(train_frac * n)`` in floating
    point; decision rows are positions ``t0 .. n - 8``; row ``i`` is in fold
    ``(i - t0) div every``, which trains on positions ``0 .. t0 + every*k - 1``.
    """
    j = positions(rows, train_frac)
    dec = j.filter((F.col("position") >= F.col("t0")) & (F.col("position") <= F.col("n") - 1 - HORIZON))
    dec = dec.withColumn("fold", F.floor((F.col("position") - F.col("t0")) / F.lit(every)).cast("int")).withColumn(
        "train_rows", F.col("t0") + F.lit(every) * F.col("fold")
    )
    ends = j.select(F.col("symbol").alias("_s"), F.col("position").alias("_end"), F.col("ts").alias("train_end_ts"))
    cond = (F.col("symbol") == F.col("_s")) & (F.col("_end") == F.col("train_rows") - 1)
    return dec.join(ends, cond).drop("_s", "_end")


def scaling_stats(train: DataFrame, columns: list[str]) -> list[tuple[str, float, float]]:
    """(feature, mean, scale) from ``train``: population deviation, 1 where it is 0.

    One global aggregate; the result has one entry per feature, so it is
    fetched to the driver and applied as literals.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = []
    for c in columns:
        mean, dev = row[f"m_{c}"], row[f"s_{c}"]
        scale = 1.0 if dev is None or dev == 0 else float(dev)
        out.append((c, float(mean) if mean is not None else 0.0, scale))
    return out


def standardized(df: DataFrame, stats: list[tuple[str, float, float]]) -> list[Column]:
    return [((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in stats]
