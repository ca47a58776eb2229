"""Running totals over sorted groups of any size.

Ranks, quantiles and the area under a ROC curve all ask how much of a group lies below a value. A plain window answers that by
sorting each group in one task. Here the groups are cut into ranges first, and the totals of earlier ranges are added to each range.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.sources.sinks import write_new


def running_totals(rows: DataFrame, group: list[str], order: list[str], columns: list[str], combine: bool = False) -> DataFrame:
    """``rows`` with ``<c>_upto`` and ``<c>_all`` for each of ``columns``.

    The first is the sum of ``c`` over the group's rows up to and including this one in ``order``, the second the sum over
    the whole group. ``order`` must be unique within a group: equal rows can't be divided among tasks, so count them
    first. With ``combine`` that is done here, after the cut, where it moves no rows again; it suits values that seldom repeat,
    since all rows of one value meet in one task. NULL is a group of its own and sorts first; NaN sorts last.

    The ranges come from a sample, which would differ in a second run. So the cut rows are written to shared storage once.
    Only a group that lies in several ranges needs totals from elsewhere. There are at most twice as many of its parts as ranges,
    so they go to every task and the rows stay where they are.
    """
    ranged = rows.repartitionByRange(*group, *order)
    if combine:
        ranged = ranged.groupBy(*group, *order).agg(*[F.sum(c).alias(c) for c in columns])
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    part = Window.partitionBy("_range", *group).orderBy(*order)
    upto_here = part.rowsBetween(Window.unboundedPreceding, 0)
    all_here = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = [F.sum(c).over(w).alias(f"_{c}_{name}") for c in columns for name, w in (("within", upto_here), ("here", all_here))]
    ranged = write_new(rows.sparkSession, ranged.select("*", *within), "ranges")

    keys = {c: f"_of_{c}" for c in ["_range", *group]}
    sums = ranged.groupBy(*[F.col(c).alias(k) for c, k in keys.items()]).agg(*[F.sum(c).alias(f"_{c}_sum") for c in columns])
    whole = Window.partitionBy(*[keys[c] for c in group])
    earlier = whole.orderBy(keys["_range"]).rowsBetween(Window.unboundedPreceding, -1)
    cut = sums.select(
        *keys.values(),
        F.count(F.lit(1)).over(whole).alias("_parts"),
        *[F.sum(f"_{c}_sum").over(earlier).alias(f"_{c}_before") for c in columns],
        *[F.sum(f"_{c}_sum").over(whole).alias(f"_{c}_total") for c in columns],
    ).where("_parts > 1")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()])
    upto = [(F.col(f"_{c}_within") + F.coalesce(f"_{c}_before", F.lit(0))).alias(f"{c}_upto") for c in columns]
    totals = [F.coalesce(f"_{c}_total", f"_{c}_here").alias(f"{c}_all") for c in columns]
    return ranged.join(F.broadcast(cut), same, "left").select(*rows.columns, *upto, *totals)
