"""Daily bars checked against the trade prints of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import utc_date

#: Percent by which a print may lie outside its day's range before it counts as stray.
TOLERANCE_PCT = 0.1


def reconcile(bars: DataFrame, prints: DataFrame, tolerance: float = TOLERANCE_PCT) -> DataFrame:
    """One row per symbol and UTC date with a bar or a print, from the first to the last date of any print.

    ``status`` is ``no_bar``, ``no_prints``, ``stray`` if any print lies more than ``tolerance`` percent above the day's high or
    below its low, else ``consistent``. Of several bars on one date the latest counts. Without prints there are no rows.

    Prints are first counted per price, so the busiest symbol of a busy day takes one row per price level to the join.
    """
    levels = prints.groupBy("symbol", utc_date("ts").alias("date"), "price").agg(F.count(F.lit(1)).alias("n"))
    span = prints.agg(F.min(utc_date("ts")).alias("first"), F.max(utc_date("ts")).alias("last")).first()
    dated = bars.withColumn("date", utc_date("ts")).where(F.col("date").between(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")))
    days = dated.groupBy("symbol", "date").agg(F.max_by(F.struct("low", "high"), "ts").alias("bar"))

    price, low, high = F.col("price"), F.col("bar.low"), F.col("bar.high")
    outside = F.when(price > high, 100 * (price - high) / high).when(price < low, 100 * (low - price) / low).when(price.isNotNull() & high.isNotNull(), 0.0)
    compared = levels.join(days, ["symbol", "date"], "full").withColumn("outside", outside)
    found = compared.groupBy("symbol", "date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("prints"),
        F.sum(F.when(F.col("outside") > tolerance, F.col("n")).otherwise(0)).alias("stray"),
        F.max("outside").alias("max_deviation_pct"),
        F.max(F.col("bar").isNotNull()).alias("has_bar"),
    )
    status = F.when(~F.col("has_bar"), "no_bar").when(F.col("prints") == 0, "no_prints").when(F.col("stray") > 0, "stray").otherwise("consistent")
    stray = F.when(F.col("has_bar"), F.col("stray")).alias("stray_prints")
    return found.select("symbol", "date", "prints", stray, "max_deviation_pct", status.alias("status"))
