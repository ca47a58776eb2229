"""Prices adjusted for the dividends paid after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators.sequence import CHUNK_ROWS, number_rows, segment


def dividend_factors(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``bars`` with ``factor``: the product over all later ex-dividend bars of 1 - dividend / previous close.

    A dividend counts if it is above zero and below the close before it. Each series is cut into chunks. Products
    run from a chunk's newest bar backwards, and the product of all later chunks is carried in, so the result
    does not depend on where the cuts are but for rounding, and never falls from one bar to the next.
    """
    parts = segment(number_rows(bars, ["symbol"]), back=1, chunk_rows=chunk_rows)
    before = F.lag("close").over(Window.partitionBy("symbol", "chunk").orderBy("seq"))
    ratio = F.when((F.col("dividends") > 0) & (F.col("dividends") < F.col("_before")), 1 - F.col("dividends") / F.col("_before"))
    rows = parts.withColumn("_before", before).where("own").withColumn("_ratio", F.coalesce(ratio, F.lit(1.0)))
    backwards = Window.partitionBy("symbol", "chunk").orderBy(F.desc("seq"))
    through = F.product("_ratio").over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_through", through).withColumn("_later", F.coalesce(F.lag("_through").over(backwards), F.lit(1.0)))
    chunks = rows.groupBy("symbol", "chunk").agg(F.min_by("_through", "seq").alias("_all"))
    newer = Window.partitionBy("symbol").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("symbol", "chunk", F.coalesce(F.product("_all").over(newer), F.lit(1.0)).alias("_carried"))
    rows = rows.join(carried, ["symbol", "chunk"]).withColumn("factor", F.col("_later") * F.col("_carried"))
    return rows.select(*bars.columns, "factor")
