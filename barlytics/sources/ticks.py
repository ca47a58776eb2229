"""Validation and de-duplication of raw trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import normalize_symbol

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "side", "venue", "received_at"]


def clean_ticks(raw: DataFrame) -> DataFrame:
    """One row per kept print.

    A print is kept when its price is positive and its size is present and
    positive. Repeated ``tick_id`` rows are identical re-deliveries, so the
    filter runs first (it is per row) and ``dropDuplicates`` collapses the
    repeats; the shuffle is keyed by ``tick_id``, which spreads a hot symbol
    over all reducers.
    """
    size = F.col("size")
    kept = raw.filter(
        (F.col("price") > 0) & ~F.isnan("price") & size.isNotNull() & ~F.isnan(size) & (size > 0)
    ).withColumn("symbol", normalize_symbol("symbol"))
    return kept.dropDuplicates(["tick_id"]).select(*TICK_COLUMNS)
