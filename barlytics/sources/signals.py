"""Validation of model signals against the clean bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import missing, normalize_symbol

SIGNAL_COLUMNS = ["model", "symbol", "ts", "signal_id", "p_up", "issued_at"]


def signal_violation() -> Column:
    """Why a signal is unusable on its own, or NULL."""
    p = F.col("p_up")
    return F.when(missing(p), F.lit("missing_probability")).when((p < 0) | (p > 1), F.lit("probability_out_of_range"))


def _checked(raw: DataFrame, clean_bars: DataFrame) -> DataFrame:
    bar_keys = clean_bars.select("symbol", "ts").withColumn("_bar", F.lit(True))
    return (
        raw.withColumn("symbol", normalize_symbol("symbol"))
        .join(bar_keys, ["symbol", "ts"], "left")
        .withColumn(
            "reason",
            F.coalesce(signal_violation(), F.when(F.col("_bar").isNull(), F.lit("no_clean_bar"))),
        )
        .drop("_bar")
    )


def clean_signals(raw: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Latest valid issue per (model, symbol, ts); ties go to the larger ``signal_id``.

    Only the bar keys take part in the join, and the bar side is aggregated by
    (symbol, ts) already, so the semi-join shuffles two narrow inputs.
    """
    bar_keys = clean_bars.select("symbol", "ts")
    valid = (
        raw.withColumn("symbol", normalize_symbol("symbol"))
        .filter(signal_violation().isNull())
        .join(bar_keys, ["symbol", "ts"], "left_semi")
    )
    payload = F.struct("signal_id", "p_up", "issued_at")
    return (
        valid.groupBy("model", "symbol", "ts")
        .agg(F.max_by(payload, F.struct("issued_at", "signal_id")).alias("s"))
        .select("model", "symbol", "ts", "s.signal_id", "s.p_up", "s.issued_at")
    )


def quarantine_signals(raw: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Every distinct unusable signal with its reason."""
    return (
        _checked(raw, clean_bars)
        .filter(F.col("reason").isNotNull())
        .select(*SIGNAL_COLUMNS, "reason")
        .dropDuplicates(["signal_id"])
    )
