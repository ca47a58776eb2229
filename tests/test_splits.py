"""The holdout's cutoff on bars within days."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barlytics.operators.splits import holdout_cutoff, holdout_day


def test_only_the_day_of_the_cutoff_is_ranked():
    assert holdout_day([(1, 10), (3, 4), (2, 6)], 0.2) == (3, 4)
    assert holdout_day([(1, 10), (3, 4), (2, 6)], 0.25) == (2, 1)
    assert holdout_day([(1, 10), (3, 4), (2, 6)], 1.0) == (1, 10)


@pytest.mark.parametrize("test_size", [0.01, 0.2, 1.0])
def test_cutoff_equals_the_rank_over_all_times(spark, test_size):
    rows = spark.range(300).select(F.timestamp_seconds(F.col("id") % 150 * 7000 - 90_000).alias("ts"))
    times = sorted({r.ts for r in rows.collect()}, reverse=True)
    assert holdout_cutoff(rows, test_size) == times[math.ceil(test_size * len(times)) - 1]
    assert holdout_cutoff(rows.limit(0), test_size) is None
