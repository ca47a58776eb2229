"""Composite scores on hand-worked rows: each condition alone, all, none, equal sides and NULL sides."""

from __future__ import annotations

import pytest

from barlytics.operators import composites

CASES = [
    (
        composites.trend_strength,
        "close double, sma_7 double, sma_21 double, sma_50 double, macd_diff double",
        [
            ((11.0, 10.5, 10.0, 9.0, 0.1), 4),
            ((11.0, 9.0, 10.0, 12.0, -0.1), 1),
            ((9.0, 10.5, 10.0, 12.0, 0.0), 1),
            ((10.0, 10.0, 10.0, 10.0, 0.0), 0),
            ((11.0, 10.5, 10.0, None, None), 2),
            ((11.0, None, None, None, None), 0),
        ],
    ),
    (
        composites.momentum_score,
        "rsi double, stoch_k double, roc_7 double, williams_r double",
        [
            ((70.0, 80.0, 1.5, -20.0), 4),
            ((50.0, 50.0, 0.0, -50.0), 0),
            ((50.1, 20.0, -1.0, -80.0), 1),
            ((None, 80.0, None, -20.0), 2),
            ((None, None, None, None), 0),
        ],
    ),
    (
        composites.volatility_score,
        "bb_width double, bb_width_mean_20 double, atr double, atr_mean_14 double",
        [
            ((5.0, 4.0, 2.0, 1.0), 2),
            ((4.0, 4.0, 2.0, 1.0), 1),
            ((5.0, None, 1.0, 2.0), 0),
            ((None, 4.0, 2.0, None), 0),
        ],
    ),
]


@pytest.mark.parametrize("score, schema, rows", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_counts_the_conditions_that_hold(spark, score, schema, rows):
    df = spark.createDataFrame([(i, *values) for i, (values, _) in enumerate(rows)], f"id int, {schema}")
    got = score(df).orderBy("id").toPandas()[score.__name__].tolist()
    assert got == [expected for _, expected in rows]
