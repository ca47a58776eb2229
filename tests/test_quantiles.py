"""Running totals, and exact quantiles from them, against pandas, numpy and Spark's percentile."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from barlytics.operators.ranks import running_totals

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
NAMES = ["p0", "p25", "p50", "p75", "p90", "p100"]


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    # One hot group with many values on a coarse grid (many ties), spread values and outliers.
    for x in np.round(rng.normal(0, 3, 5000), 1):
        rows.append(("hot", float(x)))
    rows += [("hot", 1e6), ("hot", -1e6)]
    rows += [("small", float(x)) for x in rng.uniform(-1, 1, 37)]
    rows += [("single", 2.5)]
    rows += [("same", 4.0)] * 50
    rows += [("with_null", None), ("with_null", 1.0), ("with_null", 3.0)]
    rows += [("with_nan", float("nan")), ("with_nan", 1.0), ("with_nan", 2.0), ("with_nan", 5.0)]
    rows += [("only_null", None)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.fixture(params=[1, 3, 40])
def ranges(spark, request):
    """Cuts sorted tables into this many ranges, however small they are."""
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


def test_running_totals_match_a_plain_sum(spark, ranges):
    rng = np.random.default_rng(3)
    order = rng.permutation(900)
    rows = [(None if i % 3 == 0 else "ab"[i % 2], float(k), int(rng.integers(-5, 9))) for i, k in enumerate(order)]
    rows.append(("a", float("nan"), 2))
    got = running_totals(spark.createDataFrame(rows, "g string, k double, n long"), ["g"], ["k"], ["n"]).collect()
    assert len(got) == len(rows)
    for g in (None, "a", "b"):
        mine = sorted((r for r in got if r.g == g), key=lambda r: (np.isnan(r.k), r.k))
        assert [r.n_upto for r in mine] == list(np.cumsum([r.n for r in mine]))
        assert {r.n_all for r in mine} == {sum(r.n for r in mine)}
