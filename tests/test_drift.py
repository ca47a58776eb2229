"""Feature drift: worked by hand, and against a search of all values."""

from __future__ import annotations

import numpy as np
import pytest
from barlytics.plans import models as M


def test_job_matches_a_search_of_all_values(spark, sf001):
    rows = M.sp.holdout_split(M.clean_rows(spark, sf001)).select("symbol", "split", *M.FEATURES).toPandas()
    parts = {key: part for key, part in rows.groupby(["symbol", "split"])}
    both = [s for s in rows.symbol.unique() if (s, "train") in parts and (s, "test") in parts]
    got = M.feature_drift(spark, sf001).collect()
    assert {(r.symbol, r.feature) for r in got} == {(s, f) for s in both for f in M.FEATURES}
    for r in got:
        a, b = (np.sort(parts[r.symbol, split][r.feature].to_numpy(dtype=float)) for split in ("train", "test"))
        x = np.concatenate([a, b])
        gaps = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b))
        assert (r.train_rows, r.test_rows) == (len(a), len(b)) and r.distance == pytest.approx(gaps.max(), abs=1e-12)
        assert r.train_mean == pytest.approx(a.mean(), rel=1e-9, abs=1e-9) and r.test_mean == pytest.approx(b.mean(), rel=1e-9, abs=1e-9)


def test_jobs_over_clean_rows_agree(spark, sf001):
    rows = M.clean_feature_rows(spark, sf001).toPandas()
    balance = M.class_balance(spark, sf001).toPandas().set_index("symbol").sort_index()
    groups = rows.groupby("symbol").target
    assert (balance.rows == groups.size()).all() and (balance.positives == groups.sum()).all()
    np.testing.assert_allclose(balance.pct_positive, 100 * groups.mean())
    parts = M.split_summary(spark, sf001).toPandas().set_index("split")
    assert parts.rows.sum() == len(rows) and parts.last_ts["train"] < parts.first_ts["test"]
