"""Splits, scaling and classifiers: time order, no leakage, and learning a planted signal."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlytics.operators import metrics as mt
from barlytics.operators import splits as sp
from barlytics.plans import models as M


def synthetic(spark, n, planted, seed):
    # Made-up feature rows: with a planted signal the label follows one feature.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(M.FEATURES)))
    if planted:
        y = (x[:, 0] + 0.5 * rng.normal(size=n) > 0).astype(int)
    else:
        y = rng.integers(0, 2, n)
    import datetime as dt

    start = dt.datetime(2000, 1, 1)
    rows = [("S%d" % (i % 3), start + dt.timedelta(days=i // 3), int(y[i]), *map(float, x[i])) for i in range(n)]
    cols = "symbol string, ts timestamp, target int, " + ", ".join(f"{c} double" for c in M.FEATURES)
    return spark.createDataFrame(rows, cols)


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest"])
def test_learns_planted_signal_not_noise(spark, name):
    for planted, lo, hi in [(True, 0.75, 1.0), (False, 0.35, 0.65)]:
        df = sp.holdout_split(synthetic(spark, 3000, planted, 11))
        train, test = df.filter("split = 'train'"), df.filter("split = 'test'")
        _, scores, _ = M.fit_and_score(train, test, M.CANDIDATES[name])
        auc = mt.roc_auc(scores, ["model"]).first().roc_auc
        assert lo <= auc <= hi, (name, planted, auc)
        s = scores.toPandas()
        assert ((s.p_up >= 0) & (s.p_up <= 1)).all()
        assert (s.prediction == (s.p_up > 0.5).astype(int)).all()


def test_holdout_is_time_ordered(spark):
    df = sp.holdout_split(synthetic(spark, 900, False, 3)).toPandas()
    train, test = df[df.split == "train"], df[df.split == "test"]
    assert train.ts.max() < test.ts.min()
    m = df.ts.nunique()
    assert test.ts.nunique() == math.ceil(0.2 * m)


def test_scaling_uses_train_rows_only(spark):
    df = sp.holdout_split(synthetic(spark, 600, False, 5))
    train = df.filter("split = 'train'")
    stats = dict((c, (m, s)) for c, m, s in sp.scaling_stats(train, M.FEATURES))
    p = train.toPandas()
    c = M.FEATURES[0]
    assert stats[c][0] == pytest.approx(p[c].mean())
    assert stats[c][1] == pytest.approx(p[c].std(ddof=0))


def test_walk_forward_folds_never_train_on_their_rows(spark, sf001):
    f = M.walk_forward_folds(spark, sf001).toPandas()
    assert (f.train_rows <= f.position).all()
    assert (f.train_end_ts < f.ts).all()
    first = f.groupby("symbol").position.min()
    assert ((f.position - f.symbol.map(first)) // 30 == f.fold).all()


def test_walk_forward_scores_every_decision_row_once(spark):
    rows = synthetic(spark, 1200, True, 21).persist()
    folds = sp.walk_forward_folds(rows, every=30).toPandas()
    scores = M.walk_forward(rows, "logistic_regression", every=30, parallel=3).toPandas()
    assert len(scores) == len(folds)
    merged = scores.merge(folds[["symbol", "ts", "fold"]], on=["symbol", "ts"], suffixes=("", "_f"))
    assert len(merged) == len(folds) and (merged.fold == merged.fold_f).all()
    assert ((scores.p_up >= 0) & (scores.p_up <= 1)).all()


def test_walk_forward_runs_no_more_fits_than_fill_the_cores():
    assert [M.parallel_fits(rows, 12) for rows in (0, 50_000, 500_000, 10**8)] == [12, 12, 2, 1]


def test_a_fit_on_many_rows_has_no_more_tasks_than_keep_the_cores_busy():
    assert [M.fit_tasks(rows, 12) for rows in (0, 50_000, 500_000, 10**8)] == [1, 1, 10, 24]


def test_folds_of_a_walk_forward_run_side_by_side_with_few_tasks_each(spark, monkeypatch):
    assert [M.parallel_fits(rows, 12, M.ROWS_PER_FOLD_TASK) for rows in (0, 500_000, 10**8)] == [12, 6, 1]
    assert [M.fit_tasks(rows, 12, M.ROWS_PER_FOLD_TASK) for rows in (0, 500_000, 10**8)] == [1, 2, 24]
    asked, tasks = [], M.fit_tasks
    monkeypatch.setattr(M, "fit_tasks", lambda *a: asked.append(a[2]) or tasks(*a))
    M.walk_forward(synthetic(spark, 300, True, 9), "logistic_regression")
    assert asked and set(asked) == {M.ROWS_PER_FOLD_TASK}


def test_candidates_share_one_copy_of_the_scaled_rows(spark, monkeypatch):
    learned, stats = [], sp.scaling_stats
    monkeypatch.setattr(sp, "scaling_stats", lambda *a: learned.append(a) or stats(*a))
    df = sp.holdout_split(synthetic(spark, 300, True, 7))
    names = ["logistic_regression", "random_forest"]
    metrics, scores, models, _ = M.compare(df.where("split = 'train'"), df.where("split = 'test'"), names)
    assert len(learned) == 1 and list(models) == names
    assert {r["model"]: r["count"] for r in scores.groupBy("model").count().collect()} == dict.fromkeys(names, 60)


@pytest.mark.parametrize("job", [M.holdout_split, M.walk_forward_folds])
def test_splits_keep_no_features(spark, sf001, job):
    kept = job(spark, sf001)._jdf.queryExecution().withCachedData().toString()
    assert "InMemoryRelation [symbol" in kept and "sma_200" not in kept.split("InMemoryRelation")[1].split("]")[0]
