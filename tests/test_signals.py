"""Signal evaluation and forecast jobs against reference SQL, plus worked examples."""

from __future__ import annotations

import pytest
from tests.conftest import assert_frames_match, check_against_sql
from barlytics.operators import metrics as mt
from barlytics.plans import signals as S
from barlytics.plans import signals_sql as Q

CASES = [
    (S.score_signals, Q.SCORE_SIGNALS_SQL, ["model", "symbol", "ts"]),
    (S.classification_metrics, Q.CLASSIFICATION_METRICS_SQL, ["model"]),
    (S.roc_auc, Q.ROC_AUC_SQL, ["model"]),
    (S.confusion_matrix, Q.CONFUSION_MATRIX_SQL, ["model", "target", "prediction"]),
    (S.accuracy_by_confidence, Q.ACCURACY_BY_CONFIDENCE_SQL, ["model", "bin"]),
    (S.best_model, Q.BEST_MODEL_SQL, ["model"]),
    (S.latest_signal, Q.LATEST_SIGNAL_SQL, ["model", "symbol"]),
    (S.analog_mean, Q.ANALOG_MEAN_SQL, ["model", "symbol", "ts"]),
    (S.residuals, Q.RESIDUALS_SQL, ["model", "symbol", "ts"]),
    (S.regression_metrics, Q.REGRESSION_METRICS_SQL, ["model"]),
    (S.analog_stats, Q.ANALOG_STATS_SQL, ["model", "symbol"]),
    (S.analog_fallback, Q.ANALOG_FALLBACK_SQL, ["model", "symbol", "target"]),
    (S.model_symbol_leaderboard, Q.MODEL_SYMBOL_LEADERBOARD_SQL, ["model", "symbol"]),
    (S.classification_report, Q.CLASSIFICATION_REPORT_SQL, ["model", "label"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    check_against_sql(job(spark, sf001), sql, sf001, keys, rtol=1e-8, atol=1e-8)


@pytest.mark.parametrize("job,sql,keys", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_odd_tables(spark, odd, job, sql, keys):
    check_against_sql(job(spark, odd), sql, odd, keys, rtol=1e-8, atol=1e-8)


def test_leaderboard_on_odd_tables(spark, odd):
    check_against_sql(S.model_symbol_leaderboard(spark, odd), Q.MODEL_SYMBOL_LEADERBOARD_SQL, odd, ["model", "symbol"],
                      rtol=1e-8, atol=1e-8)


def test_roc_auc_approx_within_tolerance(spark, sf001):
    labelled = S.scored_signals(spark, sf001).filter("target IS NOT NULL")
    exact = mt.roc_auc(labelled, ["model", "symbol"]).toPandas().set_index(["model", "symbol"])
    approx = S.roc_auc_approx(spark, sf001).toPandas().set_index(["model", "symbol"])
    assert len(exact) == len(approx)
    j = exact.join(approx, rsuffix="_a")
    assert (j.positives == j.positives_a).all() and (j.negatives == j.negatives_a).all()
    both = j.roc_auc.notna()
    assert (j.roc_auc_a.notna() == both).all()
    assert ((j.roc_auc - j.roc_auc_a).abs()[both] <= 0.01).all()


def test_metrics_worked_example(spark):
    # Made-up scores: (p_up, target) pairs with a tie at 0.6.
    rows = [(0.9, 1), (0.8, 0), (0.6, 1), (0.6, 0), (0.4, 1), (0.2, 0)]
    df = spark.createDataFrame([("m", p, t, int(p > 0.5)) for p, t in rows], "model string, p_up double, target int, prediction int")
    cm = {(r.target, r.prediction): r.rows for r in mt.confusion_matrix(df, ["model"]).collect()}
    assert cm == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 1}
    m = mt.classification_metrics(df, ["model"]).first()
    assert m.accuracy == pytest.approx(0.5) and m.precision == pytest.approx(0.5)
    assert m.recall == pytest.approx(2 / 3) and m.f1_score == pytest.approx(4 / 7)
    assert mt.roc_auc(df, ["model"]).first().roc_auc == pytest.approx(5.5 / 9)
    bins = mt.accuracy_by_confidence(df, ["model"]).orderBy("bin").collect()
    assert [b.rows for b in bins] == [0, 2, 0, 1, 1]
    assert [b.accuracy for b in bins] == [0, 50, 0, 0, 100]


def test_roc_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 0.7, 1, 1), ("m", 0.2, 1, 0)], "model string, p_up double, target int, prediction int")
    r = mt.roc_auc(df, ["model"]).first()
    assert r.roc_auc is None and r.positives == 2 and r.negatives == 0


def test_forecast_uses_fallback_without_analogs(spark, sf001):
    fc = S.next_week_forecast(spark, sf001)
    stats = S.analog_stats(spark, sf001)
    j = fc.join(stats, ["model", "symbol"]).toPandas()
    with_analogs = j[j.analogs > 0]
    assert ((with_analogs.expected_change_pct - with_analogs.mean_change).abs() < 1e-9).all()
    assert (j.prediction.isin(["INCREASE", "DECREASE"])).all()
    assert ((j.probability_increase + j.probability_decrease - 100).abs() < 1e-9).all()


def test_fallback_stats_zero_when_class_absent(spark):
    df = spark.createDataFrame([("m", "X", 1, 2.0), ("m", "X", 1, 4.0)], "model string, symbol string, target int, price_change_pct double")
    rows = {r.target: r for r in S.fallback_stats(df).collect()}
    assert rows[0].rows == 0 and rows[0].mean_change == 0.0 and rows[0].std_change == 0.0
    assert rows[1].rows == 2 and rows[1].median_change == pytest.approx(3.0)


def test_best_model_ties_follow_model_order(spark):
    df = spark.createDataFrame(
        [("logistic_regression", 0.8), ("gradient_boosting", 0.8), ("zeta", 0.8), ("random_forest", None)],
        "model string, roc_auc double",
    )
    assert S.choose_best(df).first().model == "gradient_boosting"


def test_classification_report_rows(spark, sf001):
    rep = S.classification_report(spark, sf001).toPandas()
    assert set(rep.label) == {"Decrease", "Increase", "accuracy", "macro avg", "weighted avg"}
    cm = S.classification_metrics(spark, sf001).toPandas().set_index("model")
    acc = rep[rep.label == "accuracy"].set_index("model")
    assert ((acc.f1 - cm.accuracy).abs() < 1e-12).all()
    inc = rep[rep.label == "Increase"].set_index("model")
    assert ((inc.precision - cm.precision).abs() < 1e-12).all()
    assert_frames_match(inc[["recall"]].reset_index(), cm[["recall"]].reset_index(), ["model"])


def test_change_quartiles_approx_ranks(spark, sf001):
    import numpy as np

    approx_q = S.change_quartiles_approx(spark, sf001).toPandas()
    labelled = S.scored_signals(spark, sf001).filter("target IS NOT NULL").toPandas()
    for _, r in approx_q.iterrows():
        v = np.sort(labelled[(labelled.model == r.model) & (labelled.symbol == r.symbol) & (labelled.target == r.target)].price_change_pct.to_numpy())
        assert len(v) == r.rows
        slack = max(1, 0.01 * r.rows)
        for p, got in [(0.25, r.q25), (0.5, r["median"]), (0.75, r.q75)]:
            ranks = np.flatnonzero(v == got)
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * (r.rows - 1))) <= slack


def test_roc_auc_of_crowded_scores(spark):
    # Made-up scores of which nearly all lie within a millionth of 0.5.
    import numpy as np

    rng = np.random.default_rng(5)
    target = rng.integers(0, 2, 3000)
    p = 0.5 + 1e-6 * np.round(rng.normal(0.3 * target, 1), 2)
    df = spark.createDataFrame([("m", float(x), int(t)) for x, t in zip(p, target)], "model string, p_up double, target int")
    up, down = p[target == 1][:, None], p[target == 0][None, :]
    assert mt.roc_auc(df, ["model"]).first().roc_auc == pytest.approx(((up > down) + 0.5 * (up == down)).mean(), rel=1e-12)
