"""Queries without an SQL statement, checked against brute-force computations on real tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gameform.operators import dashboard, evaluation, profiling
from gameform.plans import exploration, models
from gameform.plans.features import load_features


def _newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    a = np.hstack([np.ones((len(y), 1)), x])
    beta = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ beta))
        beta -= np.linalg.solve((a.T * (p * (1 - p))) @ a + pen, a.T @ (p - y) + pen @ beta)
    return beta


def test_every_feature_set_matches_newton_on_real_rows(spark, sf001):
    run = models.fit_models(spark, sf001)
    train = run.train.toPandas()
    test = run.test.toPandas()
    for m in run.models:
        feats = m.feature_set.features
        med = {f: np.median(train[f].dropna().astype(float)) for f in feats}
        filled = {f: train[f].astype(float).fillna(med[f]) for f in feats}
        mean = {f: filled[f].mean() for f in feats}
        sd = {f: filled[f].std(ddof=0) or 1.0 for f in feats}
        x = np.column_stack([(filled[f] - mean[f]) / sd[f] for f in feats])
        beta = _newton(x, train["win"].astype(float).values)
        got = np.array([m.intercept] + m.coefficients)
        assert np.allclose(got, beta, rtol=1e-4, atol=1e-6), m.feature_set.name
        xt = np.column_stack([(test[f].astype(float).fillna(med[f]) - mean[f]) / sd[f] for f in feats])
        want_prob = 1 / (1 + np.exp(-(beta[0] + xt @ beta[1:])))
        preds = models.predictions(run.test, m, run.prep).toPandas()
        assert np.allclose(preds["pred_prob"].values, want_prob, rtol=1e-4)


def test_dashboard_views_agree_with_predictions(spark, odd):
    run = models.fit_models(spark, odd)
    preds = run.best_predictions()
    marks = evaluation.prediction_correctness(preds)
    totals = {r["correctness"]: r for r in dashboard.correct_vs_incorrect(marks).collect()}
    assert sum(r["rows"] for r in totals.values()) == preds.count()
    assert totals.get("Correct") is None or totals["Correct"]["is_correct_sum"] == totals["Correct"]["rows"]
    per_team = dashboard.accuracy_by_team(marks).toPandas()
    overall = marks.agg(F.avg("is_correct")).first()[0]
    assert abs((per_team["accuracy"] * per_team["rows"]).sum() / per_team["rows"].sum() - overall) < 1e-12
    board = [r["model_name"] for r in dashboard.model_leaderboard(run.comparison(), {fs.name: fs.order for fs in run.feature_sets}).collect()]
    assert board == [r[0] for r in run.ranking()]
    kpi = dashboard.kpi_model_accuracy(run.comparison(), "win_pct_only").first()
    assert kpi["accuracy"] == dict((n, a) for n, _, a in run.ranking())["win_pct_only"]


def test_box_statistics_match_numpy(spark, sf001):
    rows = profiling.exploration_rows(load_features(spark, sf001))
    pdf = rows.select("win", *profiling.BOX_COLUMNS).toPandas()
    got = {(r["column"], r["outcome"]): r for r in exploration.box_stats(spark, sf001).collect()}
    outliers = exploration.box_outliers(spark, sf001).toPandas()
    for c in profiling.BOX_COLUMNS:
        for label, code in profiling.OUTCOMES:
            v = pdf.loc[pdf["win"] == code, c].astype(float).values
            r = got[(c, label)]
            q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            low, high = v[v >= lo_fence].min(), v[v <= hi_fence].max()
            assert r["n"] == len(v)
            assert np.allclose([r["q1"], r["median"], r["q3"]], [q1, med, q3], atol=1e-12)
            assert (r["whisker_low"], r["whisker_high"]) == (low, high)
            n_out = int(((v < low) | (v > high)).sum())
            assert r["outliers"] == n_out
            assert len(outliers[(outliers["column"] == c) & (outliers["outcome"] == label)]) == n_out


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark, sf001):
    pdf = load_features(spark, sf001).toPandas()
    for r in exploration.approx_summary_stats(spark, sf001).collect():
        v = np.sort(pdf[r["column"]].dropna().astype(float).values)
        n = len(v)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = np.nonzero(v == r[key])[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * n)) <= max(0.01 * n, 1)


def test_exploratory_report_writes_every_table(spark, odd):
    counts = {r["table_name"]: r["rows"] for r in exploration.exploratory_report(spark, odd).collect()}
    assert len(counts) == 17
    assert counts["correlation_matrix"] == 144
    assert counts["win_pct_bin_summary"] == 5
    assert counts["missingness_summary"] == 42
    empty = {name for name, n in counts.items() if n == 0}
    assert empty <= {"chart_box_outliers"}
