"""Model fitting against an independent Newton solver, and the evaluation metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gameform.operators import evaluation
from gameform.operators.modeling import FeatureSet, fit_logistic, fit_preprocessing, predictions


def newton_logistic(x: np.ndarray, y: np.ndarray, C: float = 1.0, iters: int = 50) -> np.ndarray:
    """Minimise C * sum(logloss) + 0.5 * |w|^2 (intercept unpenalised) by Newton steps."""
    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = C * a.T @ (p - y) + pen @ beta
        hess = C * (a.T * (p * (1 - p))) @ a + pen
        beta = beta - np.linalg.solve(hess, grad)
    return beta


def _made_up_rows(n=200, seed=1):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 2, size=n).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * x1 - 0.4 * x2 + 0.1)))).astype(int)
    x1_missing = x1.copy()
    x1_missing[::17] = np.nan
    return x1_missing, x2, y


def test_scaling_uses_population_deviation_and_constant_gets_one(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, c double")
    prep = fit_preprocessing(df, ["a", "c"])
    assert prep.means["a"] == 4.0 and math.isclose(prep.scales["a"], 3.535534, rel_tol=1e-6)
    assert prep.scales["c"] == 1.0


def test_medians_interpolate_and_fill_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "a double")
    prep = fit_preprocessing(df, ["a"])
    assert prep.medians["a"] == 2.5
    assert prep.n_train == 5


def test_feature_without_training_values_fails_by_name(spark):
    df = spark.createDataFrame([(None,), (None,)], "lonely double")
    with pytest.raises(ValueError, match="lonely"):
        fit_preprocessing(df, ["lonely"])


def test_fit_matches_newton_solution(spark):
    x1, x2, y = _made_up_rows()
    rows = [(None if np.isnan(a) else float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, win int")
    prep = fit_preprocessing(df, ["x1", "x2"])
    model = fit_logistic(df, FeatureSet("m", 1, ["x1", "x2"]), prep)

    med = np.nanmedian(x1)
    filled = np.where(np.isnan(x1), med, x1)
    design = np.column_stack([(filled - filled.mean()) / filled.std(), (x2 - x2.mean()) / x2.std()])
    beta = newton_logistic(design, y)
    assert math.isclose(model.intercept, beta[0], rel_tol=1e-4, abs_tol=1e-6)
    for got, want in zip(model.coefficients, beta[1:]):
        assert math.isclose(got, want, rel_tol=1e-4, abs_tol=1e-6)


def test_mirrored_rows_put_zero_differential_on_the_boundary(spark):
    rows = []
    for i in range(40):
        d = (i % 5 - 2) / 3
        win = 1 if d > 0 or (d == 0 and i % 2 == 0) else 0
        rows += [(d, win), (-d, 1 - win)]
    df = spark.createDataFrame(rows, "d double, win int")
    prep = fit_preprocessing(df, ["d"])
    model = fit_logistic(df, FeatureSet("m", 1, ["d"]), prep)
    assert abs(model.intercept) < 1e-6
    test = spark.createDataFrame([(0.0, 1)], "d double, win int")
    row = predictions(test, model, prep).first()
    assert abs(row["pred_prob"] - 0.5) < 1e-6 and row["pred_win"] == 0


def test_test_rows_never_change_the_fit(spark):
    x1, x2, y = _made_up_rows(seed=4)
    rows = [(None if np.isnan(a) else float(a), float(b), int(c), 2024) for a, b, c in zip(x1, x2, y)]
    extra = [(50.0, 1.0, 1, 2025), (-50.0, 0.0, 0, 2025)]
    all_rows = spark.createDataFrame(rows + extra, "x1 double, x2 double, win int, season int")
    only_train = spark.createDataFrame(rows, "x1 double, x2 double, win int, season int")
    fs = FeatureSet("m", 1, ["x1", "x2"])
    a = fit_logistic(all_rows.filter("season = 2024"), fs, fit_preprocessing(all_rows.filter("season = 2024"), fs.features))
    b = fit_logistic(only_train, fs, fit_preprocessing(only_train, fs.features))
    assert a.coefficients == b.coefficients and a.intercept == b.intercept


def test_confusion_and_report_with_a_constant_prediction(spark):
    preds = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0), (None, 1)], "win int, pred_win int")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 2, (1, 1): 0}
    report = {r["label"]: r for r in evaluation.classification_report(evaluation.confusion_matrix(preds)).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["recall"] == 0.0 and report["1"]["f1"] == 0.0
    assert math.isclose(report["macro avg"]["f1"], 1 / 3)
    assert report["accuracy"]["precision"] == 0.5 and report["accuracy"]["support"] == 4
    assert math.isclose(report["0"]["f1"], 2 / 3) and report["0"]["support"] == 2


def test_rules_calibration_and_correctness(spark):
    rows = [(1, 1, 0.4, 1, 0.9), (0, 0, -0.2, 0, 0.1), (1, 0, 0.0, 0, 1.0), (None, 1, 0.3, 1, 0.55)]
    df = spark.createDataFrame(rows, "win int, is_home int, win_pct_diff_3 double, pred_win int, pred_prob double")
    rules = {r["rule"]: (r["accuracy"], r["rows"]) for r in evaluation.rule_baselines(df).collect()}
    assert rules["home"] == (2 / 3, 3) and rules["form"] == (2 / 3, 3)
    bands = {r["band"]: r for r in evaluation.calibration_table(df).collect()}
    assert len(bands) == 10 and bands[10]["rows"] == 2 and bands[2]["rows"] == 1 and bands[5]["mean_prob"] is None
    ids = df.withColumns({"game_id": df.win_pct_diff_3.cast("string"), "team": df.is_home.cast("string")})
    marks = [r["correctness"] for r in evaluation.prediction_correctness(ids).collect()]
    assert marks == ["Correct", "Correct", "Incorrect", "Incorrect"]
