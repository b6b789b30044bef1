"""Model job: fit every feature set on 2024, score 2025, rank, report.

:func:`fit_models` builds the model rows once (feature rows with full
rolling history), materialises them as a table in the shared folder (cutting
their lineage), fits the preprocessing and one logistic model per feature
set, and keeps only fitted numbers on the driver. The query functions below are views
of one such run.

The best model is chosen on the test season, so its reported accuracy is
optimistic; that is deliberate and matches how the comparison is reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators import dashboard, evaluation
from gameform.operators.modeling import (
    FeatureSet,
    FittedModel,
    Preprocessing,
    accuracy_by_model,
    all_predictions,
    feature_sets_from,
    fit_logistic,
    fit_preprocessing,
    model_rows,
    predictions,
    test_rows,
    training_rows,
)
from gameform.plans.features import load_features
from gameform.schemas import MODEL_REQUIRED
from gameform.session import checkpoint, join_path, run_dir
from gameform.sources.raw import read_feature_sets
from gameform.sources.sinks import parquet_sink

KEY_COLUMNS = ["season", "week", "game_id", "team", "opponent", "win", "is_home"]


@dataclass
class ModelRun:
    spark: SparkSession
    feature_sets: list[FeatureSet]
    prep: Preprocessing
    models: list[FittedModel]
    rows: DataFrame
    train: DataFrame
    test: DataFrame
    _ranking: list | None = field(default=None, repr=False)

    def model(self, name: str) -> FittedModel:
        return next(m for m in self.models if m.feature_set.name == name)

    def ranking(self) -> list:
        """(model_name, n_features, accuracy) rows, best first; one aggregate over the test rows."""
        if self._ranking is None:
            meta = self.spark.createDataFrame(
                [(fs.name, len(fs.features), fs.order) for fs in self.feature_sets],
                "model_name string, n_features int, set_order int",
            )
            long = all_predictions(self.test, self.models, self.prep, ["win"])
            acc = accuracy_by_model(long)
            ranked = meta.join(acc, "model_name", "left").orderBy(
                F.col("accuracy").desc_nulls_last(), F.col("set_order").asc(), F.col("model_name").asc()
            )
            self._ranking = [tuple(r) for r in ranked.select("model_name", "n_features", "accuracy").collect()]
        return self._ranking

    def comparison(self) -> DataFrame:
        """model_name, n_features, accuracy on labelled test rows; best first, ties by set order."""
        rows = [(name, n, acc, i) for i, (name, n, acc) in enumerate(self.ranking())]
        df = self.spark.createDataFrame(rows, "model_name string, n_features int, accuracy double, _rank int")
        return df.orderBy("_rank").drop("_rank")

    def best(self) -> tuple[FittedModel, float | None]:
        name, _, acc = self.ranking()[0]
        return self.model(name), acc

    def best_predictions(self) -> DataFrame:
        best, _ = self.best()
        out = predictions(self.test, best, self.prep)
        return out.select(
            "season",
            "week",
            "game_id",
            "team",
            "opponent",
            "win",
            "pred_win",
            "pred_prob",
            F.lit(best.feature_set.name).alias("model_name"),
        )

    def coefficient_table(self) -> DataFrame:
        """Best model's (feature, coefficient, position) rows."""
        best, _ = self.best()
        rows = [(f, w, i) for i, (f, w) in enumerate(zip(best.feature_set.features, best.coefficients), start=1)]
        return self.spark.createDataFrame(rows, "feature string, coefficient double, position int")

    def coefficients(self) -> DataFrame:
        """Best model's weights on standardised inputs, largest first, ties by position."""
        df = self.coefficient_table()
        return df.orderBy(F.col("coefficient").desc(), F.col("position").asc()).select("feature", "coefficient")


def model_inputs(spark: SparkSession, source_dir: str) -> tuple[list[FeatureSet], list[str], DataFrame]:
    """Feature sets, their distinct inputs, and the model rows materialised once."""
    sets = feature_sets_from(read_feature_sets(spark, source_dir))
    used = list(dict.fromkeys(f for fs in sets for f in fs.features))
    keep = list(dict.fromkeys(KEY_COLUMNS + MODEL_REQUIRED + used + ["win_pct_diff_3"]))
    rows = checkpoint(model_rows(load_features(spark, source_dir)).select(*keep))
    return sets, used, rows


def fit_models(spark: SparkSession, source_dir: str) -> ModelRun:
    """Build the model rows, fit preprocessing and every feature set's model."""
    sets, used, rows = model_inputs(spark, source_dir)
    train = training_rows(rows)
    test = test_rows(rows)
    prep = fit_preprocessing(train, used)
    # The fits are independent Spark jobs; submitting them together lets the
    # scheduler interleave their aggregation stages across the cluster.
    with ThreadPoolExecutor(max_workers=max(1, len(sets))) as pool:
        models = list(pool.map(lambda fs: fit_logistic(train, fs, prep), sets))
    return ModelRun(spark, sets, prep, models, rows, train, test)


def training_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training-season median of every feature of every feature set."""
    sets, used, rows = model_inputs(spark, source_dir)
    prep = fit_preprocessing(training_rows(rows), used)
    rows = [(fs.name, f, prep.medians[f]) for fs in sets for f in fs.features]
    return spark.createDataFrame(rows, "model_name string, feature string, median double")


def scaling_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training-season centre and scale of every model input after median filling."""
    sets, used, rows = model_inputs(spark, source_dir)
    prep = fit_preprocessing(training_rows(rows), used)
    rows = [(fs.name, f, prep.means[f], prep.scales[f]) for fs in sets for f in fs.features]
    return spark.createDataFrame(rows, "model_name string, feature string, mean double, scale double")


def logistic_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted weights (and intercept) of every feature set's model."""
    run = fit_models(spark, source_dir)
    rows = []
    for m in run.models:
        rows.append((m.feature_set.name, "intercept", m.intercept))
        rows += [(m.feature_set.name, f, w) for f, w in zip(m.feature_set.features, m.coefficients)]
    return spark.createDataFrame(rows, "model_name string, term string, coefficient double")


def holdout_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted probability and class of every test row under every feature set."""
    run = fit_models(spark, source_dir)
    long = all_predictions(run.test, run.models, run.prep, ["game_id", "team", "win"])
    return long.select("model_name", "game_id", "team", "win", "pred_prob", "pred_win")


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out accuracy of each feature set, best first."""
    return fit_models(spark, source_dir).comparison()


def best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature set with the highest hold-out accuracy (chosen on the test season)."""
    name, n, acc = fit_models(spark, source_dir).ranking()[0]
    return spark.createDataFrame([(name, n, acc)], "model_name string, n_features int, accuracy double")


def holdout_predictions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the best model's predictions for every test row, with the keys the dashboard needs."""
    path = join_path(out_dir or run_dir(spark, "models"), "best_model_test_predictions")
    parquet_sink(fit_models(spark, source_dir).best_predictions(), path)
    return spark.read.parquet(path)


def model_coefficients(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the best model's weights on standardised inputs, largest first."""
    path = join_path(out_dir or run_dir(spark, "models"), "best_model_coefficients")
    # One row per feature of a model: one file, which keeps the order.
    parquet_sink(fit_models(spark, source_dir).coefficients().coalesce(1), path)
    return spark.read.parquet(path)


def extreme_coefficients(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """First and last ``k`` rows of the best model's coefficient list."""
    return dashboard.extreme_coefficients(fit_models(spark, source_dir).coefficient_table(), k)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against predicted class counts of the best model on the test season."""
    return evaluation.confusion_matrix(fit_models(spark, source_dir).best_predictions())


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the best model, with averages."""
    cells = evaluation.confusion_matrix(fit_models(spark, source_dir).best_predictions())
    return evaluation.classification_report(cells)


def prediction_correctness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hold-out prediction marked Correct or Incorrect."""
    return evaluation.prediction_correctness(fit_models(spark, source_dir).best_predictions())


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed win rate per tenth of predicted probability for the best model."""
    return evaluation.calibration_table(fit_models(spark, source_dir).best_predictions())


def rule_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out accuracy of the home rule and the recent-form rule."""
    rows = model_rows(load_features(spark, source_dir))
    return evaluation.rule_baselines(test_rows(rows))


def model_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows per model split: incomplete, unlabelled, train, test or other."""
    features = load_features(spark, source_dir)
    incomplete = F.lit(False)
    for c in MODEL_REQUIRED:
        incomplete = incomplete | F.col(c).isNull()
    split = (
        F.when(incomplete, F.lit("incomplete"))
        .when(F.col("win").isNull(), F.lit("unlabelled"))
        .when(F.col("season") == 2024, F.lit("train"))
        .when(F.col("season") == 2025, F.lit("test"))
        .otherwise(F.lit("other"))
    )
    return features.groupBy(split.alias("split")).agg(F.count(F.lit(1)).alias("rows"))


def kpi_model_accuracy(spark: SparkSession, source_dir: str, model_name: str = "win_pct_only") -> DataFrame:
    """Headline accuracy of one named model."""
    return dashboard.kpi_model_accuracy(fit_models(spark, source_dir).comparison(), model_name)


def kpi_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best model's coefficient per feature, for the dashboard tiles."""
    return dashboard.kpi_coefficients(fit_models(spark, source_dir).coefficients())


def correct_vs_incorrect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five totals per prediction correctness label."""
    preds = fit_models(spark, source_dir).best_predictions()
    return dashboard.correct_vs_incorrect(evaluation.prediction_correctness(preds))


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy per model, highest first."""
    run = fit_models(spark, source_dir)
    order = {fs.name: fs.order for fs in run.feature_sets}
    return dashboard.model_leaderboard(run.comparison(), order)


def accuracy_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of correct best-model predictions per team."""
    preds = fit_models(spark, source_dir).best_predictions()
    return dashboard.accuracy_by_team(evaluation.prediction_correctness(preds))


def train_and_evaluate_models(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole model job: fit, rank, and write comparison, predictions, coefficients and reports.

    Writes below ``out_dir``: model_comparison, test_predictions,
    best_model_coefficients, rule_baselines, classification_report and
    confusion_matrix. Returns the comparison.
    """
    out_dir = out_dir or run_dir(spark, "models")
    run = fit_models(spark, source_dir)
    comparison = run.comparison()
    preds = run.best_predictions()
    cells = evaluation.confusion_matrix(preds)
    outputs = {
        "model_comparison": comparison,
        "test_predictions": preds,
        "best_model_coefficients": run.coefficients(),
        "rule_baselines": evaluation.rule_baselines(run.test),
        "classification_report": evaluation.classification_report(cells),
        "confusion_matrix": cells,
    }
    for name, df in outputs.items():
        parquet_sink(df, join_path(out_dir, name))
    return comparison
