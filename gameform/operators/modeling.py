"""Logistic outcome models: median imputation, standard scaling, penalised fit.

Each feature set is fitted on the training season only:

* a feature's nulls take its training median (interpolated between the two
  middle values for an even count);
* it is standardised by the training mean and population standard deviation
  (1 when that is 0);
* the model minimises the summed log-loss plus half the squared norm of the
  weights, intercept unpenalised. In MLlib terms that is
  ``LogisticRegression(regParam=1/n_train, elasticNetParam=0,
  standardization=False)``, since MLlib divides the summed loss by n.

A row is predicted to win only when its linear score exceeds 1e-9: mirrored
rows without history sit exactly on the boundary, and rounding noise must
not pick their class.

Only fitted statistics (medians, means, scales, coefficients) reach the
driver; rows stay on the executors and every solver iteration is a
distributed aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameform.operators.quantiles import exact_quantiles
from gameform.schemas import MODEL_REQUIRED

SCORE_MARGIN = 1e-9
TRAIN_SEASON = 2024
TEST_SEASON = 2025


@dataclass
class FeatureSet:
    name: str
    order: int
    features: list[str]


@dataclass
class FittedModel:
    feature_set: FeatureSet
    intercept: float
    coefficients: list[float]
    n_train: int

    def score(self, scaled: dict[str, Column]) -> Column:
        """Linear score of standardised feature columns."""
        total = F.lit(self.intercept)
        for f, w in zip(self.feature_set.features, self.coefficients):
            total = total + F.lit(w) * scaled[f]
        return total


@dataclass
class Preprocessing:
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    n_train: int = 0
    features: list[str] = field(default_factory=list)

    def imputed(self, f: str) -> Column:
        return F.coalesce(F.col(f).cast("double"), F.lit(self.medians[f]))

    def scaled(self, f: str) -> Column:
        return (self.imputed(f) - F.lit(self.means[f])) / F.lit(self.scales[f])

    def scaled_columns(self) -> dict[str, Column]:
        return {f: self.scaled(f) for f in self.features}


def feature_sets_from(df: DataFrame) -> list[FeatureSet]:
    """Feature sets in declared order, features in position order (a small config table)."""
    rows = df.select("model_name", "set_order", "position", "feature").distinct().collect()
    by_name: dict[str, FeatureSet] = {}
    for r in sorted(rows, key=lambda r: (r["set_order"], r["model_name"], r["position"])):
        fs = by_name.setdefault(r["model_name"], FeatureSet(r["model_name"], r["set_order"], []))
        fs.features.append(r["feature"])
    return sorted(by_name.values(), key=lambda s: (s.order, s.name))


def model_rows(features: DataFrame, required: Sequence[str] = MODEL_REQUIRED) -> DataFrame:
    """Feature rows whose six own and six opponent rolling columns are all present."""
    return features.dropna(subset=list(required))


def season_split(rows: DataFrame, train: int = TRAIN_SEASON, test: int = TEST_SEASON) -> tuple[DataFrame, DataFrame]:
    """Time-based hold-out: labelled rows of the training season, all rows of the test season."""
    return training_rows(rows, train), test_rows(rows, test)


def training_rows(rows: DataFrame, season: int = TRAIN_SEASON) -> DataFrame:
    return rows.filter((F.col("season") == season) & F.col("win").isNotNull())


def test_rows(rows: DataFrame, season: int = TEST_SEASON) -> DataFrame:
    return rows.filter(F.col("season") == season)


def fit_preprocessing(train: DataFrame, features: Sequence[str]) -> Preprocessing:
    """Training medians, then mean and population deviation of the imputed values.

    Medians are exact (rank selection with bounded memory); the moments are
    one aggregate returning one row. Raises if a feature has no training value.
    """
    features = list(dict.fromkeys(features))
    n_train = train.count()
    long = train.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    )
    found = {r["feature"]: r["q"][0] for r in exact_quantiles(long, "value", ["feature"], [0.5]).collect()}
    medians = {}
    for f in features:
        if found.get(f) is None:
            raise ValueError(f"feature {f!r} has no non-null value in the training rows")
        medians[f] = float(found[f])
    prep = Preprocessing(medians, {}, {}, int(n_train), features)
    mom = train.agg(
        *[F.avg(prep.imputed(f)).alias(f"a{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(prep.imputed(f)).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    for i, f in enumerate(features):
        prep.means[f] = float(mom[f"a{i}"])
        sd = mom[f"s{i}"]
        prep.scales[f] = float(sd) if sd else 1.0
    return prep


def fit_logistic(
    train: DataFrame, fs: FeatureSet, prep: Preprocessing, C: float = 1.0, label: str = "win", tol: float = 1e-10
) -> FittedModel:
    """Fit one feature set on standardised training rows with MLlib's solver."""
    cols = [f"_x{i}" for i in range(len(fs.features))]
    design = train.select(
        F.col(label).cast("double").alias("label"),
        *[prep.scaled(f).alias(c) for f, c in zip(fs.features, cols)],
    )
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(design).select("label", "features")
    lr = LogisticRegression(
        regParam=1.0 / (C * prep.n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(assembled)
    return FittedModel(fs, float(model.intercept), [float(w) for w in model.coefficients], prep.n_train)


def predictions(rows: DataFrame, model: FittedModel, prep: Preprocessing) -> DataFrame:
    """Rows with ``pred_prob`` and ``pred_win`` (1 only when the score exceeds the margin)."""
    score = model.score(prep.scaled_columns())
    return rows.withColumns(
        {
            "_score": score,
        }
    ).withColumns(
        {
            "pred_prob": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_score"))),
            "pred_win": (F.col("_score") > F.lit(SCORE_MARGIN)).cast("int"),
        }
    ).drop("_score")


def all_predictions(rows: DataFrame, models: Sequence[FittedModel], prep: Preprocessing, keys: Sequence[str]) -> DataFrame:
    """One row per model and input row: keys, model_name, pred_prob and pred_win, in one pass."""
    scaled = prep.scaled_columns()
    per_model = F.array(
        *[F.struct(F.lit(m.feature_set.name).alias("model_name"), m.score(scaled).alias("_score")) for m in models]
    )
    long = rows.select(*keys, F.inline(per_model))
    return long.withColumns(
        {
            "pred_prob": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_score"))),
            "pred_win": (F.col("_score") > F.lit(SCORE_MARGIN)).cast("int"),
        }
    ).drop("_score")


def accuracy_by_model(long_preds: DataFrame, label: str = "win") -> DataFrame:
    """Share of rows with a label where ``pred_win`` equals it, per model, in one aggregate."""
    return (
        long_preds.filter(F.col(label).isNotNull())
        .groupBy("model_name")
        .agg(F.avg((F.col("pred_win") == F.col(label)).cast("double")).alias("accuracy"))
    )
