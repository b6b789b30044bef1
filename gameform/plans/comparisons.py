"""What the outcome models are worth: against each other, and against the betting line."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.modeling import FeatureSet, fit_logistic, fit_preprocessing, test_rows, training_rows
from gameform.plans.models import fit_models, model_inputs
from gameform.session import checkpoint
from gameform.sources.raw import read_schedules

LINE = "line"


def log_loss(score: Column, label: str = "win") -> Column:
    """Minus the logarithm of the probability given to the actual outcome, from the linear score; never infinite."""
    against = F.when(F.col(label) == 1, -score).otherwise(score)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def model_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair of feature sets: how much lower the second one's hold-out loss is, with its standard error.

    The two rows of a game mirror each other, so games, not rows, count as independent. A game's rows enter the error as
    their sums, which one aggregate per game supplies for all pairs.
    """
    run = fit_models(spark, source_dir)
    scaled = run.prep.scaled_columns()
    pairs = list(combinations(range(len(run.models)), 2))
    rows = run.test.where("win is not null").select("game_id", *[log_loss(m.score(scaled)).alias(f"loss{i}") for i, m in enumerate(run.models)])
    gains = [F.sum(F.col(f"loss{a}") - F.col(f"loss{b}")).alias(f"gain{k}") for k, (a, b) in enumerate(pairs)]
    games = checkpoint(rows.groupBy("game_id").agg(F.count("*").alias("n"), *gains))
    total = games.agg(F.count("*").alias("games"), F.sum("n").alias("n"), *[F.sum(f"gain{k}").alias(f"gain{k}") for k in range(len(pairs))]).first()
    means = [total[f"gain{k}"] / total.n if total.n else None for k in range(len(pairs))]
    errors = [None] * len(pairs)
    if total.n:
        spread = [F.sum((F.col(f"gain{k}") - F.col("n") * mean) ** 2) for k, mean in enumerate(means)]
        errors = [s**0.5 / total.n for s in games.agg(*spread).first()]
    names = [m.feature_set.name for m in run.models]
    found = [(names[a], names[b], total.games, mean, error) for (a, b), mean, error in zip(pairs, means, errors)]
    return spark.createDataFrame(found, "model_a string, model_b string, games bigint, mean_gain double, std_error double")


def game_lines(schedules: DataFrame) -> DataFrame:
    """Betting line of each regular-season game as its latest record gives it; null where that is no finite number."""
    latest = schedules.where("game_type = 'REG'").groupBy("game_id").agg(F.max_by("spread_line", "loaded_at").alias(LINE))
    return latest.withColumn(LINE, F.when(F.abs(LINE) < float("inf"), F.col(LINE)))


def form_beyond_betting_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out loss of each feature set, of the betting line, and of both together.

    The line is one more feature, seen from each row's own side. All models of all sets are scored in one pass. Losses are null
    without test rows, or where the training rows lack wins or losses.
    """
    sets, used, rows = model_inputs(spark, source_dir)
    lines = game_lines(read_schedules(spark, source_dir, spread_line="double"))
    own = F.when(F.col("is_home") == 1, F.col(LINE)).otherwise(-F.col(LINE))
    rows = checkpoint(rows.where("win is not null").join(lines, "game_id", "left").withColumn(LINE, own))
    train, test = training_rows(rows), test_rows(rows)
    n_test, outcomes = test.count(), train.select("win").distinct().count()
    schema = "model_name string, test_rows bigint, form_loss double, line_loss double, both_loss double"
    if not n_test or outcomes < 2:
        return spark.createDataFrame([(fs.name, n_test, None, None, None) for fs in sets], schema)

    prep = fit_preprocessing(train, [*used, LINE])
    both = [FeatureSet(fs.name, fs.order, [*fs.features, LINE]) for fs in sets]
    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        models = list(pool.map(lambda fs: fit_logistic(train, fs, prep), [FeatureSet(LINE, 0, [LINE]), *sets, *both]))
    scaled = prep.scaled_columns()
    line, *losses = test.agg(*[F.avg(log_loss(m.score(scaled))) for m in models]).first()
    found = [(fs.name, n_test, losses[i], line, losses[i + len(sets)]) for i, fs in enumerate(sets)]
    return spark.createDataFrame(found, schema)
