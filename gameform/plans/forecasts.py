"""Forecasts and what they rest on: upcoming games, weekly backtests, and the strength of single indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators import outlook
from gameform.operators.backtest import walk_forward
from gameform.operators.form import latest_results
from gameform.operators.matchups import attach_opponent
from gameform.operators.modeling import TEST_SEASON, feature_sets_from, fit_logistic, fit_preprocessing, model_rows, predictions
from gameform.operators.separation import indicator_strength as separation
from gameform.plans.features import load_features, load_stages, with_feature_stages
from gameform.schemas import MODEL_REQUIRED
from gameform.session import checkpoint, join_path, run_dir
from gameform.sources.raw import read_feature_sets, read_teams
from gameform.sources.sinks import parquet_sink

#: Feature set of the forecasts; its one feature is known before a game from results alone.
FORECAST_MODEL = "win_pct_only"
#: Probabilities that differ by less name no favourite.
EVEN = 1e-6


def upcoming_game_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None, size: int = 3) -> DataFrame:
    """Train on every decided game and write both sides' win probability for each game without a result.

    A side's form is its mean win over its latest ``size`` games with a result. The forecast table replaces the last one.
    """
    stages = load_stages(spark, source_dir)
    fs = next(s for s in feature_sets_from(read_feature_sets(spark, source_dir)) if s.name == FORECAST_MODEL)
    needed = list(dict.fromkeys([*MODEL_REQUIRED, *fs.features]))
    train = checkpoint(model_rows(stages.model_features.where("win is not null").select("win", *needed)).select("win", *fs.features))
    prep = fit_preprocessing(train, fs.features)
    model = fit_logistic(train, fs, prep)

    sides = latest_results(stages.team_games_base, size).where("win is null")
    form = F.when(F.size("latest") == size, F.aggregate("latest", F.lit(0.0), lambda a, x: a + x) / size)
    sides = attach_opponent(sides.withColumn("form", form), ["form"]).withColumn("win_pct_diff_3", F.col("form") - F.col("opp_form"))
    sides = predictions(sides, model, prep).withColumn("prob", F.when(F.col("win_pct_diff_3").isNotNull(), F.col("pred_prob")))
    games = attach_opponent(sides, ["prob"]).where("is_home = 1").select(
        "game_id", "season", "week", "gameday", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"),
        F.col("prob").alias("home_win_prob"), F.col("opp_prob").alias("away_win_prob"),
    )
    lead = F.col("home_win_prob") - F.col("away_win_prob")
    favourite = F.when(lead >= EVEN, F.col("home_team")).when(lead <= -EVEN, F.col("away_team"))
    path = join_path(out_dir or run_dir(spark, "forecast"), "upcoming_game_forecast")
    parquet_sink(games.withColumn("favourite", favourite), path)
    return spark.read.parquet(path)


def season_outlook(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the games left, then write each team's expected wins and chance to finish first in its conference."""
    out_dir = out_dir or run_dir(spark, "outlook")
    upcoming = upcoming_game_forecast(spark, source_dir, out_dir)
    path = join_path(out_dir, "season_outlook")
    parquet_sink(outlook.season_outlook(load_stages(spark, source_dir).team_games_base, upcoming, read_teams(spark, source_dir)), path)
    return spark.read.parquet(path)


def walk_forward_evaluation(spark: SparkSession, source_dir: str, season: int = TEST_SEASON) -> DataFrame:
    """Accuracy and log-loss of every feature set per week of ``season``, refitted before each week on earlier games only."""
    sets = feature_sets_from(read_feature_sets(spark, source_dir))
    return walk_forward(model_rows(load_features(spark, source_dir)), sets, season)


def indicator_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each feature of the feature sets alone separates wins from losses, over all feature rows."""
    sets = feature_sets_from(read_feature_sets(spark, source_dir))
    return separation(load_features(spark, source_dir), sorted({f for fs in sets for f in fs.features}))


_INDICATORS = ["is_home", "rest_days", *MODEL_REQUIRED, "epa_diff_3", "win_pct_diff_3", "turnover_diff_3", "point_diff_gap_3"]
# Every feature is compared row by row through its rank, equal values sharing the mean one.
INDICATOR_STRENGTH_SQL = with_feature_stages(
    f""", long AS (
        UNPIVOT (SELECT win, {', '.join(f'round(CAST({c} AS DOUBLE), 9) AS {c}' for c in _INDICATORS)} FROM model_features WHERE win IS NOT NULL)
        ON {', '.join(_INDICATORS)} INTO NAME feature VALUE v
    ), ranked AS (
        SELECT feature, win, rank() OVER (PARTITION BY feature ORDER BY v) + (count(*) OVER (PARTITION BY feature, v) - 1) / 2.0 AS r FROM long
    ), sums AS (
        SELECT feature, count(*) FILTER (WHERE win = 1) AS wins, count(*) FILTER (WHERE win = 0) AS losses, sum(r) FILTER (WHERE win = 1) AS ranks
        FROM ranked GROUP BY feature
    )
    SELECT f.feature, coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses,
           CASE WHEN wins > 0 AND losses > 0 THEN (ranks - wins * (wins + 1) / 2.0) / (wins * losses) END AS auc
    FROM (SELECT DISTINCT feature FROM feature_sets) f LEFT JOIN sums USING (feature)"""
)
