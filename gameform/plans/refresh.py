"""Incremental refresh of the feature table after new or corrected rows arrive.

Features are first built from the rows loaded before a cut time. Rows that arrive later (new or corrected schedule records,
late plays) touch a set of games. Only these games are built again; their changed team rows are then passed on to the few
rows that build on them, and those alone are written. The result equals a full rebuild row for row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.games import select_games
from gameform.operators.play_stats import attach_stats, team_game_stats
from gameform.operators.propagation import KEY, changed_rows, reached_features
from gameform.operators.team_games import team_game_rows
from gameform.plans.features import write_stages
from gameform.schemas import MODEL_FEATURES, conform
from gameform.session import checkpoint, join_path, run_dir
from gameform.sources.raw import read_plays, read_schedules
from gameform.sources.sinks import parquet_sink

DEFAULT_CUT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def incremental_feature_refresh(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUT, out_dir: str | None = None
) -> DataFrame:
    """Build features from rows before ``cut``, then apply every later row incrementally.

    Writes the base stages to ``<out_dir>/base`` and the feature rows that later rows reach to ``<out_dir>/changes`` (each
    write replaces its folder, so a rerun after a stop is safe). Returns game_id, team and the four differentials of the
    refreshed table, see :func:`refreshed_features`.
    """
    out_dir = out_dir or run_dir(spark, "refresh")
    schedules = read_schedules(spark, source_dir)
    plays = read_plays(spark, source_dir)
    cut_at = F.lit(cut)
    base = write_stages(
        spark,
        schedules.filter(F.col("loaded_at") < cut_at),
        plays.filter(F.col("ingested_at") < cut_at),
        join_path(out_dir, "base"),
    )
    later = schedules.filter(F.col("loaded_at") >= cut_at).select("game_id")
    touched = checkpoint(later.unionByName(plays.filter(F.col("ingested_at") >= cut_at).select("game_id")).distinct())
    games = select_games(schedules.join(touched, "game_id", "left_semi"))
    fresh = checkpoint(attach_stats(team_game_rows(games), team_game_stats(plays.join(touched, "game_id", "left_semi"))))
    features = base["model_features"]
    team_rows = base["team_games_with_stats"].join(touched, "game_id", "left_anti").unionByName(fresh)
    changed = changed_rows(fresh, features.join(touched, "game_id", "left_semi"))
    parquet_sink(reached_features(team_rows, features, changed), join_path(out_dir, "changes"), MODEL_FEATURES)
    return refreshed_features(spark, out_dir).select(
        "game_id", "team", "epa_diff_3", "win_pct_diff_3", "turnover_diff_3", "point_diff_gap_3"
    )


def refreshed_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table after a refresh: its changed rows, and those of the base that no change reached."""
    changes = spark.read.parquet(join_path(out_dir, "changes"))
    base = spark.read.parquet(join_path(out_dir, "base", "model_features"))
    return conform(base.join(changes.select(*KEY), KEY, "left_anti"), MODEL_FEATURES).unionByName(changes)
