"""Typed readers for the raw inputs.

Each reader selects only the columns the jobs use and casts them to the
declared types, so Parquet column pruning applies and later stages never see
an unexpected type. Filters written after a reader are pushed into the scan
by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.session import join_path

# Used schedule columns and their declared types.
SCHEDULE_COLUMNS = {
    "game_id": "string",
    "season": "int",
    "game_type": "string",
    "week": "int",
    "gameday": "string",
    "away_team": "string",
    "away_score": "int",
    "home_team": "string",
    "home_score": "int",
    "away_rest": "int",
    "home_rest": "int",
    "loaded_at": "timestamp",
}

# Used play columns and their declared types.
PLAY_COLUMNS = {
    "play_id": "bigint",
    "game_id": "string",
    "season": "int",
    "week": "int",
    "season_type": "string",
    "posteam": "string",
    "play_type": "string",
    "epa": "double",
    "interception": "double",
    "fumble_lost": "double",
    "ingested_at": "timestamp",
}

FEATURE_SET_COLUMNS = {
    "model_name": "string",
    "set_order": "int",
    "position": "int",
    "feature": "string",
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return join_path(source_dir, f"{name}.parquet")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table as stored."""
    return spark.read.parquet(path)


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project ``df`` to ``columns`` cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_schedules(spark: SparkSession, source_dir: str, **more: str) -> DataFrame:
    """Raw schedule records, used columns only, typed; ``more`` names further columns with their types."""
    return typed(parquet_scan(spark, table_path(source_dir, "schedules")), SCHEDULE_COLUMNS | more)


def read_plays(spark: SparkSession, source_dir: str, **more: str) -> DataFrame:
    """Raw play rows, used columns only, typed; ``more`` names further columns with their types."""
    return typed(parquet_scan(spark, table_path(source_dir, "plays")), PLAY_COLUMNS | more)


def read_play_drives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drive of each play."""
    return typed(parquet_scan(spark, table_path(source_dir, "play_drives")), {"play_id": "bigint", "drive_id": "bigint"})


def read_feature_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model feature sets: one row per model and feature position."""
    return typed(parquet_scan(spark, table_path(source_dir, "feature_sets")), FEATURE_SET_COLUMNS).distinct()


def read_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team rows (codes, names, leagues) as stored."""
    return parquet_scan(spark, table_path(source_dir, "teams"))
