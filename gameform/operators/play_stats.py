"""Per-team offensive statistics of each game, from play-by-play rows.

Plays count when ``season_type`` is exactly ``REG``, ``posteam`` is present
and ``play_type`` is exactly ``run`` or ``pass``. Repeated deliveries of a
``play_id`` count once. NaN ``epa`` is treated as missing and null turnover
flags as 0.

Scale: the filter and the column projection reach the Parquet scan (the
long ``play_text`` is never read). The plays are partitioned by game once;
removing repeats and the aggregate per team both run in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions import nan_to_null, pass_rate, turnovers
from gameform.schemas import STATS_COLUMNS, TEAM_GAMES_WITH_STATS, conform

GROUP_KEYS = ["game_id", "season", "week", "team"]
KEY_TYPES = [("game_id", "string"), ("season", "int"), ("week", "int"), ("team", "string")]


def filter_plays(plays: DataFrame, season_type: str = "REG", play_types=("run", "pass")) -> DataFrame:
    """Plays of ``season_type`` and ``play_types`` with a side in possession."""
    return plays.filter(
        (F.col("season_type") == F.lit(season_type))
        & F.col("posteam").isNotNull()
        & F.col("play_type").isin(*play_types)
    )


def clean_play_values(plays: DataFrame) -> DataFrame:
    """NaN ``epa`` becomes null; null turnover flags become 0."""
    return plays.withColumns(
        {
            "epa": nan_to_null("epa"),
            "interception": F.coalesce(nan_to_null("interception"), F.lit(0.0)).cast("bigint"),
            "fumble_lost": F.coalesce(nan_to_null("fumble_lost"), F.lit(0.0)).cast("bigint"),
        }
    )


def counted_plays(plays: DataFrame, season_type: str = "REG", play_types=("run", "pass")) -> DataFrame:
    """One row per counted play: filtered, cleaned and with repeats removed."""
    kept = filter_plays(plays, season_type, play_types).select(
        "play_id",
        "game_id",
        "season",
        "week",
        F.col("posteam").alias("team"),
        "play_type",
        "epa",
        "interception",
        "fumble_lost",
    )
    # Rows sharing a play_id are identical copies, so dropping exact repeats
    # keeps one row per play. Partitioned by game, the plays are shuffled once:
    # the aggregate per game and team that follows runs in place.
    return clean_play_values(kept).repartition("game_id").distinct()


def aggregate_team_plays(counted: DataFrame) -> DataFrame:
    """Group counted plays by (game_id, season, week, team) into the eight statistics."""
    agg = counted.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("offensive_plays"),
        F.avg("epa").alias("off_epa_per_play"),
        F.count_if(F.col("play_type") == "pass").alias("pass_plays"),
        F.count_if(F.col("play_type") == "run").alias("rush_plays"),
        F.sum("interception").alias("interceptions_thrown"),
        F.sum("fumble_lost").alias("fumbles_lost"),
    )
    agg = agg.withColumns(
        {
            "interceptions_thrown": F.col("interceptions_thrown").cast("int"),
            "fumbles_lost": F.col("fumbles_lost").cast("int"),
        }
    )
    agg = agg.withColumns(
        {
            "pass_rate": pass_rate("pass_plays", "offensive_plays"),
            "turnovers": turnovers("interceptions_thrown", "fumbles_lost"),
        }
    )
    return conform(agg, KEY_TYPES + STATS_COLUMNS)


def team_game_stats(plays: DataFrame, season_type: str = "REG", play_types=("run", "pass")) -> DataFrame:
    """Per (game_id, season, week, team) offensive statistics from raw plays."""
    return aggregate_team_plays(counted_plays(plays, season_type, play_types))


def attach_stats(team_games: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join of the statistics onto the team rows; a side with no plays keeps nulls."""
    joined = team_games.join(stats, GROUP_KEYS, "left")
    return conform(joined, TEAM_GAMES_WITH_STATS)
