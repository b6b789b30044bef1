"""Declared storage types of the stage tables, in column order.

These are the storage types of the five stage tables: every stage output
is cast to them before it is written, and CSV and catalog round trips read
them back with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAMES = [
    ("game_id", "string"),
    ("season", "int"),
    ("week", "int"),
    ("gameday", "date"),
    ("away_team", "string"),
    ("away_score", "int"),
    ("home_team", "string"),
    ("home_score", "int"),
    ("away_rest", "int"),
    ("home_rest", "int"),
]

TEAM_GAMES_BASE = [
    ("game_id", "string"),
    ("season", "int"),
    ("week", "int"),
    ("gameday", "date"),
    ("team", "string"),
    ("opponent", "string"),
    ("points_for", "int"),
    ("points_against", "int"),
    ("rest_days", "int"),
    ("is_home", "int"),
    ("win", "int"),
]

STATS_COLUMNS = [
    ("offensive_plays", "int"),
    ("off_epa_per_play", "double"),
    ("pass_plays", "int"),
    ("rush_plays", "int"),
    ("interceptions_thrown", "int"),
    ("fumbles_lost", "int"),
    ("pass_rate", "double"),
    ("turnovers", "int"),
]

TEAM_GAMES_WITH_STATS = TEAM_GAMES_BASE + STATS_COLUMNS

# Measures carried through the team history: (measure, lag column, rolling column).
HISTORY_MEASURES = [
    ("points_for", "prev_points_for", "rolling_points_for_3"),
    ("points_against", "prev_points_against", "rolling_points_against_3"),
    ("win", "prev_win", "rolling_win_pct_3"),
    ("off_epa_per_play", "prev_off_epa_per_play", "rolling_off_epa_3"),
    ("turnovers", "prev_turnovers", "rolling_turnovers_3"),
    ("point_diff", "prev_point_diff", "rolling_point_diff_3"),
]

ROLLING_COLUMNS = [r for _, _, r in HISTORY_MEASURES]
OPPONENT_COLUMNS = [f"opp_{r}" for r in ROLLING_COLUMNS]

TEAM_GAMES_WITH_ROLLING = (
    TEAM_GAMES_WITH_STATS
    + [("point_diff", "double")]
    + [(p, "double") for _, p, _ in HISTORY_MEASURES]
    + [(r, "double") for r in ROLLING_COLUMNS]
)

# Own-minus-opponent differentials: (output, own rolling column).
DIFFERENTIALS = [
    ("epa_diff_3", "rolling_off_epa_3"),
    ("win_pct_diff_3", "rolling_win_pct_3"),
    ("turnover_diff_3", "rolling_turnovers_3"),
    ("point_diff_gap_3", "rolling_point_diff_3"),
]

MODEL_FEATURES = (
    TEAM_GAMES_WITH_ROLLING
    + [(c, "double") for c in OPPONENT_COLUMNS]
    + [(d, "double") for d, _ in DIFFERENTIALS]
)

STAGES = {
    "games": GAMES,
    "team_games_base": TEAM_GAMES_BASE,
    "team_games_with_stats": TEAM_GAMES_WITH_STATS,
    "team_games_with_rolling": TEAM_GAMES_WITH_ROLLING,
    "model_features": MODEL_FEATURES,
}

# Columns summarised and correlated by the exploration job.
EXPLORATION_COLUMNS = [
    "win",
    "is_home",
    "rest_days",
    "rolling_win_pct_3",
    "opp_rolling_win_pct_3",
    "win_pct_diff_3",
    "rolling_off_epa_3",
    "opp_rolling_off_epa_3",
    "epa_diff_3",
    "rolling_point_diff_3",
    "opp_rolling_point_diff_3",
    "point_diff_gap_3",
]

# Columns that must all be present for a row to enter the exploration.
EXPLORATION_REQUIRED = [
    "win_pct_diff_3",
    "rolling_win_pct_3",
    "opp_rolling_win_pct_3",
    "epa_diff_3",
    "rolling_point_diff_3",
    "opp_rolling_point_diff_3",
    "point_diff_gap_3",
]

# Columns that must all be present for a row to enter the models.
MODEL_REQUIRED = ROLLING_COLUMNS + OPPONENT_COLUMNS


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name in declared order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])
