"""Reshape: each game becomes two team rows, one per side, with a win label.

The wide-to-long step is a single scan that emits both sides with
``inline(array(home, away))`` instead of a union of two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions import win_label
from gameform.schemas import TEAM_GAMES_BASE, conform


def _side(team: str, opponent: str, points_for: str, points_against: str, rest: str, is_home: int):
    return F.struct(
        F.col(team).alias("team"),
        F.col(opponent).alias("opponent"),
        F.col(points_for).alias("points_for"),
        F.col(points_against).alias("points_against"),
        F.col(rest).alias("rest_days"),
        F.lit(is_home).alias("is_home"),
    )


def side_projection(games: DataFrame, side: str) -> DataFrame:
    """One side's team rows (``side`` is 'home' or 'away'), with ``win``."""
    other = "away" if side == "home" else "home"
    s = _side(f"{side}_team", f"{other}_team", f"{side}_score", f"{other}_score", f"{side}_rest", int(side == "home"))
    rows = games.select("game_id", "season", "week", "gameday", s.alias("_s")).select(
        "game_id", "season", "week", "gameday", "_s.*"
    )
    return conform(rows.withColumn("win", win_label("points_for", "points_against")), TEAM_GAMES_BASE)


def team_game_rows(games: DataFrame) -> DataFrame:
    """``team_games_base``: a home row and an away row per game, with ``win``.

    Equal to the union of both :func:`side_projection` results, in one scan.
    """
    home = _side("home_team", "away_team", "home_score", "away_score", "home_rest", 1)
    away = _side("away_team", "home_team", "away_score", "home_score", "away_rest", 0)
    rows = games.select(
        "game_id",
        "season",
        "week",
        "gameday",
        F.inline(F.array(home, away)),
    )
    return conform(rows.withColumn("win", win_label("points_for", "points_against")), TEAM_GAMES_BASE)
