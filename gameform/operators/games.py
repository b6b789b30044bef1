"""Clean stage: raw schedule records to one row per regular-season game.

A game may be delivered more than once (identical copies) and may get later
correction records with the same ``game_id``. Only the records with the
latest ``loaded_at`` of a game survive; records then equal in all output
columns count once, and differing records left with one ``game_id`` all stay,
for the key check to report.

Scale: copies are collapsed by a distinct before anything groups by
``game_id``, so the map-side partial aggregate shrinks a heavily copied game
before the shuffle; the window over ``game_id`` then sees few rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.functions import strict_date
from gameform.schemas import GAMES, conform

RECORD_COLUMNS = [
    "game_id",
    "season",
    "week",
    "gameday",
    "away_team",
    "away_score",
    "home_team",
    "home_score",
    "away_rest",
    "home_rest",
]


def latest_records(schedules: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Per ``game_id``, the distinct records carrying its latest ``loaded_at``.

    ``gameday`` is still raw text here. All game types are kept.
    """
    cols = RECORD_COLUMNS + ["game_type", "loaded_at"]
    distinct = schedules.select(*cols).distinct()
    latest = F.max("loaded_at").over(Window.partitionBy("game_id"))
    out = distinct.withColumn("_latest", latest).filter(F.col("loaded_at") == F.col("_latest")).drop("_latest")
    return out if keep_loaded_at else out.drop("loaded_at")


def select_games(schedules: DataFrame, game_type: str = "REG") -> DataFrame:
    """The ``games`` table: one row per remaining game of ``game_type``, ten typed columns."""
    regular = schedules.filter(F.col("game_type") == F.lit(game_type))
    latest = latest_records(regular)
    parsed = latest.withColumn("gameday", strict_date("gameday"))
    return conform(parsed, GAMES).distinct()
