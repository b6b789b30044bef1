"""Feature rows that a change of some team rows reaches.

A team row enters the lags and rolling means of the team's next rows, and those enter the opponents' rows of the same
games. So a changed row reaches itself, the rows that follow it closely in its team's series, and their opponents' rows.
If it moved within the series, it also reaches the rows that used to follow it.

Scale: only keys and dates of the touched teams are put in order. All other columns are read for the rows reached and the
few rows before each of them, so a late play costs a handful of rows however long its team's series is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions import point_diff
from gameform.operators.history import history_columns, prev_name, previous_values
from gameform.operators.matchups import model_feature_rows
from gameform.schemas import HISTORY_MEASURES, MODEL_FEATURES, TEAM_GAMES_WITH_ROLLING, TEAM_GAMES_WITH_STATS, conform
from gameform.session import checkpoint

KEY = ["game_id", "team"]


def changed_rows(team_rows: DataFrame, features: DataFrame) -> DataFrame:
    """Rows of ``team_rows`` that ``features`` lacks or holds with other values in the columns of team_games_with_stats."""
    columns = [c for c, _ in TEAM_GAMES_WITH_STATS]
    return team_rows.select(*columns).subtract(features.select(*columns))


def _followers(series: DataFrame, changed: DataFrame, size: int) -> DataFrame:
    """The rows of ``series`` (team, gameday, game_id) at or up to ``size`` places behind a changed one, with those before them."""
    flagged = series.join(changed.select(*KEY).withColumn("changed", F.lit(True)), KEY, "left")
    placed = previous_values(flagged, ["game_id", "changed"], depth=size)
    near = F.coalesce("changed", *[prev_name("changed", i) for i in range(1, size + 1)])
    return placed.where(near).select(*KEY, *[F.col(prev_name("game_id", i)).alias(f"before{i}") for i in range(1, size + 1)])


def reached_features(team_rows: DataFrame, features: DataFrame, changed: DataFrame, size: int = 3) -> DataFrame:
    """New ``model_features`` rows for everything that the ``changed`` team rows reach.

    ``team_rows`` is the current team_games_with_stats, ``features`` the feature table before the change, and ``changed``
    the result of :func:`changed_rows`. Rows of ``features`` that are not returned stay as they are.
    """
    changed = checkpoint(changed)
    teams = changed.select("team").distinct()
    series = team_rows.select("team", "gameday", "game_id").join(teams, "team", "left_semi")
    reached = _followers(series, changed, size)

    earlier = features.select(*KEY, F.col("gameday").alias("old_day"))
    moved = checkpoint(changed.join(earlier, KEY).where(~F.col("gameday").eqNullSafe(F.col("old_day"))).select(*KEY))
    if not moved.isEmpty():
        old_series = features.select("team", "gameday", "game_id").join(moved.select("team").distinct(), "team", "left_semi")
        left_behind = _followers(old_series, moved, size).select(*KEY)
        again = _followers(series, left_behind.union(changed.select(*KEY)).distinct(), size)
        reached = again.join(left_behind.union(reached.select(*KEY)).distinct(), KEY, "left_semi")
    reached = checkpoint(reached)

    # Values of the rows before each reached row, brought back as one column per measure and distance.
    rows = team_rows.withColumn("point_diff", point_diff("points_for", "points_against"))
    measures = [m for m, _, _ in HISTORY_MEASURES]
    steps = F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"before{i}").alias("before")) for i in range(1, size + 1)]))
    wanted = reached.select(*KEY, steps).where("before is not null")
    values = rows.select("team", F.col("game_id").alias("before"), *measures)
    found = wanted.join(values, ["team", "before"]).groupBy(*KEY).agg(
        *[F.max(F.when(F.col("step") == i, F.col(m))).alias(prev_name(m, i)) for m in measures for i in range(1, size + 1)]
    )
    rolling = checkpoint(history_columns(rows.join(reached.select(*KEY), KEY, "left_semi").join(found, KEY, "left"), size))

    games = rolling.select("game_id").distinct()
    partners = features.join(games, "game_id", "left_semi").join(rolling.select(*KEY), KEY, "left_anti")
    return conform(model_feature_rows(rolling.unionByName(conform(partners, TEAM_GAMES_WITH_ROLLING))), MODEL_FEATURES)
