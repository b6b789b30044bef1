"""How a season may end, from the results so far and the win chances of the games left.

Expected wins are a plain sum. Who finishes first depends on all teams of a conference together, because two of them may still
meet, so the rest of the season is played many times over, each conference on its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.session import checkpoint

#: Simulated ends of a season: a chance is then off by 0.0025 at most (one standard error).
ENDINGS = 40_000
#: Endings held in memory at a time.
BLOCK = 4_000
CONFERENCE = ["season", "league_id", "conference"]
OUTLOOK = "season int, team string, wins bigint, games_left bigint, expected_wins double, first_prob double"


def season_outlook(team_rows: DataFrame, upcoming: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season with games left and team: wins so far, games left, expected wins, and the chance to finish first.

    ``team_rows`` has ``season``, ``team`` and ``win`` per side and game, ``upcoming`` both win probabilities of each game left.
    These are scaled to sum to 1; a game without them is even. Teams level at the top share the first place. Teams without a
    league or conference have no ``first_prob``. Reruns give the same result.
    """
    home = F.coalesce(F.try_divide("home_win_prob", F.col("home_win_prob") + F.col("away_win_prob")), F.lit(0.5))
    side = lambda team, at_home, chance: F.struct(F.col(team).alias("team"), F.lit(at_home).alias("at_home"), chance.alias("chance"))
    sides = upcoming.withColumn("home", home).select(
        "season", "game_id", "home", F.inline(F.array(side("home_team", True, F.col("home")), side("away_team", False, 1 - F.col("home"))))
    )
    left = sides.groupBy("season", "team").agg(F.count("*").alias("games_left"), F.sum("chance").alias("gained"))
    so_far = team_rows.join(upcoming.select("season").distinct(), "season", "left_semi").groupBy("season", "team").agg(F.count_if(F.col("win") == 1).alias("wins"))
    places = teams.select(F.col("team_abbr").alias("team"), "league_id", "conference")
    table = so_far.join(left, ["season", "team"], "left").join(places, "team", "left").select(
        *CONFERENCE, "team", "wins", F.coalesce("games_left", F.lit(0)).cast("bigint").alias("games_left"),
        (F.col("wins") + F.coalesce("gained", F.lit(0.0))).alias("expected_wins"),
    )
    table = checkpoint(table)
    placed = table.where("league_id is not null and conference is not null")
    # Stored, because Spark can't pair groups of a table with groups of rows derived from the same table.
    games = checkpoint(sides.join(placed.select(*CONFERENCE, "team"), ["season", "team"]).select(*CONFERENCE, "game_id", "team", "at_home", "home"))
    ranked = placed.groupBy(*CONFERENCE).cogroup(games.groupBy(*CONFERENCE)).applyInPandas(_first_places, OUTLOOK)
    others = table.where("league_id is null or conference is null").withColumn("first_prob", F.lit(None).cast("double"))
    return ranked.unionByName(others.drop("league_id", "conference"))


def _first_places(table: pd.DataFrame, games: pd.DataFrame) -> pd.DataFrame:
    """One conference's table with ``first_prob``; both sides of a game share its draw."""
    table = table.sort_values("team").reset_index(drop=True)
    place = {team: i for i, team in enumerate(table.team)}
    rest = [
        (float(sides.home.iloc[0]), [(place[s.team], s.at_home) for s in sides.itertuples()])
        for _, sides in games.sort_values(["game_id", "team"]).groupby("game_id")
    ]
    draws = np.random.default_rng(zlib.crc32("/".join(table.team).encode()) + int(table.season[0]))
    first = np.zeros(len(table))
    for _ in range(ENDINGS // BLOCK):
        wins = np.repeat(table.wins.to_numpy()[:, None], BLOCK, axis=1)
        for home, sides in rest:
            home_wins = draws.random(BLOCK) < home
            for i, at_home in sides:
                wins[i] += home_wins == at_home
        top = wins == wins.max(axis=0)
        first += (top / top.sum(axis=0)).sum(axis=1)
    return table.assign(first_prob=first / ENDINGS)[["season", "team", "wins", "games_left", "expected_wins", "first_prob"]]
