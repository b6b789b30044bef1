"""Season ratings against a dense solution, and season outlooks against every possible ending."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from gameform.operators.outlook import season_outlook
from gameform.operators.ratings import adjusted_epa_ratings
from gameform.plans import forecasts
from gameform.sources.raw import read_plays

PLAYS = "play_id bigint, game_id string, season int, season_type string, play_type string, posteam string, defteam string, epa double"


def dense_ratings(plays: pd.DataFrame) -> dict:
    kept = plays[(plays.season_type == "REG") & plays.play_type.isin(["run", "pass"]) & plays.posteam.notna() & plays.defteam.notna()]
    kept = kept[np.isfinite(kept.epa.astype(float))].drop_duplicates("play_id")
    out = {}
    for season, rows in kept.groupby("season"):
        teams = sorted({*rows.posteam, *rows.defteam})
        n, at = len(teams), {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(rows), 2 * n + 1))
        off, defence = rows.posteam.map(at).to_numpy(), rows.defteam.map(at).to_numpy()
        x[:, 0] = 1
        x[np.arange(len(rows)), 1 + off] += 1
        x[np.arange(len(rows)), 1 + n + defence] -= 1
        w = np.linalg.solve(x.T @ x + np.diag([0.0, *[1.0] * (2 * n)]), x.T @ rows.epa.to_numpy(float))
        for t, i in at.items():
            out[season, t] = (int((off == i).sum()), int((defence == i).sum()), w[1 + i], w[1 + n + i], w[1 + i] + w[1 + n + i])
    return out


def same_ratings(got: list, expected: dict) -> None:
    assert len(got) == len(expected)
    for r in got:
        assert (r.off_plays, r.def_plays, r.off_rating, r.def_rating, r.net_rating) == pytest.approx(expected[r.season, r.team], rel=1e-4, abs=1e-7)


def test_ratings_equal_a_dense_solution(spark, odd):
    plays = read_plays(spark, odd, defteam="string")
    same_ratings(adjusted_epa_ratings(plays).collect(), dense_ratings(plays.toPandas()))


def test_ratings_of_sides_with_one_role_and_odd_plays(spark):
    """Made-up plays: "c" only defends, one season has a single play, and some plays don't count."""
    rows = [(1, "g", 2024, "REG", "run", "a", "b", 1.0), (1, "g", 2024, "REG", "run", "a", "b", 1.0), (2, "g", 2024, "REG", "pass", "b", "a", -0.5),
            (3, "h", 2024, "REG", "pass", "a", "c", 0.25), (4, "k", 2025, "REG", "run", "x", "y", 2.0), (5, "g", 2024, "POST", "run", "a", "b", 9.0),
            (6, "g", 2024, "REG", "punt", "a", "b", 9.0), (7, "g", 2024, "REG", "run", "a", None, 9.0), (8, "g", 2024, "REG", "run", None, "b", 9.0),
            *[(9 + i, "g", 2024, "REG", "run", "a", "b", v) for i, v in enumerate([None, math.nan, math.inf, -math.inf])]]
    plays = spark.createDataFrame(rows, PLAYS)
    got = adjusted_epa_ratings(plays).collect()
    same_ratings(got, dense_ratings(plays.toPandas()))
    assert next(r for r in got if r.team == "c").off_rating == 0
    assert adjusted_epa_ratings(plays.where("epa > 99 and epa < 100")).collect() == []


def test_outlook_equals_all_endings(spark):
    """Made-up season: "a", "b" and "c" share a conference, "d" is alone in its own, "z" has none; 2024 is over."""
    wins = {"a": 2, "b": 2, "c": 1, "d": 0, "z": 5}
    played = [(2025, t, 1) for t, n in wins.items() for _ in range(n)] + [(2025, t, w) for t in wins for w in (0, None)] + [(2024, "a", 1)]
    games = [("g1", "a", "b", 0.6, 0.3), ("g2", "b", "c", 0.2, 0.8), ("g3", "c", "a", None, None), ("g4", "z", "a", 0.9, 0.3), ("g5", "d", "z", 0.5, 0.5)]
    teams = [("a", 1, "E"), ("b", 1, "E"), ("c", 1, "E"), ("d", 1, "W"), ("z", None, None), ("unused", 1, "E")]
    got = season_outlook(
        spark.createDataFrame(played, "season int, team string, win int"),
        spark.createDataFrame([(2025, *g) for g in games], "season int, game_id string, home_team string, away_team string, home_win_prob double, away_win_prob double"),
        spark.createDataFrame(teams, "team_abbr string, league_id bigint, conference string"),
    )
    rows = {r.team: r for r in got.collect()}
    expected, first = dict.fromkeys(wins, 0.0), dict.fromkeys("abc", 0.0)
    for ending in product([True, False], repeat=len(games)):
        p, final = 1.0, dict(wins)
        for home_wins, (_, home, away, h, a) in zip(ending, games):
            chance = 0.5 if h is None else h / (h + a)
            p *= chance if home_wins else 1 - chance
            final[home if home_wins else away] += 1
        for t in wins:
            expected[t] += p * final[t]
        top = [t for t in "abc" if final[t] == max(final[u] for u in "abc")]
        for t in top:
            first[t] += p / len(top)
    assert {t: (r.season, r.wins) for t, r in rows.items()} == {t: (2025, n) for t, n in wins.items()}
    assert {t: r.games_left for t, r in rows.items()} == {"a": 3, "b": 2, "c": 2, "d": 1, "z": 2}
    assert {t: r.expected_wins for t, r in rows.items()} == pytest.approx(expected)
    assert {t: rows[t].first_prob for t in "abc"} == pytest.approx(first, abs=0.015)
    assert sum(rows[t].first_prob for t in "abc") == pytest.approx(1) and rows["d"].first_prob == 1 and rows["z"].first_prob is None
    assert {r.team: r for r in got.collect()} == rows


def test_outlook_job_covers_every_team_of_the_season(spark, odd, scratch):
    got = forecasts.season_outlook(spark, odd, out_dir=scratch).toPandas()
    base = forecasts.load_stages(spark, odd).team_games_base.toPandas()
    season = base[base.season.isin(base[base.win.isna()].season)]
    assert {(r.season, r.team): r.wins for r in got.itertuples()} == (season.win == 1).groupby([season.season, season.team]).sum().to_dict()
    assert got.games_left.sum() == base.win.isna().sum()
