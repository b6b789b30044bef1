"""Clean, reshape, play statistics and matchup stages on small made-up rows."""

from __future__ import annotations

import datetime as dt

from gameform.operators.games import select_games
from gameform.operators.history import lag_features, rolling_features
from gameform.operators.matchups import attach_opponent, model_feature_rows
from gameform.operators.play_stats import attach_stats, team_game_stats
from gameform.operators.team_games import side_projection, team_game_rows
from gameform.operators.validation import primary_key_check
from gameform.plans.features import load_stages
from gameform.sources.raw import PLAY_COLUMNS, SCHEDULE_COLUMNS, read_schedules

from table_checks import same_rows

T0 = dt.datetime(2024, 9, 9, 12, 0, tzinfo=dt.timezone.utc)
SCHEDULE_DDL = ", ".join(f"{c} {t}" for c, t in SCHEDULE_COLUMNS.items())
PLAY_DDL = ", ".join(f"{c} {t}" for c, t in PLAY_COLUMNS.items())


def _record(game_id, away, home, a_score, h_score, loaded=T0, game_type="REG", gameday="2024-09-08"):
    return (game_id, 2024, game_type, 1, gameday, away, a_score, home, h_score, 7, 7, loaded)


def test_latest_record_wins_and_copies_collapse(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [
        _record("G1", "A", "B", 10, 20),
        _record("G1", "A", "B", 10, 20),
        _record("G2", "C", "D", 3, 7),
        _record("G2", "C", "D", 3, 9, loaded=later),
        _record("G3", "E", "F", 1, 2, game_type="POST"),
        _record("G4", "A", "C", 5, 5, gameday="2024-02-30"),
        _record("G5", "B", "D", 1, 2),
        _record("G5", "B", "D", 1, 4),
    ]
    games = select_games(spark.createDataFrame(rows, SCHEDULE_DDL))
    got = {(r["game_id"], r["home_score"]) for r in games.collect()}
    assert got == {("G1", 20), ("G2", 9), ("G4", 5), ("G5", 2), ("G5", 4)}
    assert games.filter("game_id = 'G4'").first()["gameday"] is None
    problems = {(r["game_id"], r["problem"], r["rows"]) for r in primary_key_check(games).collect()}
    assert problems == {("G5", "repeated", 2)}


def test_two_rows_per_game_with_mirrored_labels(spark):
    rows = [_record("G1", "A", "B", 17, 17), _record("G2", "A", "B", None, 3)]
    base = team_game_rows(select_games(spark.createDataFrame(rows, SCHEDULE_DDL)))
    got = {(r["game_id"], r["team"], r["opponent"], r["is_home"], r["win"]) for r in base.collect()}
    assert got == {
        ("G1", "B", "A", 1, 0),
        ("G1", "A", "B", 0, 0),
        ("G2", "B", "A", 1, None),
        ("G2", "A", "B", 0, None),
    }


def _play(pid, game, team, play_type="pass", epa=0.5, season_type="REG", intc=0.0, fum=0.0):
    return (pid, game, 2024, 1, season_type, team, play_type, epa, intc, fum, T0)


def test_play_statistics_skip_nan_and_count_repeats_once(spark):
    plays = [
        _play(1, "G1", "B", epa=1.0),
        _play(2, "G1", "B", "run", epa=float("nan"), intc=None),
        _play(3, "G1", "B", "run", epa=None, fum=1.0),
        _play(3, "G1", "B", "run", epa=None, fum=1.0),
        _play(4, "G1", "B", "punt"),
        _play(5, "G1", None),
        _play(6, "G1", "B", season_type="POST"),
    ]
    stats = team_game_stats(spark.createDataFrame(plays, PLAY_DDL)).collect()
    assert len(stats) == 1
    s = stats[0]
    assert (s["offensive_plays"], s["pass_plays"], s["rush_plays"]) == (3, 1, 2)
    assert s["off_epa_per_play"] == 1.0
    assert (s["interceptions_thrown"], s["fumbles_lost"], s["turnovers"]) == (0, 1, 1)
    assert abs(s["pass_rate"] - 1 / 3) < 1e-12


def test_side_without_plays_keeps_null_statistics(spark):
    games = select_games(spark.createDataFrame([_record("G1", "A", "B", 1, 2)], SCHEDULE_DDL))
    stats = team_game_stats(spark.createDataFrame([_play(1, "G1", "B")], PLAY_DDL))
    rows = {r["team"]: r for r in attach_stats(team_game_rows(games), stats).collect()}
    assert rows["B"]["offensive_plays"] == 1
    away = rows["A"]
    assert all(
        away[c] is None
        for c in ("offensive_plays", "off_epa_per_play", "pass_plays", "rush_plays", "interceptions_thrown",
                  "fumbles_lost", "pass_rate", "turnovers")
    )


def test_opponent_columns_and_opposite_differentials(spark):
    rows = [
        ("G1", "A", "B", 0.5, 1.0),
        ("G1", "B", "A", 0.25, -1.0),
        ("G2", "C", "D", 0.75, 2.0),
    ]
    df = spark.createDataFrame(rows, "game_id string, team string, opponent string, r1 double, r2 double")
    out = {(r["game_id"], r["team"]): r for r in attach_opponent(df, ["r1", "r2"]).collect()}
    assert out[("G1", "A")]["opp_r1"] == 0.25 and out[("G1", "B")]["opp_r2"] == 1.0
    assert out[("G2", "C")]["opp_r1"] is None
    assert len(out) == 3


def test_model_feature_rows_keep_row_count_and_sum_to_zero(spark, odd):
    stages = load_stages(spark, odd)
    rolling = stages.team_games_with_rolling
    features = model_feature_rows(rolling)
    assert features.count() == rolling.count()
    sums = features.groupBy("game_id").agg({"win_pct_diff_3": "sum", "point_diff_gap_3": "sum"}).collect()
    for r in sums:
        for v in (r["sum(win_pct_diff_3)"], r["sum(point_diff_gap_3)"]):
            assert v is None or abs(v) < 1e-9


def test_side_projections_union_to_the_team_rows(spark, odd):
    games = select_games(read_schedules(spark, odd))
    both = side_projection(games, "home").unionByName(side_projection(games, "away"))
    same_rows(both.toPandas(), team_game_rows(games).toPandas())


def test_lag_and_rolling_features_on_one_series(spark):
    rows = [(f"g{i}", "A", dt.date(2024, 9, 1) + dt.timedelta(days=i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "game_id string, team string, gameday date, x double")
    lagged = [r["px"] for r in lag_features(df, {"x": "px"}).orderBy("game_id").collect()]
    rolled = [r["rx"] for r in rolling_features(df, {"x": "rx"}, size=2).orderBy("game_id").collect()]
    assert lagged == [None, 0.0, 1.0, 2.0, 3.0]
    assert rolled == [None, None, 0.5, 1.5, 2.5]
