"""Quarantine reasons, date audit and late-delivery audit on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from gameform.operators import quality, validation
from gameform.sources.raw import PLAY_COLUMNS, SCHEDULE_COLUMNS

T0 = dt.datetime(2024, 9, 9, 12, 0, tzinfo=dt.timezone.utc)
SCHEDULE_DDL = ", ".join(f"{c} {t}" for c, t in SCHEDULE_COLUMNS.items())
PLAY_DDL = ", ".join(f"{c} {t}" for c, t in PLAY_COLUMNS.items())


def _rec(gid, away="A", home="B", a=10, h=20, rest=7, loaded=T0, gameday="2024-09-08", game_type="REG"):
    return (gid, 2024, game_type, 1, gameday, away, a, home, h, rest, 7, loaded)


def test_schedule_reasons_cover_every_rule(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = [
        _rec("G1", gameday="2024-02-30"),
        _rec("G2", h=None),
        _rec("G3", rest=None),
        _rec("G4", away="B"),
        _rec("G5"),
        _rec("G5", h=21, loaded=later),
        _rec("G6"),
        _rec("G6"),
        _rec("G6"),
        _rec("G7", game_type="POST", gameday="TBD"),
    ]
    got = sorted(
        (r["game_id"], r["reason"], r["copies"]) for r in validation.schedule_reasons(spark.createDataFrame(rows, SCHEDULE_DDL)).collect()
    )
    assert got == [
        ("G1", "bad_gameday", 1),
        ("G2", "missing_score", 1),
        ("G3", "missing_rest", 1),
        ("G4", "same_team", 1),
        ("G5", "superseded", 1),
        ("G6", "repeat", 3),
        ("G6", "repeat", 3),
    ]


def test_gameday_kinds(spark):
    rows = [_rec(f"G{i}", gameday=g) for i, g in enumerate(["2024-09-08", "2024-02-30", "09/08/2024", "TBD", None, " 2024-09-08"])]
    got = {r["kind"]: r["rows"] for r in validation.gameday_kinds(spark.createDataFrame(rows, SCHEDULE_DDL)).collect()}
    assert got == {"valid": 1, "invalid_date": 1, "other_format": 3, "null": 1}


def _play(pid, game="G1", team="B", epa=0.1, intc=0.0, fum=0.0, at=T0):
    return (pid, game, 2024, 1, "REG", team, "pass", epa, intc, fum, at)


def test_play_reasons_per_game(spark):
    schedules = spark.createDataFrame([_rec("G1")], SCHEDULE_DDL)
    plays = [
        _play(1),
        _play(1),
        _play(1),
        _play(2, game="G9"),
        _play(3, epa=float("nan")),
        _play(4, epa=None),
        _play(5, team=None),
        _play(6, team="Z"),
        _play(7, intc=2.0),
    ]
    reasons = validation.play_reasons(spark.createDataFrame(plays, PLAY_DDL), schedules)
    got = {(r["game_id"], r["reason"]): r["plays"] for r in validation.play_validation_counts(reasons).collect()}
    assert got == {
        ("G1", "repeat"): 2,
        ("G9", "orphan"): 1,
        ("G9", "side_mismatch"): 1,
        ("G1", "nan_epa"): 1,
        ("G1", "null_epa"): 1,
        ("G1", "no_posteam"): 1,
        ("G1", "side_mismatch"): 1,
        ("G1", "bad_flag"): 1,
    }


def test_more_plays_are_checked_in_more_parts(spark):
    game = F.concat(F.lit("G"), F.col("id") % 20_000)
    plays = spark.range(5_000_000).select(
        F.col("id").alias("play_id"), game.alias("game_id"), F.lit("B").alias("posteam"), F.lit(0.1).alias("epa"),
        F.lit(0.0).alias("interception"), F.lit(0.0).alias("fumble_lost"), F.lit(T0).alias("ingested_at"),
    )
    schedules = spark.createDataFrame([("G1", "A", "B")], "game_id string, away_team string, home_team string")
    for found in (validation.play_reasons(plays, schedules), validation.late_plays(plays)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        parts = re.findall(r"hashpartitioning\(game_id#\d+, (\d+)\), REPARTITION", plan)
        assert [int(n) >= 20 for n in parts] == [True], plan
        assert plan.count("Range (0, 5000000") == 1


def test_late_plays_count_distinct_plays_after_a_day(spark):
    plays = [
        _play(1, at=T0),
        _play(2, at=T0 + dt.timedelta(hours=23)),
        _play(3, at=T0 + dt.timedelta(days=3)),
        _play(3, at=T0 + dt.timedelta(days=3)),
        _play(4, game="G2", at=T0),
    ]
    rows = validation.late_plays(spark.createDataFrame(plays, PLAY_DDL)).collect()
    assert [(r["game_id"], r["plays"], r["late_plays"]) for r in rows] == [("G1", 3, 1)]
    assert rows[0]["last_ingest"].replace(tzinfo=None) == (T0 + dt.timedelta(days=3)).replace(tzinfo=None)


def test_key_check_reports_null_and_repeated_keys(spark):
    df = spark.createDataFrame([("G1",), ("G1",), (None,), ("g1",), ("G2",)], "game_id string")
    existing = spark.createDataFrame([("G2",)], "game_id string")
    got = {(r["game_id"], r["problem"], r["rows"]) for r in validation.primary_key_check(df, existing).collect()}
    assert got == {("G1", "repeated", 2), (None, "null", 1), ("G2", "repeated", 2)}


def test_symmetry_check_flags_unpaired_and_unbalanced_games(spark):
    rows = [
        ("G1", "A", "B", 0.5, 0.5, 0.5, 0.5),
        ("G1", "B", "A", -0.5, -0.5, -0.5, -0.5),
        ("G2", "C", "D", 0.5, None, None, None),
        ("G3", "E", "F", 0.5, 1.0, None, None),
        ("G3", "F", "E", 0.25, -1.0, None, None),
    ]
    ddl = "game_id string, team string, opponent string, epa_diff_3 double, win_pct_diff_3 double, turnover_diff_3 double, point_diff_gap_3 double"
    got = {(r["game_id"], r["rows"], r["bad_pair"], r["bad_sum"]) for r in quality.matchup_symmetry(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {("G2", 1, 1, 0), ("G3", 2, 0, 1)}


def test_two_rows_that_face_themselves_are_no_pair(spark):
    from gameform.operators.quality import matchup_symmetry
    from gameform.schemas import DIFFERENTIALS

    names = [d for d, _ in DIFFERENTIALS]
    rows = [("G", team, team, *[0.0] * len(names)) for team in ("A", "B")]
    features = spark.createDataFrame(rows, "game_id string, team string, opponent string, " + ", ".join(f"{n} double" for n in names))
    assert matchup_symmetry(features).count() == 1
