"""Form as known at kick-off, with several games of a team on one day and games put off after a first result."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from gameform.operators import form, history
from gameform.plans.form import FORM_KNOWN_AT_KICKOFF_SQL, form_known_at_kickoff
from gameform.session import checkpoint

from table_checks import same_rows

COLUMNS = """game_id string, season int, game_type string, week int, gameday string, gametime string, away_team string, away_score int,
    home_team string, home_score int, away_rest int, home_rest int, loaded_at timestamp"""


def made_up_records(games: int) -> list[tuple]:
    """Invented schedule records: one side plays in half of the games, and a third of the games get later records."""
    draw, out = random.Random(5), []
    for i in range(games):
        home, away = draw.sample("ABCDEF", 2)
        home = "T" if i % 2 else home
        day = dt.datetime(2024, 9, 1) + dt.timedelta(days=draw.randrange(12))
        loaded = day + dt.timedelta(hours=draw.randrange(12, 90))
        for _ in range(draw.choice([1, 1, 2, 3])):
            score = lambda: draw.choice([None, 3, 7, 10, 14])
            out.append((f"G{i:03}", 2024, "REG", 1, f"{day:%Y-%m-%d}", f"{draw.choice([13, 16, 20])}:00", away, score(), home, score(), 7, 7, loaded))
            loaded += dt.timedelta(hours=draw.randrange(1, 60))
            day += dt.timedelta(days=draw.choice([0, 0, 5]))
    return out


def test_known_form_equals_its_sql_on_crowded_days(spark, odd, scratch):
    spark.createDataFrame(made_up_records(120), COLUMNS).write.parquet(f"{scratch}/schedules.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW schedules AS SELECT * FROM '{scratch}/schedules.parquet/*.parquet'")
    con.execute(f"CREATE VIEW plays AS SELECT * FROM '{odd}/plays.parquet'")
    got = form_known_at_kickoff(spark, scratch).toPandas()
    assert got.known_win_pct_3.notna().sum() > 50
    same_rows(got, con.execute(FORM_KNOWN_AT_KICKOFF_SQL).df())


def test_known_form_sends_no_table_through_the_driver(spark, odd, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(form, "checkpoint", noted)
    monkeypatch.setattr(history, "checkpoint", noted)
    noted(form_known_at_kickoff(spark, odd))
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
