"""Team history: lags and rolling means from earlier games only, across buckets and seasons."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gameform.operators.history import add_history, previous_values, prev_name, rolling_mean
from gameform.schemas import TEAM_GAMES_WITH_STATS


def _series(spark, values, days=None, team="A"):
    days = days or [dt.date(2024, 9, 1) + dt.timedelta(days=7 * i) for i in range(len(values))]
    rows = [(f"g{i:03d}", team, d, v) for i, (d, v) in enumerate(zip(days, values))]
    return spark.createDataFrame(rows, "game_id string, team string, gameday date, x double")


def test_rolling_mean_needs_a_full_window(spark):
    df = _series(spark, [10.0, 20.0, 30.0, None, 50.0, 60.0, 70.0, 80.0])
    out = previous_values(df, ["x"], 3).withColumn("r", rolling_mean("x", 3)).orderBy("game_id")
    assert [r["r"] for r in out.collect()] == [None, None, None, 20.0, None, None, None, 60.0]


def test_history_crosses_seasons(spark):
    days = [dt.date(2024, 9, 1), dt.date(2024, 9, 8), dt.date(2024, 9, 15), dt.date(2025, 9, 7)]
    df = _series(spark, [1.0, 0.0, 1.0, 0.0], days)
    last = previous_values(df, ["x"], 3).withColumn("r", rolling_mean("x", 3)).orderBy("gameday").collect()[-1]
    assert last[prev_name("x", 1)] == 1.0
    assert abs(last["r"] - 2 / 3) < 1e-12


def _plain_window(pdf: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Brute force: sort each team's rows (null days first, then game_id) and shift."""
    pdf = pdf.copy()
    pdf["_day"] = pdf["gameday"].map(lambda d: (0, dt.date.min) if d is None else (1, d))
    pdf = pdf.sort_values(["team", "_day", "game_id"], kind="mergesort")
    for i in range(1, depth + 1):
        pdf[f"p{i}"] = pdf.groupby("team")["x"].shift(i)
    return pdf


def test_bucketed_lags_equal_a_plain_team_window_on_many_games_per_day(spark):
    rng = random.Random(7)
    rows = []
    # One hot team with up to six games a day, a few null days, and two ordinary teams.
    for team, per_day in (("HOT", 6), ("B", 1), ("C", 1)):
        for d in range(25):
            day = None if rng.random() < 0.05 else dt.date(2024, 9, 1) + dt.timedelta(days=d)
            for g in range(rng.randint(0, per_day)):
                x = None if rng.random() < 0.1 else float(rng.randint(0, 40))
                rows.append((f"G{d:02d}_{g}_{team}", team, day, x))
    df = spark.createDataFrame(rows, "game_id string, team string, gameday date, x double")
    got = previous_values(df, ["x"], 4).toPandas()
    want = _plain_window(pd.DataFrame(rows, columns=["game_id", "team", "gameday", "x"]), 4)
    merged = got.merge(want, on=["game_id", "team"])
    assert len(merged) == len(rows)
    for i in range(1, 5):
        a, b = merged[prev_name("x", i)], merged[f"p{i}"]
        assert ((a.isna() & b.isna()) | (a == b)).all(), i


def test_history_stage_matches_spark_row_frames(spark):
    rows = []
    for i in range(12):
        rows.append(
            (f"g{i:02d}", 2024, i + 1, dt.date(2024, 9, 1) + dt.timedelta(days=3 * (i // 2)), "A", "B",
             10 + i, 7 + (i * 3) % 11, 7, i % 2, int(10 + i > 7 + (i * 3) % 11),
             60, 0.1 * i if i != 4 else None, 30, 30, 1, 0, 0.5, 1)
        )
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in TEAM_GAMES_WITH_STATS))
    out = add_history(df).orderBy("game_id").toPandas()
    w = Window.partitionBy("team").orderBy(F.col("gameday").asc_nulls_first(), "game_id").rowsBetween(-3, -1)
    ref = (
        df.withColumn("c", F.count("off_epa_per_play").over(w))
        .withColumn("m", F.when(F.col("c") == 3, F.avg("off_epa_per_play").over(w)))
        .orderBy("game_id")
        .toPandas()
    )
    a, b = out["rolling_off_epa_3"], ref["m"]
    assert ((a.isna() & b.isna()) | ((a - b).abs() < 1e-12)).all()
    assert pd.isna(out["prev_points_for"].iloc[0])
    assert out["prev_points_for"].iloc[1] == 10.0


def test_history_plan_partitions_by_team_and_bucket(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0])
    plan = previous_values(df, ["x"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan
    assert "Window" in plan
