"""Forecasts and weekly backtests against separate plain fits."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from plain_models import plain_fit

from gameform.operators.backtest import walk_forward
from gameform.operators.form import latest_results
from gameform.operators.modeling import FeatureSet, feature_sets_from, model_rows
from gameform.plans.features import load_features, load_stages
from gameform.plans.forecasts import upcoming_game_forecast
from gameform.sources.raw import read_feature_sets


def same_backtest(got: list, rows: pd.DataFrame, sets: list[FeatureSet], season: int) -> None:
    rows = rows[rows.win.notna()]
    tested = sorted(rows[rows.season == season].week.unique())
    assert sorted((r.model_name, r.week) for r in got) == sorted((fs.name, w) for fs in sets for w in tested)
    features = {fs.name: fs.features for fs in sets}
    for r in got:
        train = rows[(rows.season < season) | ((rows.season == season) & (rows.week < r.week))]
        test = rows[(rows.season == season) & (rows.week == r.week)]
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        if train.win.nunique() < 2:
            assert r.accuracy is None and r.log_loss is None
            continue
        p = plain_fit(train, features[r.model_name])(test)
        right = np.where(abs(p - 0.5) <= 1e-4, 0.5, (p > 0.5) == (test.win == 1))
        assert r.accuracy == pytest.approx(right.mean())
        assert r.log_loss == pytest.approx(-np.log(np.where(test.win == 1, p, 1 - p)).mean(), rel=1e-6)


def test_backtest_equals_separate_fits(spark, odd):
    sets = feature_sets_from(read_feature_sets(spark, odd))
    rows = model_rows(load_features(spark, odd))
    same_backtest(walk_forward(rows, sets, 2025).collect(), rows.toPandas(), sets, 2025)


def test_later_rows_change_no_week(spark):
    """Made-up rows with missing and constant values; the first week has no earlier losses."""
    rng = random.Random(4)
    rows = [(2024, 1, 1, 1.0, 0.3, None)] * 3
    rows += [(2025, w, rng.choice([0, 1, None]), rng.gauss(0, 1), 0.3, rng.choice([None, 1.0, 7.0])) for w in (2, 3, 5) for _ in range(40)]
    sets = [FeatureSet("one", 1, ["x"]), FeatureSet("all", 2, ["x", "same", "holes"])]
    frame = lambda rows: spark.createDataFrame(rows, "season int, week int, win int, x double, same double, holes double")
    got = walk_forward(frame(rows + [(2026, 1, 0, 9.0, 9.0, 9.0)]), sets, 2025).collect()
    same_backtest(got, frame(rows).toPandas(), sets, 2025)
    early = walk_forward(frame([r for r in rows if r[1] < 5]), sets, 2025).collect()
    values = lambda rows: {(r.model_name, r.week): pytest.approx((r.train_rows, r.test_rows, r.accuracy, r.log_loss), rel=1e-9) for r in rows if r.log_loss}
    assert {(r.model_name, r.week): (r.train_rows, r.test_rows, r.accuracy, r.log_loss) for r in got if r.week < 5 and r.log_loss} == values(early)
    assert walk_forward(frame([]), sets, 2025).collect() == []


def test_latest_results_pass_over_games_without_one(spark):
    rng = random.Random(2)
    rows = [(f"g{i:03}", rng.choice("ab"), rng.choice([None, *[dt.date(2025, 1, d) for d in (1, 2, 3, 9, 20)]]), rng.choice([0, 1, None])) for i in range(80)]
    got = {(r.game_id, r.team): list(r.latest) for r in latest_results(spark.createDataFrame(rows, "game_id string, team string, gameday date, win int")).collect()}
    place = lambda r: (r[2] is not None, r[2], r[0]) if r[2] else (False, dt.date.min, r[0])
    for row in rows:
        before = [r[3] for r in sorted(rows, key=place) if r[1] == row[1] and place(r) < place(row) and r[3] is not None]
        assert got[row[0], row[1]] == before[-3:]


def test_forecast_equals_a_plain_one_and_replaces_the_last(spark, odd, scratch):
    upcoming_game_forecast(spark, odd, out_dir=scratch)
    got = upcoming_game_forecast(spark, odd, out_dir=scratch).toPandas()
    features = model_rows(load_features(spark, odd)).toPandas()
    probability = plain_fit(features[features.win.notna()], ["win_pct_diff_3"])
    base = load_stages(spark, odd).team_games_base.toPandas()
    base = base.sort_values(["gameday", "game_id"], na_position="first").reset_index(drop=True)

    def form(game: str, team: str) -> float | None:
        series = base[base.team == team]
        before = series[series.index < series[series.game_id == game].index[0]].win.dropna()
        return before.tail(3).mean() if len(before) >= 3 else None

    upcoming = base[base.win.isna() & (base.is_home == 1)]
    assert sorted(got.game_id) == sorted(upcoming.game_id) and len(got)
    for r in got.itertuples():
        home, away = form(r.game_id, r.home_team), form(r.game_id, r.away_team)
        if home is None or away is None:
            assert pd.isna(r.home_win_prob) and pd.isna(r.away_win_prob) and r.favourite is None
            continue
        p = probability(pd.DataFrame({"win_pct_diff_3": [home - away, away - home]}))
        assert [r.home_win_prob, r.away_win_prob] == pytest.approx(list(p), rel=1e-4)
        assert r.favourite == (None if abs(p[0] - p[1]) < 1e-6 else r.home_team if p[0] > p[1] else r.away_team)
