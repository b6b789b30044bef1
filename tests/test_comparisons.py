"""Comparisons of the outcome models with each other and with the betting line, against plain fits."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest
from plain_models import plain_fit

from gameform.operators.modeling import feature_sets_from, model_rows
from gameform.plans.comparisons import form_beyond_betting_line, game_lines, log_loss, model_differences
from gameform.plans.features import load_features
from gameform.plans.models import holdout_probabilities
from gameform.sources.raw import read_feature_sets, read_schedules


def plain_loss(p, win) -> np.ndarray:
    return -np.log(np.where(win == 1, p, 1 - p))


def test_differences_equal_those_of_the_probabilities(spark, odd):
    rows = holdout_probabilities(spark, odd).where("win is not null").toPandas()
    rows["loss"] = plain_loss(rows.pred_prob, rows.win)
    losses = rows.pivot(index=["game_id", "team"], columns="model_name", values="loss")
    got = {(r.model_a, r.model_b): r for r in model_differences(spark, odd).collect()}
    names = [fs.name for fs in feature_sets_from(read_feature_sets(spark, odd))]
    assert set(got) == set(combinations(names, 2))
    for (a, b), r in got.items():
        gain = losses[a] - losses[b]
        by_game = (gain - gain.mean()).groupby("game_id").sum()
        assert r.games == len(by_game) > 0
        assert r.mean_gain == pytest.approx(gain.mean(), rel=1e-2, abs=1e-5)
        assert r.std_error == pytest.approx(math.sqrt((by_game**2).sum()) / len(gain), rel=1e-2, abs=1e-5)


def test_line_losses_equal_plain_fits(spark, odd):
    rows = model_rows(load_features(spark, odd)).where("win is not null").toPandas()
    lines = {r.game_id: r.line for r in game_lines(read_schedules(spark, odd, spread_line="double")).collect()}
    rows["line"] = [(lines[g] if home else -lines[g]) if lines[g] is not None else None for g, home in zip(rows.game_id, rows.is_home)]
    train, test = rows[rows.season == 2024], rows[rows.season == 2025]
    loss = lambda features: plain_loss(plain_fit(train, features)(test), test.win).mean()
    got = {r.model_name: r for r in form_beyond_betting_line(spark, odd).collect()}
    sets = feature_sets_from(read_feature_sets(spark, odd))
    assert set(got) == {fs.name for fs in sets}
    for fs in sets:
        r = got[fs.name]
        assert r.test_rows == len(test) > 0
        assert [r.form_loss, r.line_loss, r.both_loss] == pytest.approx([loss(fs.features), loss(["line"]), loss([*fs.features, "line"])], rel=1e-4)


def test_line_is_that_of_the_latest_regular_record(spark):
    """Made-up records: a correction, a postseason record that came later, and lines that are no numbers."""
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [("a", "REG", 3.0, day(1)), ("a", "REG", -2.5, day(2)), ("a", "REG", -2.5, day(2)), ("a", "DIV", 9.0, day(3)), ("b", "REG", math.nan, day(1)), ("c", "REG", -math.inf, day(1))]
    got = game_lines(spark.createDataFrame(rows, "game_id string, game_type string, spread_line double, loaded_at timestamp"))
    assert {r.game_id: r.line for r in got.collect()} == {"a": -2.5, "b": None, "c": None}


def test_log_loss_stays_finite(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, 900.0), (0, 900.0), (0, -2.0)], "win int, score double")
    got = [r[0] for r in rows.select(log_loss(rows.score)).collect()]
    assert got == pytest.approx([math.log(2), 0.0, 900.0, math.log1p(math.exp(-2))])
