"""Exploration statistics against hand-computed and pandas results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from gameform.operators import profiling


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = profiling.summary_stats(df, ["x"]).first()
    assert (row["n"], row["q25"], row["q50"], row["q75"]) == (4, 1.75, 2.5, 4.75)
    assert math.isclose(row["sd"], pd.Series([1, 2, 3, 10]).std())


def test_all_null_column_gives_zero_count_and_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profiling.summary_stats(df, ["x"]).first()
    assert row["n"] == 0 and row["mean"] is None and row["q50"] is None and row["sd"] is None


def test_histogram_of_three_values(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    rows = profiling.histogram(df, ["x"]).collect()
    counts = {r["bin"]: r["n"] for r in rows}
    assert len(rows) == 20 and sum(counts.values()) == 3
    assert counts[1] == counts[11] == counts[20] == 1
    assert sum(1 for v in counts.values() if v == 0) == 17


def test_histogram_matches_numpy_on_random_values(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=400), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r["n"] for r in profiling.histogram(df, ["x"]).orderBy("bin").collect()]
    want, _ = np.histogram(values, bins=20)
    assert got == list(want)


def test_constant_column_histogram_spans_one(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = profiling.histogram(df, ["x"]).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 1.5 and abs(rows[-1]["bin_end"] - 2.5) < 1e-12
    assert sum(r["n"] for r in rows) == 2


def test_box_whiskers_are_observations_inside_the_fences(spark):
    rows = [(f"g{i}", "T", 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(rows, "game_id string, team string, win int, x double")
    stat = {r["outcome"]: r for r in profiling.box_stats(df, ["x"]).collect()}
    win = stat["Win"]
    assert (win["n"], win["q1"], win["median"], win["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (win["whisker_low"], win["whisker_high"], win["outliers"]) == (1.0, 4.0, 1)
    loss = stat["Loss"]
    assert loss["n"] == 0 and loss["q1"] is None and loss["outliers"] is None
    out = profiling.box_outliers(df, ["x"]).collect()
    assert [(r["game_id"], r["value"]) for r in out] == [("g4", 100.0)]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (4.0, 5.0)], "a double, b double")
    cells = {(r["row_column"], r["col_column"]): r["corr"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None and cells[("b", "b")] is None and cells[("a", "a")] == 1.0


def test_correlation_is_pairwise_complete(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=60)
    b = a * 0.5 + rng.normal(size=60)
    b[::7] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b})
    df = spark.createDataFrame([(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)], "a double, b double")
    cells = {(r["row_column"], r["col_column"]): r["corr"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert math.isclose(cells[("a", "b")], pdf.corr().loc["a", "b"], rel_tol=1e-9)
    assert cells[("a", "b")] == cells[("b", "a")]


def test_bins_keep_empty_groups(spark):
    df = spark.createDataFrame([(-1.01, 1), (-0.5, 0), (0.1, 1), (1.01, None), (2.0, 1)], "win_pct_diff_3 double, win int")
    rows = {r["win_pct_bin"]: r for r in profiling.binned_win_rate(df).collect()}
    assert len(rows) == 5
    assert rows["Very Negative"]["n_games"] == 1 and rows["Very Negative"]["win_rate"] == 0.0
    assert rows["Negative"]["n_games"] == 0 and rows["Negative"]["win_rate"] is None
    assert rows["Very Positive"]["n_games"] == 0


def test_missingness_orders_by_count_then_name(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, 2)], "b int, a int, c int")
    rows = [(r["column"], r["missing_count"], r["missing_pct"]) for r in profiling.missingness(df).collect()]
    assert rows == [("a", 2, 1.0), ("b", 1, 0.5), ("c", 0, 0.0)]


def test_outcome_summary_always_has_both_outcomes(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (None, 9.0)], "win int, x double")
    rows = {r["outcome"]: r for r in profiling.outcome_summary(df, ["x"]).collect()}
    assert rows["Win"]["median"] == 1.5 and rows["Win"]["mean"] == 1.5
    assert rows["Loss"]["mean"] is None and rows["Loss"]["median"] is None


def test_approximate_quartiles_stay_within_rank_tolerance(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = profiling.summary_stats(df, ["x"], approx=True).first()
    ordered = np.sort(values)
    for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        rank = int(np.searchsorted(ordered, row[key])) + 1
        assert abs(rank - p * len(values)) <= 0.01 * len(values)


def test_table_profile_lists_every_column(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    rows = [tuple(r) for r in profiling.table_profile(df).collect()]
    assert rows == [(1, "id", "bigint", 2, 2), (2, "name", "string", 2, 2)]


def test_team_form_quartiles_keep_teams_without_values(spark):
    columns = "season int, team string, epa_diff_3 double, win_pct_diff_3 double, turnover_diff_3 double, point_diff_gap_3 double"
    rows = [(2023, "A", x, None, 1.0, 0.0) for x in (1.0, 2.0, 3.0, 10.0)] + [(2023, "B", None, None, None, None)]
    found = {(r.team, r.column): tuple(r)[3:] for r in profiling.team_form_quartiles(spark.createDataFrame(rows, columns)).collect()}
    assert len(found) == 8
    assert found["A", "epa_diff_3"] == (4, 1.75, 2.5, 4.75)
    assert found["A", "win_pct_diff_3"] == found["B", "epa_diff_3"] == (0, None, None, None)
