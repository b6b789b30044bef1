"""Exact quantiles by rank selection against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np

from gameform.operators.quantiles import exact_quantiles, value_counts

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_bracketed_selection_is_exact_on_large_groups_with_ties(spark):
    rng = np.random.default_rng(21)
    hot = np.round(rng.normal(size=4000), 2)
    cold = rng.integers(0, 5, size=300).astype(float)
    tiny = np.array([3.5])
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("tiny", float(v)) for v in tiny]
    rows += [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, "v", ["g"], PROBS).collect()}
    for name, values in (("hot", hot), ("cold", cold), ("tiny", tiny)):
        n, q = got[name]
        assert n == len(values)
        want = np.quantile(values, PROBS, method="linear")
        assert np.allclose(q, want, rtol=0, atol=1e-12), name
    assert "empty" not in got


def test_whole_ranking_for_small_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0)], "g string, v double")
    row = exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75]).first()
    assert row["q"] == [1.75, 2.5, 4.75]


def test_a_column_of_two_values_is_two_rows_to_rank(spark):
    df = spark.range(10_000).selectExpr("'g' AS g", "CAST(id % 2 AS double) AS v")
    assert value_counts(df, "v", ["g"]).count() == 2
    assert exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75]).first()["q"] == [0.0, 0.5, 1.0]
