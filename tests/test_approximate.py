"""Approximate box statistics and medians against sorted values: ranks may be off by one in ten thousand rows."""

from __future__ import annotations

import numpy as np
import pytest

from gameform.operators import profiling


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    return {code: np.round(rng.standard_t(3, size=n), 2) for code, n in ((0, 801), (1, 1200))}


@pytest.fixture(scope="module")
def rows(spark, values):
    data = [(f"g{i}", "T", code, float(x)) for code, xs in values.items() for i, x in enumerate(xs)]
    data += [("g-null", "T", 1, None), ("g-unplayed", "T", None, 99.0)]
    return spark.createDataFrame(data, "game_id string, team string, win int, form double")


def assert_near_rank(values: np.ndarray, got: float, share: float) -> None:
    """``got`` is one of the values at, or one place beside, the rank of ``share``."""
    ordered, at = np.sort(values), share * (len(values) - 1)
    assert ordered[max(0, int(np.floor(at)) - 1)] <= got <= ordered[min(len(values) - 1, int(np.ceil(at)) + 1)]


def test_box_stats(rows, values):
    found = {r["outcome"]: r for r in profiling.box_stats(rows, ["form"], approx=True).collect()}
    assert len(found) == 2
    for label, code in profiling.OUTCOMES:
        r, x = found[label], values[code]
        assert r["n"] == len(x)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_near_rank(x, r[name], share)
        reach = 1.5 * (r["q3"] - r["q1"])
        inside = x[(x >= r["q1"] - reach) & (x <= r["q3"] + reach)]
        assert (r["whisker_low"], r["whisker_high"]) == (inside.min(), inside.max())
        assert r["outliers"] == len(x) - len(inside) > 0


def test_outcome_medians(rows, values):
    found = {r["outcome"]: r for r in profiling.outcome_summary(rows, ["form"], approx=True).collect()}
    assert len(found) == 2
    for label, code in profiling.OUTCOMES:
        assert found[label]["mean"] == pytest.approx(values[code].mean())
        assert_near_rank(values[code], found[label]["median"], 0.5)
