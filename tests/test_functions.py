"""Scalar rules: win labels, strict dates, NaN handling, form bins and report rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gameform.functions import bin_label, bin_order, decimal_mean, decimal_round, nan_to_null, strict_date, win_label


def test_tie_is_a_loss_for_both_sides_and_null_scores_give_null(spark):
    df = spark.createDataFrame([(17, 17), (20, 17), (None, 3), (3, None)], "a int, b int")
    got = [r[0] for r in df.select(win_label("a", "b")).collect()]
    assert got == [0, 1, None, None]


def test_strict_date_accepts_only_real_iso_dates(spark):
    df = spark.createDataFrame(
        [("2024-02-29",), ("2024-02-30",), ("bad",), ("09/05/2024",), (" 2024-09-05",), ("2024-9-5",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(nan_to_null("x")).collect()]
    assert got == [1.0, None, None]


def test_form_bins_are_right_closed_and_bounded(spark):
    df = spark.createDataFrame([(-1.01,), (-0.5,), (0.1,), (1.01,), (2.0,), (None,)], "x double")
    rows = df.select(bin_label("x"), bin_order("x")).collect()
    assert [tuple(r) for r in rows] == [
        (None, None),
        ("Very Negative", 1),
        ("Near Zero", 3),
        ("Very Positive", 5),
        (None, None),
        (None, None),
    ]


def test_report_mean_rounds_half_up_in_decimal(spark):
    # One win in 32 rows is 0.03125, which rounds half-up to 0.0313.
    df = spark.createDataFrame([(1,)] + [(0,)] * 31, "win int")
    assert df.agg(decimal_mean("win")).first()[0] == 0.0313
    one = spark.createDataFrame([(0.03125,), (-0.03125,)], "x double")
    assert [r[0] for r in one.select(decimal_round("x")).collect()] == [0.0313, -0.0313]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2024-01-01", 1.0)], "s string, x double")
    plan = df.select(strict_date("s"), nan_to_null(F.col("x")))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
