"""Values of the dashboard tables, on small rows with ties, nulls and repeats."""

from __future__ import annotations

import pandas as pd
import pytest

from gameform.operators import dashboard
from gameform.plans import features, models
from gameform.schemas import MODEL_REQUIRED

COEFFICIENTS = [("a", 0.5, 1), ("b", -0.2, 2), ("c", 0.5, 3), ("d", -0.9, 4)]


@pytest.fixture()
def coefficients(spark):
    return spark.createDataFrame(COEFFICIENTS, "feature string, coefficient double, position int")


def test_extreme_coefficients_rank_from_both_ends(coefficients):
    got = {(r["end"], r["rank"]): r["feature"] for r in dashboard.extreme_coefficients(coefficients, 2).collect()}
    assert got == {("top", 1): "a", ("top", 2): "c", ("bottom", 1): "d", ("bottom", 2): "b"}


def test_extreme_coefficients_overlap_in_a_short_list(coefficients):
    got = dashboard.extreme_coefficients(coefficients, 10).collect()
    ends = {e: [r["feature"] for r in sorted(got, key=lambda r: r["rank"]) if r["end"] == e] for e in ("top", "bottom")}
    assert ends == {"top": ["a", "c", "b", "d"], "bottom": ["d", "b", "c", "a"]}


def test_kpi_coefficients_sum_repeated_features(spark):
    df = spark.createDataFrame([("a", 0.5), ("a", 0.25), ("b", -1.0)], "feature string, coefficient double")
    assert {tuple(r) for r in dashboard.kpi_coefficients(df).collect()} == {("a", 0.75), ("b", -1.0)}


def test_kpi_model_accuracy_of_a_missing_model_is_null(spark):
    df = spark.createDataFrame([("m", 0.5), ("n", 0.75)], "model_name string, accuracy double")
    assert tuple(dashboard.kpi_model_accuracy(df, "n").first()) == ("n", 0.75)
    assert tuple(dashboard.kpi_model_accuracy(df, "other").first()) == ("other", None)


def test_model_row_counts_split_every_feature_row(spark, odd):
    rows = features.build_model_features(spark, odd).select(*dict.fromkeys([*MODEL_REQUIRED, "win", "season"])).toPandas()

    def split(row: pd.Series) -> str:
        if row[MODEL_REQUIRED].isna().any():
            return "incomplete"
        if pd.isna(row["win"]):
            return "unlabelled"
        return {2024: "train", 2025: "test"}.get(row["season"], "other")

    expected = rows.apply(split, axis=1).value_counts().to_dict()
    assert {r["split"]: r["rows"] for r in models.model_row_counts(spark, odd).collect()} == expected
