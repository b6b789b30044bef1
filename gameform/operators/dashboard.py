"""Dashboard worksheets as result tables.

Each worksheet aggregates one exported result table: a KPI tile, a
leaderboard, bar values per label. They are small group-bys over result
tables that already hold one row per label, so the sums equal the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kpi_model_accuracy(comparison: DataFrame, model_name: str = "win_pct_only") -> DataFrame:
    """One row: ``model_name`` and the summed accuracy of its comparison rows (null if none)."""
    picked = comparison.filter(F.col("model_name") == F.lit(model_name))
    return picked.agg(F.sum("accuracy").alias("accuracy")).select(
        F.lit(model_name).alias("model_name"), "accuracy"
    )


def kpi_coefficients(coefficients: DataFrame) -> DataFrame:
    """Summed coefficient per feature."""
    return coefficients.groupBy("feature").agg(F.sum("coefficient").alias("coefficient"))


def correct_vs_incorrect(correctness: DataFrame) -> DataFrame:
    """Per correctness label: rows and the sums of the flag, probability, prediction and label."""
    return correctness.groupBy("correctness").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_correct").cast("bigint").alias("is_correct_sum"),
        F.sum("pred_prob").alias("pred_prob_sum"),
        F.sum("pred_win").cast("bigint").alias("pred_win_sum"),
        F.sum("win").cast("bigint").alias("win_sum"),
    )


def location_win_rate(home_away: DataFrame) -> DataFrame:
    """Summed win rate per location label."""
    return (
        home_away.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum("win").alias("win"))
    )


def model_leaderboard(comparison: DataFrame, set_order: dict[str, int]) -> DataFrame:
    """Summed accuracy per model, highest first, ties by declared set order."""
    order = F.create_map(*[x for name, o in set_order.items() for x in (F.lit(name), F.lit(o))])
    return (
        comparison.groupBy("model_name")
        .agg(F.sum("accuracy").alias("accuracy"))
        .orderBy(F.col("accuracy").desc_nulls_last(), order[F.col("model_name")].asc(), F.col("model_name"))
    )


def accuracy_by_team(correctness: DataFrame) -> DataFrame:
    """Mean correctness flag and rows per team."""
    return correctness.groupBy("team").agg(
        F.avg(F.col("is_correct").cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("rows")
    )


def form_bin_win_rate(bins: DataFrame) -> DataFrame:
    """Summed win rate per recent-form bin, in bin order."""
    return (
        bins.groupBy("bin_order", "win_pct_bin")
        .agg(F.sum("win_rate").alias("win_rate"))
        .orderBy("bin_order")
    )


def extreme_coefficients(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest coefficients tagged 'top' and the ``k`` smallest 'bottom'.

    ``coefficients`` has one row per model input (feature, coefficient,
    position), so the unpartitioned ranking windows stay tiny. The order is
    coefficient descending, ties by position; ranks count from each end, and
    the two lists overlap below 2k features.
    """
    down = Window.orderBy(F.col("coefficient").desc(), F.col("position").asc())
    up = Window.orderBy(F.col("coefficient").asc(), F.col("position").desc())
    ranked = coefficients.withColumns({"_top": F.row_number().over(down), "_bottom": F.row_number().over(up)})
    top = ranked.filter(F.col("_top") <= k).select(
        F.lit("top").alias("end"), F.col("_top").cast("int").alias("rank"), "feature", "coefficient"
    )
    bottom = ranked.filter(F.col("_bottom") <= k).select(
        F.lit("bottom").alias("end"), F.col("_bottom").cast("int").alias("rank"), "feature", "coefficient"
    )
    return top.unionByName(bottom)
