"""Health checks of the built tables: pairing, coverage and census counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.schemas import DIFFERENTIALS

SUM_TOLERANCE = 1e-9


def matchup_symmetry(features: DataFrame, tolerance: float = SUM_TOLERANCE) -> DataFrame:
    """Games whose rows are not one mirrored pair with opposite differentials.

    Per game: ``rows``; ``bad_pair`` 0 only for exactly two rows whose teams
    are each other's opponents; ``bad_sum``, for a two-row game, the number of
    differentials present on both rows that do not sum to zero. Plain
    aggregates (min and max of the team codes) test the pairing, so no group
    is ever collected.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min("team").alias("_t0"),
        F.max("team").alias("_t1"),
        F.min("opponent").alias("_o0"),
        F.max("opponent").alias("_o1"),
        F.count("team").alias("_nt"),
        F.count("opponent").alias("_no"),
        F.count_if(F.col("team") == F.col("opponent")).alias("_own"),
    ]
    for d, _ in DIFFERENTIALS:
        aggs += [F.count(d).alias(f"_{d}_n"), F.sum(d).alias(f"_{d}_s")]
    g = features.groupBy("game_id").agg(*aggs)
    paired = (
        (F.col("rows") == 2)
        & (F.col("_nt") == 2)
        & (F.col("_no") == 2)
        & (F.col("_own") == 0)
        & (F.col("_t0") != F.col("_t1"))
        & (F.col("_t0") == F.col("_o0"))
        & (F.col("_t1") == F.col("_o1"))
    )
    bad_sum = F.lit(0)
    for d, _ in DIFFERENTIALS:
        off = (F.col("rows") == 2) & (F.col(f"_{d}_n") == 2) & (F.abs(F.col(f"_{d}_s")) > tolerance)
        bad_sum = bad_sum + off.cast("int")
    out = g.select("game_id", "rows", F.when(paired, 0).otherwise(1).alias("bad_pair"), bad_sum.alias("bad_sum"))
    return out.filter((F.col("bad_pair") == 1) | (F.col("bad_sum") > 0))


def stats_coverage(team_games_with_stats: DataFrame) -> DataFrame:
    """Per season: rows, rows without counted plays, of those the played ones, coverage."""
    no_plays = F.col("offensive_plays").isNull()
    out = team_games_with_stats.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(no_plays).alias("no_plays"),
        F.count_if(no_plays & F.col("win").isNotNull()).alias("played_no_plays"),
    )
    return out.withColumn("coverage", F.lit(1.0) - F.col("no_plays") / F.col("rows"))


def feature_table_census(features: DataFrame) -> DataFrame:
    """One row of health counts of the feature table."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("team", "season", "week").alias("distinct_keys"),
        F.count_distinct("team").alias("teams"),
        F.count_if(F.col("team") == F.col("opponent")).alias("self_games"),
        F.count_if(
            F.col("points_for").isNotNull() & (F.col("points_for") == F.col("points_against"))
        ).alias("tied_rows"),
        F.count_if(F.col("offensive_plays").isNull()).alias("no_play_rows"),
        F.count_if(F.col("win_pct_diff_3").isNull()).alias("null_win_pct_diff"),
        F.count_if(F.col("epa_diff_3").isNotNull()).alias("epa_diff_rows"),
        F.count_if(F.col("epa_diff_3").isNotNull() & (F.col("season") == 2024)).alias("epa_diff_rows_2024"),
    )
