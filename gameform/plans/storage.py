"""Storage jobs: landing, exports, partitioned writes and the catalog load.

Each job writes below a folder it is given (by default a fresh folder below
the session's shared checkpoint folder) and returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.ordering import numbered
from gameform.plans import exploration, models
from gameform.plans.features import load_features, load_stages, write_stages
from gameform.schemas import MODEL_FEATURES, STAGES
from gameform.session import join_path, run_dir
from gameform.sources import catalog, ingest
from gameform.sources.raw import read_plays, read_schedules
from gameform.sources.sinks import csv_scan, csv_sink, parquet_sink


def season_ingest(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = ingest.DEFAULT_SEASONS, dest_dir: str | None = None
) -> DataFrame:
    """Land schedules and plays of ``seasons`` partitioned by season; rows per (source, season)."""
    dest_dir = dest_dir or run_dir(spark, "landing")
    return ingest.landed_counts(ingest.season_ingest(spark, source_dir, dest_dir, seasons))


def export_stage_csv(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, stage: str = "model_features"
) -> DataFrame:
    """Write the table of ``stage`` as headed CSV, read it back with the declared types.

    Of the feature table only the keys, the label and two differentials are returned.
    """
    out_dir = out_dir or run_dir(spark, "csv")
    path = join_path(out_dir, stage)
    if stage != "model_features":
        csv_sink(getattr(load_stages(spark, source_dir), stage), path, STAGES[stage])
        return csv_scan(spark, path, STAGES[stage])
    csv_sink(load_features(spark, source_dir), path, MODEL_FEATURES)
    back = csv_scan(spark, path, MODEL_FEATURES)
    return back.select("game_id", "team", "gameday", "win", "win_pct_diff_3", "epa_diff_3")


def write_features_by_season(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table partitioned by season (overwriting); rows per season read back."""
    out_dir = out_dir or run_dir(spark, "by-season")
    path = join_path(out_dir, "model_features")
    features = load_features(spark, source_dir)
    parquet_sink(features, path, MODEL_FEATURES, partition_by=["season"])
    back = spark.read.parquet(path)
    return back.groupBy(F.col("season").cast("int").alias("season")).agg(F.count(F.lit(1)).alias("rows"))


def sorted_team_games_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write team rows in (season, week, game_id, team) order with a row number; return them."""
    out_dir = out_dir or run_dir(spark, "sorted")
    base = load_stages(spark, source_dir).team_games_base
    order = ["season", "week", "game_id", "team"]
    rows = numbered(base, order).select("row_number", *order, "win")
    path = join_path(out_dir, "team_games_base_sorted")
    rows.orderBy("row_number").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("row_number")


def load_report_tables(
    spark: SparkSession, source_dir: str, database: str | None = None, out_dir: str | None = None, recreate: bool = True
) -> DataFrame:
    """Create the report tables, then append the five stage outputs after the key check.

    Without ``recreate`` the rows are added to the tables that ``database`` already has.
    """
    out_dir = out_dir or run_dir(spark, "catalog")
    database = database or "gameform_" + out_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    if recreate:
        catalog.create_report_tables(spark, database, join_path(out_dir, "warehouse"))
    stages = write_stages(spark, read_schedules(spark, source_dir), read_plays(spark, source_dir), join_path(out_dir, "stages"))
    return catalog.load_report_tables(spark, stages, database, join_path(out_dir, "staging"))


def append_season_to_report_tables(
    spark: SparkSession, source_dir: str, database: str, season: int = 2025, out_dir: str | None = None
) -> DataFrame:
    """Add the stage rows of ``season`` to the standing report tables of ``database``; rows per table before and after.

    Stages are computed over all seasons, so the season's first games have form from the season before. A season that is
    there already fails the key check and changes nothing.
    """
    out_dir = out_dir or run_dir(spark, "catalog")
    stages = write_stages(spark, read_schedules(spark, source_dir), read_plays(spark, source_dir), join_path(out_dir, "stages"))
    added = {name: rows.filter(F.col("season") == season) for name, rows in stages.items()}
    return catalog.append_stages(spark, added, database, join_path(out_dir, "staging"))


def export_all_stages_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all five stage tables as headed CSV, read them back typed, and report every column's filled values."""
    out_dir = out_dir or run_dir(spark, "csv")
    stages = write_stages(spark, read_schedules(spark, source_dir), read_plays(spark, source_dir), join_path(out_dir, "stages"))
    report = None
    for name, columns in STAGES.items():
        path = join_path(out_dir, "csv", name)
        csv_sink(stages[name], path, columns)
        back = csv_scan(spark, path, columns)
        counts = back.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c, _ in columns])
        lines = [
            F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.lit(t).alias("type"), F.col("_rows").alias("rows"), F.col(c).alias("filled"))
            for i, (c, t) in enumerate(columns, 1)
        ]
        part = counts.select(F.lit(name).alias("stage"), F.inline(F.array(*lines)))
        report = part if report is None else report.unionByName(part)
    return report


def dashboard_extracts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the dashboard's result tables as headed CSV, one folder per table."""
    out_dir = out_dir or run_dir(spark, "extracts")
    run = models.fit_models(spark, source_dir)
    comparison = run.comparison()
    preds = run.best_predictions()
    tables = {
        "model_comparison": comparison,
        "best_model_test_predictions": preds,
        "best_model_coefficients": run.coefficients(),
        "home_away_win_rate": exploration.home_away_win_rate(spark, source_dir),
        "win_pct_bin_summary": exploration.binned_win_rate(spark, source_dir),
    }
    counts = []
    for name, df in tables.items():
        path = join_path(out_dir, name)
        csv_sink(df, path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
