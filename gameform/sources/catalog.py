"""Catalog tables for the report layer, and a gated append of the stage outputs.

:func:`create_report_tables` drops and recreates the five report tables with
their declared types. :func:`append_stages` checks the games key over the new
rows plus the rows already stored, and appends nothing when any key is null
or repeated.

An append is all or none. Rows are stored in partitions by load, and each
report table is a view of the loads named in ``committed_loads``. The five
writes of a load stay invisible until its one row there makes them all count.
A load that breaks off before leaves every report table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.validation import primary_key_check
from gameform.schemas import STAGES, conform
from gameform.session import join_path
from gameform.sources.sinks import parquet_sink

REPORT_TABLES = ["games", "team_games_base", "team_games_with_stats", "team_games_with_rolling", "model_features"]


MESSAGE_IDS = 20


class KeyViolation(ValueError):
    """Raised when a load would store a null or repeated key."""


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t.upper()}" for n, t in columns)


def create_report_tables(spark: SparkSession, database: str, location: str) -> None:
    """Drop the five report tables of ``database`` if present and recreate them empty."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.committed_loads")
    spark.sql(f"CREATE TABLE `{database}`.committed_loads (load_id STRING) USING parquet")
    for name in REPORT_TABLES:
        spark.sql(f"DROP VIEW IF EXISTS `{database}`.`{name}`")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}_by_load`")
        # Managed tables: dropping one removes its rows, so the new one is empty.
        spark.sql(f"CREATE TABLE `{database}`.`{name}_by_load` ({_ddl(STAGES[name])}, load_id STRING) USING parquet PARTITIONED BY (load_id)")
        columns = ", ".join(f"`{c}`" for c, _ in STAGES[name])
        spark.sql(
            f"CREATE VIEW `{database}`.`{name}` AS SELECT {columns} FROM `{database}`.`{name}_by_load` "
            f"WHERE load_id IN (SELECT load_id FROM `{database}`.committed_loads)"
        )


def _check_games(games: DataFrame, existing: DataFrame, staging_dir: str) -> None:
    violations_path = join_path(staging_dir, "key_violations")
    parquet_sink(primary_key_check(games, existing), violations_path)
    violations = games.sparkSession.read.parquet(violations_path)
    total = violations.count()
    if total:
        shown = violations.orderBy(F.col("game_id").asc_nulls_first()).limit(MESSAGE_IDS).collect()
        ids = ", ".join(str(r["game_id"]) for r in shown)
        more = f" and {total - len(shown)} more (all listed in {violations_path})" if total > len(shown) else ""
        raise KeyViolation(f"games key check failed for game_id values: {ids}{more}")


def append_stages(spark: SparkSession, stages: dict[str, DataFrame], database: str, staging_dir: str) -> DataFrame:
    """Append each stage to its report table by column name, all five or none, after the games key check.

    Raises :class:`KeyViolation` naming the offending game_ids; then no table changes. The full list of violations is
    written to ``<staging_dir>/key_violations`` and the message names the first ``MESSAGE_IDS`` of them. Returns
    (table_name, rows_before, rows_added, rows_after).
    """
    _check_games(stages["games"], spark.table(f"`{database}`.`games`"), staging_dir)
    before = {r["table_name"]: r["rows"] for r in table_rows(spark, database).collect()}
    load_id = uuid.uuid4().hex
    for name in REPORT_TABLES:
        rows = conform(stages[name], STAGES[name]).withColumn("load_id", F.lit(load_id))
        rows.write.insertInto(f"`{database}`.`{name}_by_load`", overwrite=False)
    spark.createDataFrame([(load_id,)], "load_id string").coalesce(1).write.insertInto(f"`{database}`.committed_loads", overwrite=False)
    after = {r["table_name"]: r["rows"] for r in table_rows(spark, database).collect()}
    counts = [(name, before[name], after[name] - before[name], after[name]) for name in REPORT_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def load_report_tables(
    spark: SparkSession, stages: dict[str, DataFrame], database: str, staging_dir: str
) -> DataFrame:
    """:func:`append_stages`, reported as (table_name, rows_loaded)."""
    return append_stages(spark, stages, database, staging_dir).select("table_name", F.col("rows_added").alias("rows_loaded"))


def table_rows(spark: SparkSession, database: str) -> DataFrame:
    """Stored rows per report table."""
    parts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in REPORT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
