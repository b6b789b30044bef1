"""Landing raw inputs as season-partitioned tables.

Rows of the chosen seasons are copied unchanged, repeats and dirty values
included. The landed tables are partitioned by ``season`` and written with
dynamic partition overwrite, so a rerun replaces exactly the seasons it lands
and never appends a second copy; later jobs prune to the seasons they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.session import join_path
from gameform.sources.raw import parquet_scan, table_path

DEFAULT_SEASONS = (2024, 2025)


def land_seasons(df: DataFrame, path: str, seasons: Sequence[int]) -> None:
    """Write the rows of ``seasons`` to ``path`` partitioned by season, replacing those seasons."""
    kept = df.filter(F.col("season").isin(*seasons))
    # No repartition by season: one season can hold a third of all rows, so every
    # task writes its own files into each season folder (the writer sorts locally).
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)
    # A season without rows writes nothing above, so what an earlier run landed for it is replaced by an empty table.
    found = {r["season"] for r in kept.select("season").distinct().collect()}
    for season in set(seasons) - found:
        df.drop("season").limit(0).write.mode("overwrite").parquet(join_path(path, f"season={season}"))


def read_landed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a landed table back with the column types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def season_ingest(
    spark: SparkSession,
    source_dir: str,
    dest_dir: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    tables: Sequence[str] = ("schedules", "plays"),
) -> dict[str, DataFrame]:
    """Land each raw table's rows of ``seasons`` under ``dest_dir``; return them read back."""
    landed = {}
    for name in tables:
        raw = parquet_scan(spark, table_path(source_dir, name))
        path = join_path(dest_dir, name)
        land_seasons(raw, path, seasons)
        landed[name] = read_landed(spark, path, raw).filter(F.col("season").isin(*seasons))
    return landed


def landed_counts(landed: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per (source, season)."""
    parts = [
        df.groupBy("season").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "season", "rows")
        for name, df in landed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
