"""Validation and health-check queries over the raw and built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gameform.operators import quality, validation
from gameform.operators.games import select_games
from gameform.plans.features import load_features, load_stages, with_feature_stages
from gameform.session import join_path, run_dir
from gameform.sources.raw import parquet_scan, read_plays, read_schedules, table_path
from gameform.sources.sinks import parquet_sink


def primary_key_check(spark: SparkSession, source_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """game_id values of the games table that are null or repeated (with already stored rows)."""
    return validation.primary_key_check(select_games(read_schedules(spark, source_dir)), existing)


def schedule_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of regular-season schedule records, one row per record and reason.

    The quarantined rows are written to a side table below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "quarantine")
    stored = parquet_scan(spark, table_path(source_dir, "schedules"))
    path = join_path(out_dir, "schedule_quarantine")
    parquet_sink(validation.schedule_reasons(stored), path)
    return spark.read.parquet(path)


def play_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid plays counted per game and reason; the plays go to a quarantine table."""
    out_dir = out_dir or run_dir(spark, "quarantine")
    reasons = validation.play_reasons(read_plays(spark, source_dir), read_schedules(spark, source_dir))
    path = join_path(out_dir, "play_quarantine")
    parquet_sink(reasons, path)
    return validation.play_validation_counts(spark.read.parquet(path))


def late_play_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose plays kept arriving more than a day after the first delivery."""
    return validation.late_plays(read_plays(spark, source_dir))


def gameday_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule rows per shape of the raw game date."""
    return validation.gameday_kinds(read_schedules(spark, source_dir))


def matchup_symmetry_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose feature rows are not one mirrored pair with opposite differentials."""
    return quality.matchup_symmetry(load_features(spark, source_dir))


def stats_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of team rows per season that found qualifying plays."""
    return quality.stats_coverage(load_stages(spark, source_dir).team_games_with_stats)


def feature_table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health counts of the feature table."""
    return quality.feature_table_census(load_features(spark, source_dir))



PRIMARY_KEY_CHECK_SQL = with_feature_stages(
    """
SELECT game_id, CASE WHEN game_id IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS rows
FROM games GROUP BY game_id HAVING game_id IS NULL OR count(*) > 1
"""
)

GAMEDAY_PARSE_AUDIT_SQL = """
SELECT CASE WHEN gameday IS NULL THEN 'null'
            WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(gameday, '%Y-%m-%d') IS NOT NULL THEN 'valid'
            WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'invalid_date'
            ELSE 'other_format' END AS kind,
       count(*) AS rows
FROM schedules GROUP BY 1
"""

LATE_PLAY_AUDIT_SQL = """
WITH per_play AS (
    SELECT game_id, play_id, min(ingested_at) AS f, max(ingested_at) AS l FROM plays GROUP BY game_id, play_id
), per_game AS (
    SELECT *, min(f) OVER (PARTITION BY game_id) AS first_ingest FROM per_play
)
SELECT game_id, min(first_ingest) AS first_ingest, max(l) AS last_ingest, count(*) AS plays,
       count(*) FILTER (WHERE f > first_ingest + INTERVAL 24 HOURS) AS late_plays
FROM per_game GROUP BY game_id HAVING count(*) FILTER (WHERE f > first_ingest + INTERVAL 24 HOURS) > 0
"""

STATS_COVERAGE_SQL = with_feature_stages(
    """
SELECT season, count(*) AS rows, count(*) FILTER (WHERE offensive_plays IS NULL) AS no_plays,
       count(*) FILTER (WHERE offensive_plays IS NULL AND win IS NOT NULL) AS played_no_plays,
       1.0 - CAST(count(*) FILTER (WHERE offensive_plays IS NULL) AS DOUBLE) / count(*) AS coverage
FROM team_games_with_stats GROUP BY season
"""
)

FEATURE_TABLE_CENSUS_SQL = with_feature_stages(
    """
SELECT count(*) AS rows,
       count(DISTINCT (team, season, week)) AS distinct_keys,
       count(DISTINCT team) AS teams,
       count(*) FILTER (WHERE team = opponent) AS self_games,
       count(*) FILTER (WHERE points_for IS NOT NULL AND points_for = points_against) AS tied_rows,
       count(*) FILTER (WHERE offensive_plays IS NULL) AS no_play_rows,
       count(*) FILTER (WHERE win_pct_diff_3 IS NULL) AS null_win_pct_diff,
       count(*) FILTER (WHERE epa_diff_3 IS NOT NULL) AS epa_diff_rows,
       count(*) FILTER (WHERE epa_diff_3 IS NOT NULL AND season = 2024) AS epa_diff_rows_2024
FROM model_features
"""
)

MATCHUP_SYMMETRY_CHECK_SQL = with_feature_stages(
    """
, g AS (
    SELECT game_id, count(*) AS rows, min(team) AS t0, max(team) AS t1, min(opponent) AS o0, max(opponent) AS o1,
           count(team) AS nt, count(opponent) AS no,
           count(epa_diff_3) AS n1, sum(epa_diff_3) AS s1, count(win_pct_diff_3) AS n2, sum(win_pct_diff_3) AS s2,
           count(turnover_diff_3) AS n3, sum(turnover_diff_3) AS s3,
           count(point_diff_gap_3) AS n4, sum(point_diff_gap_3) AS s4
    FROM model_features GROUP BY game_id
), flagged AS (
    SELECT game_id, rows,
        CASE WHEN rows = 2 AND nt = 2 AND no = 2 AND t0 <> t1 AND t0 = o0 AND t1 = o1 THEN 0 ELSE 1 END AS bad_pair,
        CAST((rows = 2 AND n1 = 2 AND abs(s1) > 1e-9) AS INTEGER) + CAST((rows = 2 AND n2 = 2 AND abs(s2) > 1e-9) AS INTEGER)
        + CAST((rows = 2 AND n3 = 2 AND abs(s3) > 1e-9) AS INTEGER) + CAST((rows = 2 AND n4 = 2 AND abs(s4) > 1e-9) AS INTEGER)
        AS bad_sum
    FROM g
)
SELECT * FROM flagged WHERE bad_pair = 1 OR bad_sum > 0
"""
)
