"""Exploration job and its queries: statistics of the feature table and chart data.

"Exploration rows" are the feature rows on which the win-share, EPA and
margin differentials and their own and opponent rolling parts are all
present. :func:`exploratory_report` writes all nine summary tables and the
data behind the eight charts in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gameform.operators import dashboard, profiling
from gameform.plans.features import load_features, load_form, with_feature_stages
from gameform.schemas import EXPLORATION_COLUMNS, EXPLORATION_REQUIRED, MODEL_FEATURES
from gameform.session import checkpoint, join_path, run_dir
from gameform.sources.raw import parquet_scan, table_path
from gameform.sources.sinks import csv_sink


def _exploration(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.exploration_rows(load_features(spark, source_dir))


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint rows that a multi-pass statistic reads several times."""
    return checkpoint(df)


def summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sd, min, exact quartiles and max of twelve feature columns."""
    return profiling.summary_stats(_materialized(load_features(spark, source_dir)))


def approx_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`summary_stats` with approximate quartiles, for very large tables."""
    return profiling.summary_stats(load_features(spark, source_dir), approx=True)


def missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and share of every feature column, most missing first."""
    return profiling.missingness(load_features(spark, source_dir))


def home_away_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded home and away win rates on the exploration rows."""
    return profiling.home_away_win_rate(_exploration(spark, source_dir))


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty equal-width bins of the win-share and EPA differentials."""
    return profiling.histogram(_materialized(_exploration(spark, source_dir)))


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics per outcome for three form differentials."""
    return profiling.box_stats(_materialized(_exploration(spark, source_dir)))


def approx_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics with approximate quartiles, for very large tables."""
    return profiling.box_stats(_materialized(_exploration(spark, source_dir)), approx=True)


def box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploration rows outside the whiskers of their outcome."""
    return profiling.box_outliers(_materialized(_exploration(spark, source_dir)))


def outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and median of three form differentials for losing and winning sides."""
    return profiling.outcome_summary(_materialized(_exploration(spark, source_dir)))


def approx_outcome_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and approximate median of three form differentials per outcome."""
    return profiling.outcome_summary(_exploration(spark, source_dir), approx=True)


def binned_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate per recent-form bin, empty bins kept."""
    return profiling.binned_win_rate(_exploration(spark, source_dir))


def form_bin_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent-form bin of every feature row."""
    return profiling.form_bin_labels(load_form(spark, source_dir))


def team_form_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of each team's four form differentials per season."""
    return profiling.team_form_quartiles(load_features(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of twelve feature columns."""
    return profiling.correlation_matrix(_exploration(spark, source_dir))


def scatter_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per point of the win-share differential against outcome."""
    return profiling.scatter_density(_exploration(spark, source_dir))


def location_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard bars: win rate per Home and Away location."""
    return dashboard.location_win_rate(profiling.home_away_win_rate(_exploration(spark, source_dir)))


def form_bin_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard bars: win rate per recent-form bin in bin order."""
    return dashboard.form_bin_win_rate(profiling.binned_win_rate(_exploration(spark, source_dir)))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type of the stored plays table."""
    return profiling.table_profile(parquet_scan(spark, table_path(source_dir, "plays")))


def exploratory_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole exploration job: nine summary tables and eight chart tables as headed CSV.

    The feature table is checkpointed once, so every table reads the same
    materialised rows. Returns one row per written table with its row count.
    """
    out_dir = out_dir or run_dir(spark, "exploration")
    features = checkpoint(load_features(spark, source_dir))
    rows = profiling.exploration_rows(features)
    box = profiling.box_stats(rows)
    tables = {
        "summary_stats": profiling.summary_stats(features),
        "missingness_summary": profiling.missingness(features),
        "home_away_win_rate": profiling.home_away_win_rate(rows),
        "win_pct_diff_outcome_summary": profiling.outcome_summary(rows, ["win_pct_diff_3"]),
        "epa_diff_outcome_summary": profiling.outcome_summary(rows, ["epa_diff_3"]),
        "point_diff_gap_outcome_summary": profiling.outcome_summary(rows, ["point_diff_gap_3"]),
        "win_pct_bin_summary": profiling.binned_win_rate(rows),
        "correlation_matrix": profiling.correlation_matrix(rows),
        "form_bin_labels": profiling.form_bin_labels(features),
        "chart_home_away": profiling.home_away_win_rate(rows),
        "chart_win_pct_histogram": profiling.histogram(rows, ["win_pct_diff_3"]),
        "chart_epa_histogram": profiling.histogram(rows, ["epa_diff_3"]),
        "chart_box_stats": box,
        "chart_box_outliers": profiling.box_outliers(rows, stats=box),
        "chart_win_pct_bins": profiling.binned_win_rate(rows),
        "chart_correlation": profiling.correlation_matrix(rows),
        "chart_scatter_density": profiling.scatter_density(rows),
    }
    counts = []
    for name, df in tables.items():
        path = join_path(out_dir, name)
        csv_sink(df, path)
        counts.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


EXPLORATION_CTE = with_feature_stages(
    ", expl AS (SELECT * FROM model_features WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in EXPLORATION_REQUIRED)
    + ")\n"
)

HOME_AWAY_WIN_RATE_SQL = (
    EXPLORATION_CTE
    + """
SELECT is_home, avg(win) AS win,
       CASE WHEN is_home = 1 THEN 'Home' WHEN is_home = 0 THEN 'Away' END AS location
FROM expl GROUP BY is_home
"""
)

LOCATION_WIN_RATE_SQL = (
    EXPLORATION_CTE
    + """
SELECT location, sum(win) AS win FROM (
    SELECT avg(win) AS win, CASE WHEN is_home = 1 THEN 'Home' WHEN is_home = 0 THEN 'Away' END AS location
    FROM expl GROUP BY is_home
) WHERE location IS NOT NULL GROUP BY location
"""
)

BINNED_WIN_RATE_SQL = (
    EXPLORATION_CTE
    + """
, bins(win_pct_bin, bin_order, lo, hi) AS (
    VALUES ('Very Negative', 1, -1.01, -0.5), ('Negative', 2, -0.5, -0.1), ('Near Zero', 3, -0.1, 0.1),
           ('Positive', 4, 0.1, 0.5), ('Very Positive', 5, 0.5, 1.01)
)
SELECT b.win_pct_bin, b.bin_order, avg(e.win) AS win_rate, count(e.win) AS n_games
FROM bins b LEFT JOIN expl e ON e.win_pct_diff_3 > b.lo AND e.win_pct_diff_3 <= b.hi
GROUP BY b.win_pct_bin, b.bin_order
"""
)

FORM_BIN_WIN_RATE_SQL = (
    EXPLORATION_CTE
    + """
, bins(win_pct_bin, bin_order, lo, hi) AS (
    VALUES ('Very Negative', 1, -1.01, -0.5), ('Negative', 2, -0.5, -0.1), ('Near Zero', 3, -0.1, 0.1),
           ('Positive', 4, 0.1, 0.5), ('Very Positive', 5, 0.5, 1.01)
)
SELECT b.bin_order, b.win_pct_bin, avg(e.win) AS win_rate
FROM bins b LEFT JOIN expl e ON e.win_pct_diff_3 > b.lo AND e.win_pct_diff_3 <= b.hi
GROUP BY b.win_pct_bin, b.bin_order ORDER BY b.bin_order
"""
)

FORM_BIN_LABELS_SQL = with_feature_stages(
    """
SELECT game_id, team, win_pct_diff_3,
    CASE WHEN win_pct_diff_3 > -1.01 AND win_pct_diff_3 <= -0.5 THEN 'Very Negative'
         WHEN win_pct_diff_3 > -0.5 AND win_pct_diff_3 <= -0.1 THEN 'Negative'
         WHEN win_pct_diff_3 > -0.1 AND win_pct_diff_3 <= 0.1 THEN 'Near Zero'
         WHEN win_pct_diff_3 > 0.1 AND win_pct_diff_3 <= 0.5 THEN 'Positive'
         WHEN win_pct_diff_3 > 0.5 AND win_pct_diff_3 <= 1.01 THEN 'Very Positive' END AS win_pct_bin,
    CASE WHEN win_pct_diff_3 > -1.01 AND win_pct_diff_3 <= -0.5 THEN 1
         WHEN win_pct_diff_3 > -0.5 AND win_pct_diff_3 <= -0.1 THEN 2
         WHEN win_pct_diff_3 > -0.1 AND win_pct_diff_3 <= 0.1 THEN 3
         WHEN win_pct_diff_3 > 0.1 AND win_pct_diff_3 <= 0.5 THEN 4
         WHEN win_pct_diff_3 > 0.5 AND win_pct_diff_3 <= 1.01 THEN 5 END AS bin_order
FROM model_features
"""
)

SCATTER_DENSITY_SQL = (
    EXPLORATION_CTE
    + """
SELECT CAST(round(CAST(win_pct_diff_3 AS DECIMAL(30,15)), 6) AS DOUBLE) AS win_pct_diff_3, win, count(*) AS n
FROM expl WHERE win IS NOT NULL GROUP BY 1, 2
"""
)

MISSINGNESS_SQL = with_feature_stages(
    "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS missing_count,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS missing_pct FROM model_features"""
        for c, _ in MODEL_FEATURES
    )
    + '\nORDER BY missing_count DESC, "column"\n'
)

_QUANTILE_COLUMNS = EXPLORATION_COLUMNS

SUMMARY_STATS_SQL = with_feature_stages(
    "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM model_features"""
        for c in _QUANTILE_COLUMNS
    )
    + "\n"
)

OUTCOME_SUMMARY_SQL = (
    EXPLORATION_CTE
    + ", outcomes(outcome, code) AS (VALUES ('Loss', 0), ('Win', 1))\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", o.outcome, avg(e.{c}) AS mean, quantile_cont(e.{c}, 0.5) AS median
FROM outcomes o LEFT JOIN expl e ON e.win = o.code GROUP BY o.outcome"""
        for c in ("win_pct_diff_3", "epa_diff_3", "point_diff_gap_3")
    )
    + "\n"
)

CORRELATION_MATRIX_SQL = (
    EXPLORATION_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS row_column, '{b}' AS col_column,
       CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
            THEN {"1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))))"}
       END AS corr FROM expl"""
        for a in _QUANTILE_COLUMNS
        for b in _QUANTILE_COLUMNS
    )
    + "\n"
)

HISTOGRAM_SQL = (
    EXPLORATION_CTE
    + """
, vals AS (
    SELECT 'win_pct_diff_3' AS "column", win_pct_diff_3 AS x FROM expl
    UNION ALL SELECT 'epa_diff_3', epa_diff_3 FROM expl
), rng AS (
    SELECT "column",
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM vals GROUP BY "column"
), grid AS (
    SELECT r."column", k.bin, r.lo, r.hi, (r.hi - r.lo) / 20 AS w
    FROM rng r, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) k
)
SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.w AS bin_start, g.lo + g.bin * g.w AS bin_end,
       count(v.x) AS n
FROM grid g LEFT JOIN vals v ON v."column" = g."column"
   AND v.x >= g.lo + (g.bin - 1) * g.w AND (v.x < g.lo + g.bin * g.w OR (g.bin = 20 AND v.x <= g.hi))
GROUP BY g."column", g.bin, g.lo, g.w
"""
)

TEAM_FORM_QUARTILES_SQL = with_feature_stages(
    """
SELECT team, season, "column", count(value) AS n, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75
FROM (
    SELECT season, team, unnest(['epa_diff_3', 'win_pct_diff_3', 'turnover_diff_3', 'point_diff_gap_3']) AS "column",
           unnest([epa_diff_3, win_pct_diff_3, turnover_diff_3, point_diff_gap_3]) AS value
    FROM model_features
) WHERE season IS NOT NULL AND team IS NOT NULL
GROUP BY season, team, "column"
"""
)
