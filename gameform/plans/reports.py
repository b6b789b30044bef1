"""Report queries over the feature table, each with an independent SQL statement.

Every function takes the session and the folder of raw tables and returns a
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
views named after the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.functions import strict_date
from gameform.operators import reports
from gameform.operators.games import latest_records
from gameform.operators.history import previous_values, rolling_mean
from gameform.operators.matchups import attach_opponent
from gameform.operators.play_stats import counted_plays
from gameform.plans.features import load_features, load_form, load_stages, with_feature_stages
from gameform.sources.raw import read_plays, read_schedules, read_teams


def report_home_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate of home and away sides over all feature rows."""
    return reports.home_win_rate(load_stages(spark, source_dir).team_games_base)


def report_form_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recent win-share differential of winning and losing sides."""
    return reports.form_by_outcome(load_form(spark, source_dir))


def report_epa_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recent EPA differential of winning and losing sides."""
    return reports.epa_by_outcome(load_features(spark, source_dir))


def report_team_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate and team rows per team, best first."""
    return reports.team_win_rate(load_stages(spark, source_dir).team_games_base)


def report_strongest_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 rows with the largest absolute recent win-share differential."""
    return reports.strongest_signals(load_form(spark, source_dir))


def strongest_signals_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three strongest form signals of each season and week."""
    return reports.strongest_signals_per_week(load_form(spark, source_dir))


def preview_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 12 rows of the team histories."""
    return reports.preview(load_form(spark, source_dir))


def form_rule_accuracy_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the recent-form rule per season and week."""
    return reports.form_rule_accuracy_by_week(load_form(spark, source_dir))


def season_top_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best teams of each season by win rate."""
    return reports.season_top_teams(load_stages(spark, source_dir).team_games_base)


def home_field_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home win rates per season and game type, all game types kept."""
    latest = latest_records(read_schedules(spark, source_dir)).withColumn("gameday", strict_date("gameday"))
    return reports.home_field_by_season(latest.distinct())


def team_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and season: record, points, plays, EPA per play and turnovers."""
    stages = load_stages(spark, source_dir)
    return reports.team_season_summary(counted_plays(read_plays(spark, source_dir)), stages.team_games_base)


REPORT_HOME_WIN_RATE_SQL = with_feature_stages(
    """
SELECT is_home, CAST(round(avg(CAST(win AS DECIMAL(30,15))), 4) AS DOUBLE) AS win_rate, count(*) AS games
FROM model_features GROUP BY is_home ORDER BY is_home NULLS LAST
"""
)

REPORT_FORM_BY_OUTCOME_SQL = with_feature_stages(
    """
SELECT win, CAST(round(avg(CAST(win_pct_diff_3 AS DECIMAL(30,15))), 4) AS DOUBLE) AS avg_win_pct_diff_3,
       count(*) AS games
FROM model_features WHERE win_pct_diff_3 IS NOT NULL GROUP BY win ORDER BY win NULLS LAST
"""
)

REPORT_EPA_BY_OUTCOME_SQL = with_feature_stages(
    """
SELECT win, CAST(round(avg(CAST(epa_diff_3 AS DECIMAL(30,15))), 4) AS DOUBLE) AS avg_epa_diff_3,
       count(*) AS games
FROM model_features WHERE epa_diff_3 IS NOT NULL GROUP BY win ORDER BY win NULLS LAST
"""
)

REPORT_TEAM_WIN_RATE_SQL = with_feature_stages(
    """
SELECT team, CAST(round(avg(CAST(win AS DECIMAL(30,15))), 4) AS DOUBLE) AS avg_win_rate, count(*) AS team_games
FROM model_features GROUP BY team ORDER BY avg_win_rate DESC NULLS FIRST, team_games DESC, team
"""
)

REPORT_STRONGEST_SIGNALS_SQL = with_feature_stages(
    """
SELECT season, week, game_id, team, opponent, win,
       CAST(round(CAST(win_pct_diff_3 AS DECIMAL(30,15)), 4) AS DOUBLE) AS win_pct_diff_3
FROM model_features WHERE win_pct_diff_3 IS NOT NULL
ORDER BY abs(model_features.win_pct_diff_3) DESC, game_id, team
LIMIT 20
"""
)

STRONGEST_SIGNALS_PER_WEEK_SQL = with_feature_stages(
    """
SELECT season, week, rank, game_id, team, win, win_pct_diff_3 FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY season, week
                                      ORDER BY abs(win_pct_diff_3) DESC, game_id, team) AS INTEGER) AS rank
    FROM model_features WHERE win_pct_diff_3 IS NOT NULL
) WHERE rank <= 3
"""
)

PREVIEW_MODEL_FEATURES_SQL = with_feature_stages(
    """
SELECT team, gameday, game_id, win, prev_win, rolling_win_pct_3, opp_rolling_win_pct_3, win_pct_diff_3
FROM model_features ORDER BY team NULLS FIRST, gameday NULLS FIRST, game_id NULLS FIRST LIMIT 12
"""
)

FORM_RULE_ACCURACY_BY_WEEK_SQL = with_feature_stages(
    """
SELECT season, week, count(*) AS rows,
       avg(CASE WHEN CAST(win_pct_diff_3 > 0 AS INTEGER) = win THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_features WHERE win IS NOT NULL AND win_pct_diff_3 IS NOT NULL GROUP BY season, week
"""
)

SEASON_TOP_TEAMS_SQL = with_feature_stages(
    """
SELECT season, rank, team, games, win_rate FROM (
    SELECT season, team, games, win_rate,
           CAST(row_number() OVER (PARTITION BY season ORDER BY win_rate DESC, games DESC, team) AS INTEGER) AS rank
    FROM (SELECT season, team, count(*) AS games, avg(win) AS win_rate
          FROM team_games_base WHERE win IS NOT NULL GROUP BY season, team)
) WHERE rank <= 10
"""
)

HOME_FIELD_BY_SEASON_SQL = """
WITH reg AS (
    SELECT DISTINCT game_id, season, week, gameday, away_team, away_score, home_team, home_score,
           away_rest, home_rest, game_type, loaded_at FROM schedules
), latest AS (
    SELECT * FROM (SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS m FROM reg) WHERE loaded_at = m
)
SELECT season, game_type, count(*) AS games,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score)
           AS decided,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       CAST(count(*) FILTER (WHERE home_score > away_score) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL
                                     AND home_score <> away_score), 0) AS home_win_rate
FROM latest GROUP BY season, game_type
"""

TEAM_SEASON_SUMMARY_SQL = with_feature_stages(
    """
, epa AS (
    SELECT c.team, c.season, sum(c.epa) AS s, count(c.epa) AS n FROM counted c
    WHERE EXISTS (SELECT 1 FROM team_games_with_stats t WHERE t.game_id = c.game_id AND t.season = c.season
                  AND t.week = c.week AND t.team = c.team)
    GROUP BY c.team, c.season
), agg AS (
    SELECT team, season, count(*) AS games, count(*) FILTER (WHERE win = 1) AS wins, count(win) AS decided,
           CAST(sum(points_for) AS BIGINT) AS points_for, CAST(sum(points_against) AS BIGINT) AS points_against,
           CAST(sum(offensive_plays) AS BIGINT) AS plays, CAST(sum(turnovers) AS BIGINT) AS turnovers
    FROM team_games_with_stats GROUP BY team, season
)
SELECT a.team, a.season, a.games, a.wins, a.decided, CAST(a.wins AS DOUBLE) / nullif(a.decided, 0) AS win_rate,
       a.points_for, a.points_against, a.plays, e.s / nullif(e.n, 0) AS epa_per_play, a.turnovers
FROM agg a LEFT JOIN epa e ON a.team = e.team AND a.season = e.season
"""
)


def rolling_window_sweep(spark: SparkSession, source_dir: str, sizes=(2, 3, 4, 5, 6), season: int = 2025) -> DataFrame:
    """Hold-out accuracy of the recent-form rule for each rolling window size.

    One pass builds the six previous results of every team row, the rolling
    win share of every size, the opponent's values through the game window,
    and all accuracies in one conditional aggregate, so every size is
    reported even without rows.
    """
    base = load_stages(spark, source_dir).team_games_base
    depth = max(sizes)
    hist = previous_values(base, ["win"], depth)
    hist = hist.withColumns({f"_share{k}": rolling_mean("win", k) for k in sizes})
    paired = attach_opponent(hist, [f"_share{k}" for k in sizes])
    test = paired.filter((F.col("season") == season) & F.col("win").isNotNull())
    aggs, rows = [], []
    for k in sizes:
        diff = F.col(f"_share{k}") - F.col(f"opp__share{k}")
        correct = ((diff > 0).cast("int") == F.col("win")).cast("double")
        aggs += [F.count(diff).alias(f"n{k}"), F.avg(F.when(diff.isNotNull(), correct)).alias(f"a{k}")]
        rows.append(F.struct(F.lit(k).alias("window"), F.col(f"n{k}").alias("rows"), F.col(f"a{k}").alias("accuracy")))
    return test.agg(*aggs).select(F.inline(F.array(*rows)))


ROLLING_WINDOW_SWEEP_SQL = with_feature_stages(
    ", sweep AS (\n"
    + "\nUNION ALL\n".join(
        f"""    SELECT {k} AS "window", game_id, team, opponent, season, win,
           CASE WHEN count(win) OVER (PARTITION BY team ORDER BY gameday NULLS FIRST, game_id
                                      ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) = {k}
                THEN avg(win) OVER (PARTITION BY team ORDER BY gameday NULLS FIRST, game_id
                                    ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END AS share
    FROM team_games_base"""
        for k in (2, 3, 4, 5, 6)
    )
    + """
), diffs AS (
    SELECT s."window", s.win, s.share - o.share AS diff FROM sweep s
    LEFT JOIN sweep o ON s."window" = o."window" AND s.game_id = o.game_id AND s.opponent = o.team
    WHERE s.season = 2025 AND s.win IS NOT NULL
)
SELECT "window", count(diff) AS rows,
       avg(CASE WHEN diff IS NOT NULL THEN CASE WHEN CAST(diff > 0 AS INTEGER) = win THEN 1.0 ELSE 0.0 END END)
           AS accuracy
FROM diffs GROUP BY "window"
"""
)


def rest_advantage_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate of team rows by rest advantage over the opponent, in days."""
    return reports.rest_advantage_win_rate(load_stages(spark, source_dir).team_games_base)


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, wins of each side and ties for every pair of teams that met."""
    return reports.head_to_head_records(load_stages(spark, source_dir).games)


REST_ADVANTAGE_WIN_RATE_SQL = with_feature_stages(
    """
SELECT t.rest_days - o.rest_days AS rest_advantage, count(*) AS rows, CAST(sum(t.win) AS BIGINT) AS wins,
       avg(t.win) AS win_rate
FROM team_games_base t JOIN team_games_base o ON t.game_id = o.game_id AND t.opponent = o.team
WHERE t.rest_days IS NOT NULL AND o.rest_days IS NOT NULL AND t.win IS NOT NULL
GROUP BY 1
"""
)

HEAD_TO_HEAD_RECORDS_SQL = with_feature_stages(
    """
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b, count(*) AS games,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND (
           (home_team < away_team AND home_score > away_score) OR (home_team >= away_team AND away_score > home_score)
       )) AS team_a_wins,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND (
           (home_team < away_team AND home_score < away_score) OR (home_team >= away_team AND away_score < home_score)
       )) AS team_b_wins,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score = away_score) AS ties
FROM games GROUP BY 1, 2
"""
)


def conference_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams, games, wins and win rate per season, conference and division."""
    return reports.conference_standings(load_stages(spark, source_dir).team_games_base, read_teams(spark, source_dir))


CONFERENCE_STANDINGS_SQL = with_feature_stages(
    """
, labels AS (SELECT DISTINCT team_abbr, conference, division FROM teams)
SELECT t.season, l.conference, l.division, count(DISTINCT t.team) AS teams, count(*) AS games,
       CAST(sum(t.win) AS BIGINT) AS wins, avg(t.win) AS win_rate
FROM team_games_base t LEFT JOIN labels l ON t.team = l.team_abbr
WHERE t.win IS NOT NULL
GROUP BY t.season, l.conference, l.division
"""
)
