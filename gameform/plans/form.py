"""Form and efficiency tables beside the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators import drives, form, ratings
from gameform.plans.features import FeatureStages, with_feature_stages
from gameform.session import stored_result
from gameform.sources.raw import read_play_drives, read_plays, read_schedules


def opponent_adjusted_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent form that credits wins by the opponent's strength, per team row, with the matchup difference."""
    return form.opponent_adjusted_form(FeatureStages(read_schedules(spark, source_dir), None).team_games_with_rolling)


def form_known_at_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent form from the records loaded before kick-off, beside the form that today's records give."""
    schedules = read_schedules(spark, source_dir, gametime="string").where(F.col("game_type") == "REG")
    known = form.form_known_at_kickoff(schedules)
    final = FeatureStages(schedules, None).team_games_with_rolling.select("game_id", "team", F.col("rolling_win_pct_3").alias("final_win_pct_3"))
    return final.join(known.hint("merge"), ["game_id", "team"], "left").select("game_id", "team", F.col("known_games").cast("bigint").alias("known_games"), "known_win_pct_3", "final_win_pct_3")


def drive_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, yards, EPA and touchdowns per drive of each side in every regular-season game."""
    return drives.drive_efficiency(read_plays(spark, source_dir, yards_gained="int", touchdown="double"), read_play_drives(spark, source_dir))


def adjusted_epa_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offence and defence of each team per season, rated from all plays and corrected for the sides it faced."""
    return stored_result(spark, lambda: ratings.adjusted_epa_ratings(read_plays(spark, source_dir, defteam="string")))


OPPONENT_ADJUSTED_FORM_SQL = with_feature_stages(
    """, credits AS (
        SELECT r.game_id, r.gameday, r.team, r.opponent, o.rolling_win_pct_3 - CASE r.win WHEN 1 THEN 0 WHEN 0 THEN 1 END AS credit
        FROM team_games_with_rolling r LEFT JOIN team_games_with_rolling o ON r.game_id = o.game_id AND r.opponent = o.team
    ), formed AS (
        SELECT *, CASE WHEN count(credit) OVER w = 3 THEN avg(credit) OVER w END AS adj_form_3
        FROM credits WINDOW w AS (PARTITION BY team ORDER BY gameday NULLS FIRST, game_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    )
    SELECT f.game_id, f.team, f.opponent, f.adj_form_3, o.adj_form_3 AS opp_adj_form_3, f.adj_form_3 - o.adj_form_3 AS adj_form_diff_3
    FROM formed f LEFT JOIN formed o ON f.game_id = o.game_id AND f.opponent = o.team"""
)

FORM_KNOWN_AT_KICKOFF_SQL = with_feature_stages(
    """, records AS (
        SELECT DISTINCT game_id, loaded_at, gametime, home_team, away_team, home_score, away_score,
               CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(gameday, '%Y-%m-%d') AS DATE) END AS day
        FROM schedules WHERE game_type = 'REG'
    ), kept AS (
        SELECT *, try_strptime(CAST(day AS VARCHAR) || ' ' || gametime, '%Y-%m-%d %H:%M') AS kickoff
        FROM records QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY game_id)
    ), asked AS (
        SELECT game_id, home_team AS team, day, kickoff FROM kept UNION ALL SELECT game_id, away_team, day, kickoff FROM kept
    ), seen AS (
        SELECT a.game_id, a.team, a.day, r.game_id AS other, r.day AS other_day,
               CASE WHEN a.team = r.home_team THEN CAST(r.home_score > r.away_score AS INT) ELSE CAST(r.away_score > r.home_score AS INT) END AS win
        FROM asked a JOIN records r ON a.team IN (r.home_team, r.away_team) AND r.game_id <> a.game_id AND r.loaded_at < a.kickoff
        QUALIFY row_number() OVER (PARTITION BY a.game_id, a.team, r.game_id ORDER BY r.loaded_at DESC) = 1
    ), known AS (
        SELECT *, row_number() OVER (PARTITION BY game_id, team ORDER BY other_day DESC, other DESC) AS place
        FROM seen WHERE win IS NOT NULL AND other_day < day
    ), form AS (
        SELECT game_id, team, count(*) AS n, avg(win) FILTER (WHERE place <= 3) AS share FROM known GROUP BY game_id, team
    )
    SELECT r.game_id, r.team, CASE WHEN a.kickoff IS NOT NULL THEN coalesce(f.n, 0) END AS known_games,
           CASE WHEN f.n >= 3 THEN f.share END AS known_win_pct_3, r.rolling_win_pct_3 AS final_win_pct_3
    FROM team_games_with_rolling r JOIN asked a USING (game_id, team) LEFT JOIN form f USING (game_id, team)"""
)

DRIVE_EFFICIENCY_SQL = """
WITH counted AS (
    SELECT DISTINCT ON (play_id) play_id, game_id, posteam AS team, coalesce(yards_gained, 0) AS yards, CASE WHEN NOT isnan(epa) THEN epa END AS epa, touchdown
    FROM plays WHERE season_type = 'REG' AND posteam IS NOT NULL AND play_type IN ('run', 'pass')
), driven AS (
    SELECT * FROM counted JOIN (SELECT DISTINCT play_id, drive_id FROM play_drives) USING (play_id)
)
SELECT game_id, team, count(DISTINCT drive_id) AS drives, count(*) AS plays, count(*) / count(DISTINCT drive_id) AS plays_per_drive,
       sum(yards) / count(DISTINCT drive_id) AS yards_per_drive, sum(epa) / count(DISTINCT drive_id) AS epa_per_drive,
       count(DISTINCT drive_id) FILTER (WHERE touchdown = 1) / count(DISTINCT drive_id) AS touchdown_rate
FROM driven GROUP BY game_id, team
"""
