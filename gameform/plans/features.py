"""Feature job: raw schedules and plays to the 42-column matchup feature table.

Stages, each a DataFrame operator:

1. ``games``: regular-season games, latest record per game.
2. ``team_games_base``: two team rows per game with a win label.
3. ``team_games_with_stats``: per-team offensive play statistics attached.
4. ``team_games_with_rolling``: previous-game values and rolling means.
5. ``model_features``: opponent form and own-minus-opponent differentials.

:func:`feature_stages` composes them into one lazy plan (used by the
reports, which only need the final table). :func:`build_model_features`
writes every stage and builds each from the written previous one, so a lost
executor only recomputes back to the last written table and no stage is
computed twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.operators.games import select_games
from gameform.operators.history import add_history
from gameform.operators.matchups import model_feature_rows
from gameform.operators.play_stats import attach_stats, team_game_stats
from gameform.operators.team_games import team_game_rows
from gameform.schemas import STAGES, STATS_COLUMNS
from gameform.session import join_path, run_dir
from gameform.sources.raw import read_plays, read_schedules
from gameform.sources.sinks import parquet_sink

STAGE_ORDER = ["games", "team_games_base", "team_games_with_stats", "team_games_with_rolling", "model_features"]


class FeatureStages:
    """The five stages over typed raw schedules and plays, each built on first use.

    Later stages are only planned when asked for, so a query that needs the
    team rows never triggers the history checkpoint. Without plays, their
    statistics are null and all other columns are the same.
    """

    def __init__(self, schedules: DataFrame, plays: DataFrame | None, window: int = 3):
        self._schedules = schedules
        self._plays = plays
        self._window = window

    @cached_property
    def games(self) -> DataFrame:
        return select_games(self._schedules)

    @cached_property
    def team_games_base(self) -> DataFrame:
        return team_game_rows(self.games)

    @cached_property
    def team_games_with_stats(self) -> DataFrame:
        if self._plays is None:
            return self.team_games_base.withColumns({c: F.lit(None).cast(t) for c, t in STATS_COLUMNS})
        return attach_stats(self.team_games_base, team_game_stats(self._plays))

    @cached_property
    def team_games_with_rolling(self) -> DataFrame:
        return add_history(self.team_games_with_stats, size=self._window)

    @cached_property
    def model_features(self) -> DataFrame:
        return model_feature_rows(self.team_games_with_rolling)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAGE_ORDER}


def feature_stages(schedules: DataFrame, plays: DataFrame, window: int = 3) -> FeatureStages:
    """All five stages as one lazy plan over typed raw schedules and plays."""
    return FeatureStages(schedules, plays, window)


def load_stages(spark: SparkSession, source_dir: str, window: int = 3) -> FeatureStages:
    """Lazy stages read from the raw tables in ``source_dir``."""
    return feature_stages(read_schedules(spark, source_dir), read_plays(spark, source_dir), window)


def load_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the raw tables in ``source_dir``."""
    return load_stages(spark, source_dir).model_features


def load_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table from schedules alone, for queries that need no play statistics."""
    return FeatureStages(read_schedules(spark, source_dir), None).model_features


def write_stages(
    spark: SparkSession, schedules: DataFrame, plays: DataFrame, out_dir: str, upto: str = "model_features"
) -> dict[str, DataFrame]:
    """Write stages in order up to ``upto``, each built from the written previous one.

    Every output replaces what ``out_dir`` held for that stage. Returns the
    written tables read back.
    """
    written: dict[str, DataFrame] = {}

    def land(name: str, df: DataFrame) -> DataFrame:
        path = join_path(out_dir, name)
        parquet_sink(df, path, STAGES[name])
        written[name] = spark.read.parquet(path)
        return written[name]

    games = land("games", select_games(schedules))
    if upto == "games":
        return written
    base = land("team_games_base", team_game_rows(games))
    if upto == "team_games_base":
        return written
    with_stats = land("team_games_with_stats", attach_stats(base, team_game_stats(plays)))
    if upto == "team_games_with_stats":
        return written
    rolling = land("team_games_with_rolling", add_history(with_stats, materialize=False))
    if upto == "team_games_with_rolling":
        return written
    land("model_features", model_feature_rows(rolling))
    return written


def _stage_job(spark: SparkSession, source_dir: str, upto: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "features")
    tables = write_stages(spark, read_schedules(spark, source_dir), read_plays(spark, source_dir), out_dir, upto)
    return tables[upto]


def build_games(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the ``games`` table built from the raw schedules."""
    return _stage_job(spark, source_dir, "games", out_dir)


def build_team_games_base(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stages up to ``team_games_base`` and return it."""
    return _stage_job(spark, source_dir, "team_games_base", out_dir)


def build_team_games_with_stats(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stages up to ``team_games_with_stats`` and return it."""
    return _stage_job(spark, source_dir, "team_games_with_stats", out_dir)


def build_team_games_with_rolling(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stages up to ``team_games_with_rolling`` and return it."""
    return _stage_job(spark, source_dir, "team_games_with_rolling", out_dir)


def build_model_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: write all five stage tables and return ``model_features``."""
    return _stage_job(spark, source_dir, "model_features", out_dir)


# Independent statement of the five stages in DuckDB SQL over views named
# schedules and plays; used by the tests to check the DataFrame plan.
FEATURE_STAGES_SQL = """
WITH
reg AS (
    SELECT DISTINCT game_id, season, week, gameday, away_team, away_score, home_team, home_score,
           away_rest, home_rest, loaded_at
    FROM schedules WHERE game_type = 'REG'
),
latest AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS max_loaded FROM reg
),
games AS (
    SELECT DISTINCT game_id, season, week,
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(gameday, '%Y-%m-%d') AS DATE) END AS gameday,
           away_team, away_score, home_team, home_score, away_rest, home_rest
    FROM latest WHERE loaded_at = max_loaded
),
team_games_base AS (
    SELECT game_id, season, week, gameday, home_team AS team, away_team AS opponent,
           home_score AS points_for, away_score AS points_against, home_rest AS rest_days, 1 AS is_home,
           CAST(home_score > away_score AS INTEGER) AS win
    FROM games
    UNION ALL
    SELECT game_id, season, week, gameday, away_team, home_team, away_score, home_score, away_rest, 0,
           CAST(away_score > home_score AS INTEGER)
    FROM games
),
counted AS (
    SELECT DISTINCT ON (game_id, play_id) game_id, play_id, season, week, posteam AS team, play_type,
           CASE WHEN NOT isnan(epa) THEN epa END AS epa,
           CAST(coalesce(interception, 0) AS BIGINT) AS interception,
           CAST(coalesce(fumble_lost, 0) AS BIGINT) AS fumble_lost
    FROM plays
    WHERE season_type = 'REG' AND posteam IS NOT NULL AND play_type IN ('run', 'pass')
),
stats AS (
    SELECT game_id, season, week, team,
           CAST(count(*) AS INTEGER) AS offensive_plays,
           avg(epa) AS off_epa_per_play,
           CAST(count(*) FILTER (WHERE play_type = 'pass') AS INTEGER) AS pass_plays,
           CAST(count(*) FILTER (WHERE play_type = 'run') AS INTEGER) AS rush_plays,
           CAST(sum(interception) AS INTEGER) AS interceptions_thrown,
           CAST(sum(fumble_lost) AS INTEGER) AS fumbles_lost
    FROM counted GROUP BY game_id, season, week, team
),
team_games_with_stats AS (
    SELECT b.*, s.offensive_plays, s.off_epa_per_play, s.pass_plays, s.rush_plays,
           s.interceptions_thrown, s.fumbles_lost,
           CAST(s.pass_plays AS DOUBLE) / s.offensive_plays AS pass_rate,
           s.interceptions_thrown + s.fumbles_lost AS turnovers
    FROM team_games_base b LEFT JOIN stats s
      ON b.game_id = s.game_id AND b.season = s.season AND b.week = s.week AND b.team = s.team
),
with_diff AS (
    SELECT *, CAST(points_for - points_against AS DOUBLE) AS point_diff FROM team_games_with_stats
),
team_games_with_rolling AS (
    SELECT *,
        CAST(lag(points_for) OVER w AS DOUBLE) AS prev_points_for,
        CAST(lag(points_against) OVER w AS DOUBLE) AS prev_points_against,
        CAST(lag(win) OVER w AS DOUBLE) AS prev_win,
        CAST(lag(off_epa_per_play) OVER w AS DOUBLE) AS prev_off_epa_per_play,
        CAST(lag(turnovers) OVER w AS DOUBLE) AS prev_turnovers,
        CAST(lag(point_diff) OVER w AS DOUBLE) AS prev_point_diff,
        CASE WHEN count(points_for) OVER w3 = 3 THEN avg(points_for) OVER w3 END AS rolling_points_for_3,
        CASE WHEN count(points_against) OVER w3 = 3 THEN avg(points_against) OVER w3 END AS rolling_points_against_3,
        CASE WHEN count(win) OVER w3 = 3 THEN avg(win) OVER w3 END AS rolling_win_pct_3,
        CASE WHEN count(off_epa_per_play) OVER w3 = 3 THEN avg(off_epa_per_play) OVER w3 END AS rolling_off_epa_3,
        CASE WHEN count(turnovers) OVER w3 = 3 THEN avg(turnovers) OVER w3 END AS rolling_turnovers_3,
        CASE WHEN count(point_diff) OVER w3 = 3 THEN avg(point_diff) OVER w3 END AS rolling_point_diff_3
    FROM with_diff
    WINDOW w AS (PARTITION BY team ORDER BY gameday ASC NULLS FIRST, game_id),
           w3 AS (PARTITION BY team ORDER BY gameday ASC NULLS FIRST, game_id
                  ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
model_features AS (
    SELECT r.*,
        o.rolling_points_for_3 AS opp_rolling_points_for_3,
        o.rolling_points_against_3 AS opp_rolling_points_against_3,
        o.rolling_win_pct_3 AS opp_rolling_win_pct_3,
        o.rolling_off_epa_3 AS opp_rolling_off_epa_3,
        o.rolling_turnovers_3 AS opp_rolling_turnovers_3,
        o.rolling_point_diff_3 AS opp_rolling_point_diff_3,
        r.rolling_off_epa_3 - o.rolling_off_epa_3 AS epa_diff_3,
        r.rolling_win_pct_3 - o.rolling_win_pct_3 AS win_pct_diff_3,
        r.rolling_turnovers_3 - o.rolling_turnovers_3 AS turnover_diff_3,
        r.rolling_point_diff_3 - o.rolling_point_diff_3 AS point_diff_gap_3
    FROM team_games_with_rolling r
    LEFT JOIN team_games_with_rolling o ON r.game_id = o.game_id AND r.opponent = o.team
)
"""


def with_feature_stages(select_sql: str) -> str:
    """A complete DuckDB statement: the feature stages followed by ``select_sql``."""
    return FEATURE_STAGES_SQL + select_sql


GAMES_SQL = with_feature_stages("SELECT * FROM games")
TEAM_GAMES_BASE_SQL = with_feature_stages("SELECT * FROM team_games_base")
TEAM_GAMES_WITH_STATS_SQL = with_feature_stages("SELECT * FROM team_games_with_stats")
TEAM_GAMES_WITH_ROLLING_SQL = with_feature_stages("SELECT * FROM team_games_with_rolling")
MODEL_FEATURES_SQL = with_feature_stages("SELECT * FROM model_features")
