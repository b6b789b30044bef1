"""SQL-style reports over the feature table.

Averages and rounding are exact decimal arithmetic rounded half-up to four
places and returned as double, as a SQL ``ROUND(AVG(x::numeric), 4)`` gives
them. Null order is written out explicitly, since engines disagree on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.functions import decimal_mean, decimal_round


def home_win_rate(features: DataFrame) -> DataFrame:
    """Per ``is_home``: rounded mean win and all rows of the group."""
    return (
        features.groupBy("is_home")
        .agg(decimal_mean("win").alias("win_rate"), F.count(F.lit(1)).alias("games"))
        .orderBy(F.col("is_home").asc_nulls_last())
    )


def differential_by_outcome(features: DataFrame, column: str, out: str) -> DataFrame:
    """Per ``win`` (null its own group): rounded mean of non-null ``column`` and rows."""
    return (
        features.filter(F.col(column).isNotNull())
        .groupBy("win")
        .agg(decimal_mean(column).alias(out), F.count(F.lit(1)).alias("games"))
        .orderBy(F.col("win").asc_nulls_last())
    )


def form_by_outcome(features: DataFrame) -> DataFrame:
    """Mean recent win-share differential for winning and losing sides."""
    return differential_by_outcome(features, "win_pct_diff_3", "avg_win_pct_diff_3")


def epa_by_outcome(features: DataFrame) -> DataFrame:
    """Mean recent EPA differential for winning and losing sides."""
    return differential_by_outcome(features, "epa_diff_3", "avg_epa_diff_3")


def team_win_rate(features: DataFrame) -> DataFrame:
    """Per team: rounded mean win and rows, best first (null rate first)."""
    return (
        features.groupBy("team")
        .agg(decimal_mean("win").alias("avg_win_rate"), F.count(F.lit(1)).alias("team_games"))
        .orderBy(
            F.col("avg_win_rate").desc_nulls_first(),
            F.col("team_games").desc(),
            F.col("team").asc(),
        )
    )


def strongest_signals(features: DataFrame, k: int = 20, column: str = "win_pct_diff_3") -> DataFrame:
    """Top ``k`` rows by absolute unrounded ``column``; ties by game_id, team.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    own k best rows, so no full sort happens.
    """
    top = (
        features.filter(F.col(column).isNotNull())
        .orderBy(F.abs(F.col(column)).desc(), F.col("game_id").asc(), F.col("team").asc())
        .limit(k)
    )
    return top.select(
        "season", "week", "game_id", "team", "opponent", "win", decimal_round(column).alias(column)
    )


def strongest_signals_per_week(
    features: DataFrame, k: int = 3, column: str = "win_pct_diff_3", slices: int = 64
) -> DataFrame:
    """Per (season, week): the ``k`` rows with the largest absolute ``column``.

    Two-phase top-k: each week is split into ``slices`` hash slices of
    ``game_id``, the best ``k`` rows of every slice are kept, and the final
    ranking runs over at most ``k * slices`` candidates per week. The result
    is exact, and no task ranks a whole week.
    """
    order = [F.abs(F.col(column)).desc(), F.col("game_id").asc(), F.col("team").asc()]
    rows = features.filter(F.col(column).isNotNull()).withColumn("_slice", F.pmod(F.xxhash64("game_id"), F.lit(slices)))
    local = rows.withColumn("_r", F.row_number().over(Window.partitionBy("season", "week", "_slice").orderBy(*order)))
    candidates = local.filter(F.col("_r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("season", "week").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "season", "week", F.col("rank").cast("int").alias("rank"), "game_id", "team", "win", column
    )


def preview(features: DataFrame, n: int = 12) -> DataFrame:
    """First ``n`` rows of the team histories, for inspection of lags and rolling means."""
    return (
        features.orderBy(
            F.col("team").asc_nulls_first(), F.col("gameday").asc_nulls_first(), F.col("game_id").asc_nulls_first()
        )
        .limit(n)
        .select(
            "team",
            "gameday",
            "game_id",
            "win",
            "prev_win",
            "rolling_win_pct_3",
            "opp_rolling_win_pct_3",
            "win_pct_diff_3",
        )
    )


def season_top_teams(team_games: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` best teams by win rate (games, then team break ties)."""
    per_team = (
        team_games.filter(F.col("win").isNotNull())
        .groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("games"), F.avg("win").alias("win_rate"))
    )
    w = Window.partitionBy("season").orderBy(F.col("win_rate").desc(), F.col("games").desc(), F.col("team").asc())
    ranked = per_team.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("season", "rank", "team", "games", "win_rate")


def form_rule_accuracy_by_week(features: DataFrame, column: str = "win_pct_diff_3") -> DataFrame:
    """Per (season, week): rows and accuracy of the rule 'the side in better form wins'."""
    rows = features.filter(F.col("win").isNotNull() & F.col(column).isNotNull())
    pred = (F.col(column) > 0).cast("int")
    return rows.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((pred == F.col("win")).cast("double")).alias("accuracy")
    )


def home_field_by_season(latest: DataFrame) -> DataFrame:
    """Per (season, game_type): games, decided games, home wins and home win rate.

    ``latest`` holds one row per remaining record of each game, any game type.
    """
    decided = F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & (
        F.col("home_score") != F.col("away_score")
    )
    out = latest.groupBy("season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(decided).alias("decided"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
    )
    return out.withColumn(
        "home_win_rate", F.try_divide(F.col("home_wins").cast("double"), F.col("decided").cast("double"))
    )


def team_season_summary(counted_plays: DataFrame, team_games: DataFrame) -> DataFrame:
    """Per (team, season): record, points, plays, EPA per play and turnovers.

    ``counted_plays`` are the plays that count (one row per play) and
    ``team_games`` the team rows. One aggregate per (game, team) feeds both
    the play counts and the pooled EPA (sum of EPA over the plays that carry
    one), so the plays are read once; plays matching no team row are ignored.
    """
    keys = ["game_id", "season", "week", "team"]
    per_game = counted_plays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_plays"),
        F.sum("epa").alias("_epa_sum"),
        F.count("epa").alias("_epa_n"),
        (F.sum("interception") + F.sum("fumble_lost")).alias("_turnovers"),
    )
    rows = team_games.join(per_game, keys, "left")
    out = rows.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win") == 1).alias("wins"),
        F.count(F.col("win")).alias("decided"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"),
        F.sum("_plays").cast("bigint").alias("plays"),
        F.sum("_epa_sum").alias("_epa_sum"),
        F.sum("_epa_n").alias("_epa_n"),
        F.sum("_turnovers").cast("bigint").alias("turnovers"),
    )
    return out.select(
        "team",
        "season",
        "games",
        "wins",
        "decided",
        F.try_divide(F.col("wins").cast("double"), F.col("decided").cast("double")).alias("win_rate"),
        "points_for",
        "points_against",
        "plays",
        F.try_divide(F.col("_epa_sum"), F.col("_epa_n").cast("double")).alias("epa_per_play"),
        "turnovers",
    )


def rest_advantage_win_rate(team_games: DataFrame) -> DataFrame:
    """Win rate by rest advantage: own rest days minus the opponent's, per labelled team row.

    The opponent's rest comes from the same one-window-per-game attach as the
    matchup stage; rows without both rest values or a label are left out.
    """
    from gameform.operators.matchups import attach_opponent

    paired = attach_opponent(team_games, ["rest_days"])
    rows = paired.filter(
        F.col("rest_days").isNotNull() & F.col("opp_rest_days").isNotNull() & F.col("win").isNotNull()
    )
    return rows.groupBy((F.col("rest_days") - F.col("opp_rest_days")).alias("rest_advantage")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg(F.col("win").cast("double")).alias("win_rate"),
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Per pair of teams (codes in ascending order): games, decided results and ties between them."""
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    a_home = F.col("home_team") == a
    a_won = (a_home & (F.col("home_score") > F.col("away_score"))) | (~a_home & (F.col("away_score") > F.col("home_score")))
    b_won = (a_home & (F.col("home_score") < F.col("away_score"))) | (~a_home & (F.col("away_score") < F.col("home_score")))
    return games.groupBy(a.alias("team_a"), b.alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(scored & a_won).alias("team_a_wins"),
        F.count_if(scored & b_won).alias("team_b_wins"),
        F.count_if(scored & (F.col("home_score") == F.col("away_score"))).alias("ties"),
    )


def conference_standings(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (season, conference, division): teams, games, wins and win rate of labelled team rows.

    Team rows are matched to the team table by code; sides without a
    conference (such as a touring side) form their own null group.
    """
    labels = teams.select(F.col("team_abbr").alias("team"), "conference", "division").distinct()
    rows = team_games.filter(F.col("win").isNotNull()).join(labels, "team", "left")
    return rows.groupBy("season", "conference", "division").agg(
        F.count_distinct("team").alias("teams"),
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg(F.col("win").cast("double")).alias("win_rate"),
    )
