"""Form measures beyond the plain rolling means.

* Form adjusted for the opponents: wins count by the strength of the side beaten, losses by the weakness of the side lost to.
* Form by results: the latest games that have a result, passing over games without one.
* Form as known at kick-off: from the schedule records that had been loaded by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameform.functions import strict_date, win_label
from gameform.operators.history import day_bucket, rolling_features
from gameform.operators.matchups import attach_opponent
from gameform.session import checkpoint

DAY_MICROS = 86_400_000_000
# An interval of times that holds ``at``.
HOLDS = "at >= start and (end is null or at <= end)"


def opponent_adjusted_form(rolling: DataFrame, size: int = 3) -> DataFrame:
    """Per row of team_games_with_rolling: mean credit of the ``size`` previous games, the opponent's, and the difference.

    A game's credit is the opponent's win share before it for a win, and that share less one for a loss or tie.
    """
    rows = attach_opponent(rolling.select("game_id", "gameday", "team", "opponent", "win", "rolling_win_pct_3"), ["rolling_win_pct_3"])
    strength = F.col("opp_rolling_win_pct_3")
    credit = F.when(F.col("win") == 1, strength).when(F.col("win") == 0, strength - 1)
    formed = rolling_features(rows.withColumn("credit", credit), {"credit": "adj_form_3"}, size=size)
    both = attach_opponent(formed, ["adj_form_3"])
    return both.select(
        "game_id", "team", "opponent", "adj_form_3", "opp_adj_form_3", (F.col("adj_form_3") - F.col("opp_adj_form_3")).alias("adj_form_diff_3")
    )


def latest_results(team_games: DataFrame, size: int = 3) -> DataFrame:
    """Add ``latest``: up to ``size`` non-null values of ``win`` before each row in its team's series, oldest first.

    Each (team, day) keeps its last results. The results carried into a day come from a table of days, so no window holds
    more than the days of a team or its games of one day.
    """
    rows = checkpoint(team_games.withColumn("_day", day_bucket()))
    last = lambda values: F.slice(values, F.greatest(F.size(values) - size + 1, F.lit(1)), size)
    order = F.col("game_id").asc_nulls_first()
    earlier = Window.partitionBy("team", "_day").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("team", "_day").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("win").isNotNull(), F.struct("game_id", "win")))), lambda x: x["win"]).alias("_wins")
    )
    # Each day with results adds at least one, so the last `size` of them hold enough.
    some = days.where(F.size("_wins") > 0)
    across = Window.partitionBy("team").orderBy("_day")
    ended = some.select("team", "_day", last(F.concat(*[F.coalesce(F.lag("_wins", i).over(across), F.array().cast("array<int>")) for i in range(size - 1, 0, -1)], "_wins")).alias("_after"))
    carried = days.join(ended, ["team", "_day"], "left").select(
        "team", "_day", F.last("_after", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    out = rows.withColumn("_today", F.collect_list("win").over(earlier)).join(carried, ["team", "_day"])
    before = F.coalesce("_before", F.array().cast("array<int>"))
    return out.withColumn("latest", last(F.concat(before, "_today"))).drop("_day", "_today", "_before")


def _kickoff(gameday: str, gametime: str) -> Column:
    """Kick-off as a UTC timestamp; null where day or time cannot be read."""
    day = F.when(strict_date(gameday).isNotNull() & F.col(gametime).rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$"), F.concat_ws(" ", gameday, gametime))
    return F.try_to_timestamp(F.concat(day, F.lit(":00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def form_known_at_kickoff(schedules: DataFrame, size: int = 3, first_days: int = 4) -> DataFrame:
    """Per game and team: the known games at kick-off, and the mean win over the latest ``size`` of them.

    ``schedules`` holds all records of the games, with ``gametime``. Of another game, the newest record loaded before
    kick-off counts. Its result is known if that record has both scores and an earlier day.

    A record is the newest one of its game from its loading to that of the next one. So each record makes its result known
    for an interval of kick-off times, and the known games at a time are the intervals begun less those ended. The latest
    ones are looked up on the team's last ``first_days`` days with games, further back only for times that still lack some.
    Games of a team that start together share one look-up. No task holds a team's whole series.

    Compressed tables look small for their rows, so the joins ask for a merge: none is sent whole through the driver.
    """
    columns = ["game_id", "loaded_at", "gameday", "gametime", "home_team", "away_team", "home_score", "away_score"]
    records = schedules.select(*columns).distinct()
    following = Window.partitionBy("game_id").orderBy("loaded_at")
    records = checkpoint(records.withColumn("until", F.lead("loaded_at").over(following)))
    side = lambda team, own, other: F.struct(F.col(team).alias("team"), win_label(own, other).alias("win"))
    sides = F.inline(F.array(side("home_team", "home_score", "away_score"), side("away_team", "away_score", "home_score")))

    micros = lambda c: F.unix_micros(c)
    rows = records.where("until is null").select("game_id", micros(_kickoff("gameday", "gametime")).alias("at"), sides)
    rows = checkpoint(rows.drop("win"))
    known = records.select("game_id", strict_date("gameday").alias("day"), "loaded_at", "until", sides).where("day is not null and win is not null")
    # A record counts from the day after its game, and only for kick-offs later than its loading, up to that of the next.
    start = F.greatest(micros(F.col("loaded_at")) + 1, F.unix_date(F.date_add("day", 1)) * F.lit(DAY_MICROS))
    known = checkpoint(known.select("game_id", "team", "win", "day", start.alias("start"), micros(F.col("until")).alias("end")).where("end is null or start <= end"))

    times = _begun_less_ended(rows.where("at is not null").select("team", "at").distinct(), known)
    # One more than needed, as the game itself may be among them under an earlier day.
    times = _latest_open(times, known, size + 1, first_days)
    own = rows.join(known.select("game_id", "team", "start", "end").hint("merge"), ["game_id", "team"]).where(HOLDS)
    own = own.groupBy("game_id", "team").agg(F.count("*").alias("own"))
    out = rows.join(times.hint("merge"), ["team", "at"], "left").join(own.hint("merge"), ["game_id", "team"], "left")
    out = out.withColumn("known_games", F.col("open") - F.coalesce("own", F.lit(0)))
    others = F.slice(F.filter("found", lambda x: x["game_id"] != F.col("game_id")), 1, size)
    form = F.aggregate(others, F.lit(0.0), lambda a, x: a + x["win"]) / size
    return out.select("game_id", "team", "known_games", F.when(F.col("known_games") >= size, form).alias("known_win_pct_3"))


def _latest_open(times: DataFrame, known: DataFrame, size: int, first_days: int) -> DataFrame:
    """Add ``found`` to ``times`` (team, at, open): of the intervals of ``known`` that hold the time, the latest ``size`` games, latest first.

    ``place`` counts the team's days with games before a day, so that a look back skips the days without any.
    """
    games = known.select("team", F.unix_date("day").cast("bigint").alias("_day"), F.struct("day", "game_id", "win").alias("game"), "start", "end")
    times = times.withColumn("_day", F.floor(F.col("at") / DAY_MICROS))
    days = games.select("team", "_day", F.lit(1).alias("played")).union(times.select("team", "_day", F.lit(0)))
    days = days.groupBy("team", "_day").agg(F.max("played").alias("played"))
    before = Window.partitionBy("team").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = checkpoint(days.select("team", "_day", F.coalesce(F.sum("played").over(before), F.lit(0)).alias("place")))
    games = checkpoint(games.join(days.hint("merge"), ["team", "_day"]).drop("_day"))
    none = F.array().cast("array<struct<day:date,game_id:string,win:int>>")
    looked = checkpoint(times.join(days.hint("merge"), ["team", "_day"]).drop("_day").withColumn("found", none))

    done, near, far = [], 1, 1 + first_days
    latest = Window.partitionBy("team", "at").orderBy(F.desc("game.day"), F.desc("game.game_id"))
    while True:
        lacks = (F.size("found") < F.least("open", F.lit(size))) & (F.col("place") >= near)
        done.append(looked.where(~lacks))
        rest = looked.where(lacks)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done).select("team", "at", "open", "found")
        places = F.sequence(F.greatest(F.col("place") - (far - 1), F.lit(0)), F.col("place") - near)
        met = rest.select("team", "at", F.explode(places).alias("place")).join(games.hint("merge"), ["team", "place"]).where(HOLDS)
        met = met.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= size)
        met = met.groupBy("team", "at").agg(F.sort_array(F.collect_list("game"), asc=False).alias("more"))
        both = F.slice(F.concat("found", F.coalesce("more", none)), 1, size)
        looked = checkpoint(rest.join(met.hint("merge"), ["team", "at"], "left").withColumn("found", both).drop("more"))
        near, far = far, 3 * far


def _begun_less_ended(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``open`` to ``asked`` (team, at): the team's intervals of ``known`` that hold the time, both ends included.

    Begins and ends are summed per day. A running sum over days gives the intervals open at midnight, and only the
    changes of the same day are ordered by time.
    """
    changes = known.select("team", F.col("start").alias("at"), F.lit(1).alias("change"))
    changes = changes.union(known.where("end is not null").select("team", F.col("end") + 1, F.lit(-1)))
    none = F.lit(0)
    events = changes.groupBy("team", "at").agg(F.sum("change").alias("change")).withColumn("asked", none)
    both = events.unionByName(asked.withColumns({"asked": F.lit(1), "change": none}))
    both = checkpoint(both.withColumn("_day", F.floor(F.col("at") / DAY_MICROS)))
    days = both.groupBy("team", "_day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("team").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("team", "_day", F.coalesce(F.sum("change").over(before), none).alias("_carried"))
    # Changes at the time asked about come first.
    today = Window.partitionBy("team", "_day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    out = both.withColumn("_today", F.sum("change").over(today)).where("asked = 1").join(days.hint("merge"), ["team", "_day"])
    return out.select("team", "at", (F.col("_carried") + F.col("_today")).alias("open"))
