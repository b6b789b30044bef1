"""Input validation: key checks, quarantine of bad records and delivery audits.

All checks are aggregates. Repeated deliveries are collapsed by a grouping
with map-side combine before anything else, so a heavily copied record never
lands whole in one task.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameform.functions import strict_date
from gameform.functions.scalars import ISO_DATE_SHAPE

# Keeps a task that holds each play with its values to some 200 MB of memory.
PLAYS_PER_PART = 250_000


def primary_key_check(df: DataFrame, existing: DataFrame | None = None, keys=("game_id",)) -> DataFrame:
    """Key values that are null or carried by two or more rows (of ``df`` plus ``existing``).

    One row per violating key: the key, ``problem`` ('null' or 'repeated') and
    ``rows``. An empty result means the rows may be loaded. Keys compare
    exactly.
    """
    keys = list(keys)
    all_keys = df.select(*keys)
    if existing is not None:
        all_keys = all_keys.unionByName(existing.select(*keys))
    counted = all_keys.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = counted.withColumn(
        "problem", F.when(any_null, F.lit("null")).when(F.col("rows") > 1, F.lit("repeated"))
    )
    return flagged.filter(F.col("problem").isNotNull()).select(*keys, "problem", "rows")


def schedule_reasons(schedules: DataFrame, game_type: str = "REG") -> DataFrame:
    """Quarantine rows: one per schedule record of ``game_type`` and each reason it fails.

    Reasons: bad_gameday, missing_score, missing_rest, same_team, superseded
    (a later ``loaded_at`` exists for its game), repeat (every identical copy
    after the first). ``copies`` is the number of identical records.
    """
    regular = schedules.filter(F.col("game_type") == F.lit(game_type))
    distinct = regular.groupBy(*regular.columns).agg(F.count(F.lit(1)).alias("copies"))
    latest = F.max("loaded_at").over(Window.partitionBy("game_id"))
    reasons = F.array_compact(
        F.array(
            F.when(strict_date("gameday").isNull(), F.lit("bad_gameday")),
            F.when(F.col("away_score").isNull() | F.col("home_score").isNull(), F.lit("missing_score")),
            F.when(F.col("away_rest").isNull() | F.col("home_rest").isNull(), F.lit("missing_rest")),
            F.when(F.col("away_team") == F.col("home_team"), F.lit("same_team")),
            F.when(F.col("loaded_at") < F.col("_latest"), F.lit("superseded")),
        )
    )
    flagged = distinct.withColumn("_latest", latest).withColumn("_reasons", reasons)
    per_record = flagged.select(
        "game_id", "loaded_at", "copies", F.explode("_reasons").alias("reason")
    ).withColumn("_times", F.col("copies"))
    repeats = flagged.filter(F.col("copies") > 1).select(
        "game_id", "loaded_at", "copies", F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("_times")
    )
    both = per_record.unionByName(repeats)
    expanded = both.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
    return expanded.select("game_id", "loaded_at", "reason", F.col("copies").cast("bigint").alias("copies"))


def gameday_kinds(schedules: DataFrame, column: str = "gameday") -> DataFrame:
    """Rows per shape of the raw game date: null, valid, invalid_date, other_format."""
    text = F.col(column)
    kind = (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(ISO_DATE_SHAPE) & strict_date(text).isNotNull(), F.lit("valid"))
        .when(text.rlike(ISO_DATE_SHAPE), F.lit("invalid_date"))
        .otherwise(F.lit("other_format"))
    )
    return schedules.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def _by_game(plays: DataFrame) -> DataFrame:
    """``plays`` partitioned by game, in more parts the more plays there are, so that the memory of a task stays the same."""
    # With fewer parts than the session's shuffles have, a join would shuffle the plays again.
    least = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return plays.repartition(max(least, ceil(plays.count() / PLAYS_PER_PART)), "game_id")


def play_reasons(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Invalid plays: one row per distinct play and reason, with its copy count.

    Reasons: repeat, orphan (no schedule row for its game), nan_epa, null_epa,
    no_posteam, side_mismatch (not a side of any schedule row of the game),
    bad_flag (a turnover flag other than 0 or 1). ``times`` is how often the
    row counts: copies - 1 for 'repeat', 1 otherwise.
    """
    cols = ["play_id", "game_id", "posteam", "epa", "interception", "fumble_lost"]
    # Partitioned by game, the plays are shuffled once: counting copies and the join run in place.
    distinct = _by_game(plays.select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    sides = schedules.groupBy("game_id").agg(
        F.array_union(F.collect_set("home_team"), F.collect_set("away_team")).alias("_sides")
    )
    # Each task holds the sides of its own games; the plays need no sorting.
    joined = distinct.join(sides.hint("shuffle_hash"), "game_id", "left")
    is_side = F.coalesce(F.array_contains("_sides", F.col("posteam")), F.lit(False))

    def bad_flag(c):
        return F.col(c).isNotNull() & (F.isnan(F.col(c)) | ~F.col(c).isin(0.0, 1.0))

    def reason(name, holds, times=F.lit(1)):
        return F.when(holds, F.struct(F.lit(name).alias("reason"), times.cast("bigint").alias("times")))

    # One list for all reasons, so that the plays are counted and joined once.
    reasons = F.array(
        reason("orphan", F.col("_sides").isNull()),
        reason("nan_epa", F.isnan("epa")),
        reason("null_epa", F.col("epa").isNull()),
        reason("no_posteam", F.col("posteam").isNull()),
        reason("side_mismatch", F.col("posteam").isNotNull() & ~is_side),
        reason("bad_flag", bad_flag("interception") | bad_flag("fumble_lost")),
        reason("repeat", F.col("copies") > 1, F.col("copies") - 1),
    )
    return joined.select(*cols, F.inline(F.array_compact(reasons)))


def play_validation_counts(reasons: DataFrame) -> DataFrame:
    """Plays per (game_id, reason) from :func:`play_reasons`."""
    return reasons.groupBy("game_id", "reason").agg(F.sum("times").cast("bigint").alias("plays"))


def late_plays(plays: DataFrame, delay: timedelta = timedelta(hours=24)) -> DataFrame:
    """Games whose plays kept arriving more than ``delay`` after the first delivery."""
    # Partitioned by game, the plays are shuffled once for all three steps.
    per_play = _by_game(plays.select("game_id", "play_id", "ingested_at")).groupBy("game_id", "play_id").agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    )
    game = Window.partitionBy("game_id")
    with_first = per_play.withColumn("first_ingest", F.min("_first").over(game))
    late = F.col("_first") > F.col("first_ingest") + F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    out = with_first.groupBy("game_id").agg(
        F.min("first_ingest").alias("first_ingest"),
        F.max("_last").alias("last_ingest"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(late).alias("late_plays"),
    )
    return out.filter(F.col("late_plays") > 0)
