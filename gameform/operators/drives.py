"""Offensive efficiency per drive, from plays and the drive of each play.

Scale: both inputs are parted by play before repeats are removed, so the join needs no further exchange. The joined plays
are parted by game once more, and everything after that happens in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameform.functions import nan_to_null
from gameform.operators.play_stats import filter_plays


def drive_efficiency(plays: DataFrame, play_drives: DataFrame) -> DataFrame:
    """Per game and team: drives, counted plays, and plays, yards, EPA and touchdowns per drive.

    Plays count as in the team statistics; those without a drive are left out. Repeats on either side count once. A drive
    in which both sides have plays counts for each side with its own.
    """
    counted = filter_plays(plays).select(
        "play_id", "game_id", F.col("posteam").alias("team"), F.coalesce("yards_gained", F.lit(0)).alias("yards"), nan_to_null("epa").alias("epa"),
        (F.col("touchdown") == 1).alias("touchdown"),
    )
    counted = counted.repartition("play_id").dropDuplicates(["play_id"])
    drives = play_drives.select("play_id", "drive_id").repartition("play_id").dropDuplicates(["play_id"])
    joined = counted.join(drives, "play_id").repartition("game_id")
    each = joined.groupBy("game_id", "team", "drive_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("yards").alias("yards"), F.sum("epa").alias("epa"), F.max("touchdown").alias("touchdown")
    )
    per_drive = lambda c: F.sum(c) / F.count(F.lit(1))
    return each.groupBy("game_id", "team").agg(
        F.count(F.lit(1)).alias("drives"), F.sum("plays").alias("plays"), per_drive("plays").alias("plays_per_drive"), per_drive("yards").alias("yards_per_drive"),
        per_drive("epa").alias("epa_per_drive"), (F.count_if("touchdown") / F.count(F.lit(1))).alias("touchdown_rate"),
    )
