"""Feature table kept current from schedule records and plays read as streams.

Both inputs feed one streaming query. Its state holds the newest record of every game and the running play sums of every
game and team; repeated deliveries are dropped before they count. Each micro-batch gets the groups that arrivals touched,
finds the team rows whose values really changed, and writes only the feature rows that those reach to a change log.

Games, sums and features are logged by batch, and a batch reads only what earlier batches wrote. So a batch that is
repeated after a stop writes the same folders again, and the order and grouping of arrivals make no difference in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameform.functions import strict_date
from gameform.operators.play_stats import GROUP_KEYS, attach_stats
from gameform.operators.propagation import changed_rows, reached_features
from gameform.operators.team_games import team_game_rows
from gameform.schemas import GAMES, MODEL_FEATURES, conform, struct_type
from gameform.session import checkpoint, join_path, run_dir, temporary_tables
from gameform.sources.raw import PLAY_COLUMNS, SCHEDULE_COLUMNS, typed
from gameform.streaming import changelog
from gameform.streaming.play_stats_stream import STATE_COLUMNS, play_values, running_sums, stats_from_state
from gameform.streaming.sources import file_stream

_RECORD = [c for c, _ in GAMES if c != "game_id"]
#: Logged tables with their columns and keys.
TABLES = {
    "games": (GAMES, ["game_id"]),
    "stats": (STATE_COLUMNS, GROUP_KEYS),
    "model_features": (MODEL_FEATURES, ["game_id", "team"]),
}


def arrivals(schedules: DataFrame, plays: DataFrame) -> DataFrame:
    """Streaming aggregate over both inputs: a row per game with its newest ``record``, and per game and team with play sums.

    Rows of games have no ``team``.
    """
    regular = schedules.filter(F.col("game_type") == F.lit("REG")).withColumn("gameday", strict_date("gameday"))
    records = regular.select("game_id", F.struct("loaded_at", *_RECORD).alias("record"))
    both = play_values(plays).unionByName(records, allowMissingColumns=True)
    unique = both.dropDuplicates(["game_id", "play_id", "record"])
    return unique.groupBy(*GROUP_KEYS).agg(F.max("record").alias("record"), *running_sums())


def _table(spark: SparkSession, work_dir: str, name: str, before: int | None = None) -> DataFrame:
    """A logged table as it stands, or as it stood before a batch."""
    columns, keys = TABLES[name]
    log = changelog.read_log(spark, join_path(work_dir, name), struct_type(columns))
    return conform(changelog.current(log, keys, before), columns)


def _update(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    spark = batch.sparkSession
    batch = checkpoint(batch)
    games = conform(batch.where("record is not null").select("game_id", "record.*"), GAMES)
    changelog.write_batch(games.subtract(_table(spark, work_dir, "games", batch_id)), join_path(work_dir, "games"), batch_id)
    sums = conform(batch.where("team is not null"), STATE_COLUMNS)
    changelog.write_batch(sums, join_path(work_dir, "stats"), batch_id)

    features = _table(spark, work_dir, "model_features", batch_id)
    team_rows = attach_stats(team_game_rows(_table(spark, work_dir, "games", batch_id + 1)), stats_from_state(_table(spark, work_dir, "stats", batch_id + 1)))
    touched = batch.select("game_id").distinct()
    changed = changed_rows(team_rows.join(touched, "game_id", "left_semi"), features.join(touched, "game_id", "left_semi"))
    changelog.write_batch(reached_features(team_rows, features, changed), join_path(work_dir, "model_features"), batch_id)


def run_feature_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    schedule_files: str = "schedules*.parquet",
    play_files: str = "plays*.parquet",
    max_files: int | None = None,
    compact_every: int = 50,
) -> None:
    """Process every schedule and play file now in ``landing_dir`` and stop; state and tables live in ``work_dir``.

    ``max_files`` bounds the files of each input per micro-batch. Every ``compact_every`` batches the logs are compacted.
    """

    def stream(columns: dict[str, str], pattern: str) -> DataFrame:
        return typed(file_stream(spark, landing_dir, struct_type(list(columns.items())), pattern, max_files), columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % compact_every == 0:
            for name, (columns, keys) in TABLES.items():
                changelog.compact(batch.sparkSession, join_path(work_dir, name), struct_type(columns), keys, batch_id - 1)
        with temporary_tables(batch.sparkSession):
            _update(batch, batch_id, work_dir)

    query = (
        arrivals(stream(SCHEDULE_COLUMNS, schedule_files), stream(PLAY_COLUMNS, play_files))
        .writeStream.outputMode("update")
        .option("checkpointLocation", join_path(work_dir, "feature_checkpoint"))
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_features(spark: SparkSession, work_dir: str) -> DataFrame:
    """The feature table maintained by :func:`run_feature_stream`."""
    return _table(spark, work_dir, "model_features")


def stream_feature_refresh(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the feature stream over the schedules and plays of ``source_dir`` and return the feature table."""
    work_dir = work_dir or run_dir(spark, "feature-stream")
    run_feature_stream(spark, source_dir, work_dir)
    return current_features(spark, work_dir)
