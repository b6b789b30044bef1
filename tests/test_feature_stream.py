"""The feature stream equals the batch job however its input arrives, and writes only what arrivals reach."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gameform.plans.features import MODEL_FEATURES_SQL
from gameform.streaming.feature_stream import current_features, run_feature_stream, stream_feature_refresh

from table_checks import duck, same_rows


def _expected(source: str):
    return duck(source).execute(MODEL_FEATURES_SQL).df()


def test_one_delivery_equals_the_batch_job(spark, sf001):
    same_rows(stream_feature_refresh(spark, sf001).toPandas(), _expected(sf001))


def test_shuffled_arrivals_in_several_runs_equal_the_batch_job(spark, odd, scratch):
    """Records and plays arrive in random order, corrections before what they correct, over two runs of the stream."""
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    spark._jvm.java.io.File(landing).mkdirs()
    rng = random.Random(7)
    parts = {}
    for name in ("schedules", "plays"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        rows = list(range(len(table)))
        rng.shuffle(rows)
        parts[name] = [table.take(rows[i::3]) for i in range(3)]
    for run in ((0, 1), (2,)):
        for i in run:
            for name, tables in parts.items():
                pq.write_table(tables[i], f"{landing}/{name}-{i}.parquet")
        run_feature_stream(spark, landing, work, max_files=1, compact_every=2)
    same_rows(current_features(spark, work).toPandas(), _expected(odd))


def test_a_late_correction_rewrites_only_the_rows_it_reaches(spark, odd, scratch):
    """A made-up correction of one score: both sides, their next three games and the opponents there."""
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    spark._jvm.java.io.File(landing).mkdirs()
    schedules = pq.read_table(f"{odd}/schedules.parquet")
    pq.write_table(schedules, f"{landing}/schedules-0.parquet")
    pq.write_table(pq.read_table(f"{odd}/plays.parquet"), f"{landing}/plays-0.parquet")
    run_feature_stream(spark, landing, work)

    before = current_features(spark, work).toPandas()
    game = before[(before.season == 2024) & before.win.notna() & before.gameday.notna()].sort_values(["gameday", "game_id"]).iloc[0]
    record = duckdb.sql(f"select * from schedules where game_id = '{game.game_id}' and game_type = 'REG' order by loaded_at desc limit 1").arrow()
    record = record.read_all() if hasattr(record, "read_all") else record
    record = record.to_pylist()[0]
    record |= {"home_score": record["home_score"] + 50, "loaded_at": record["loaded_at"].replace(year=2030)}
    pq.write_table(pa.Table.from_pylist([record], schema=schedules.schema), f"{landing}/schedules-1.parquet")
    run_feature_stream(spark, landing, work)

    written = spark.read.parquet(f"{work}/model_features/batch_id=1").toPandas()
    reached = set()
    for team in (game.team, game.opponent):
        series = before[before.team == team].sort_values(["gameday", "game_id"], na_position="first").game_id.tolist()
        at = series.index(game.game_id)
        reached |= set(series[at : at + 4])
    assert set(written.game_id) == reached
    assert len(written) == len(before[before.game_id.isin(reached)]) < len(before)
