"""Sinks, landing, partitioned writes, ordered exports and the gated catalog load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gameform.plans import storage
from gameform.plans.features import load_features
from gameform.sources import catalog
from gameform.sources.sinks import csv_scan, csv_sink

from table_checks import same_rows


def test_csv_round_trip_keeps_nulls_empty_strings_and_precision(spark, scratch):
    columns = [("name", "string"), ("x", "double"), ("day", "date"), ("n", "int")]
    rows = [("a,b", 0.1 + 0.2, dt.date(2024, 2, 29), 1), ("", None, None, None), (None, 1e-300, dt.date(2025, 1, 1), -3)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in columns))
    path = os.path.join(scratch, "out")
    csv_sink(df, path, columns)
    back = csv_scan(spark, path, columns).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_export_stage_csv_returns_the_written_rows(spark, odd):
    got = storage.export_stage_csv(spark, odd)
    want = load_features(spark, odd).select("game_id", "team", "gameday", "win", "win_pct_diff_3", "epa_diff_3")
    same_rows(got.toPandas(), want.toPandas(), tol=0.0)


def test_season_ingest_replaces_on_rerun(spark, odd, scratch):
    first = {(r["source"], r["season"]): r["rows"] for r in storage.season_ingest(spark, odd, dest_dir=scratch).collect()}
    again = {(r["source"], r["season"]): r["rows"] for r in storage.season_ingest(spark, odd, dest_dir=scratch).collect()}
    assert first == again
    raw = spark.read.parquet(os.path.join(odd, "plays.parquet"))
    assert first[("plays", 2024)] == raw.filter("season = 2024").count()
    assert {s for _, s in first} == {2024, 2025}
    landed = spark.read.parquet(os.path.join(scratch, "plays"))
    assert landed.count() == raw.filter(F.col("season").isin(2024, 2025)).count()


def test_features_by_season_read_back(spark, odd, scratch):
    counts = {r["season"]: r["rows"] for r in storage.write_features_by_season(spark, odd, out_dir=scratch).collect()}
    features = load_features(spark, odd)
    assert counts == {r["season"]: r["count"] for r in features.groupBy("season").count().collect()}
    back = spark.read.parquet(os.path.join(scratch, "model_features")).filter("season = 2025")
    assert back.count() == counts[2025]


def test_sorted_export_numbers_rows_in_order(spark, odd, scratch):
    rows = storage.sorted_team_games_export(spark, odd, out_dir=scratch).collect()
    keys = [(r["season"], r["week"], r["game_id"], r["team"]) for r in rows]
    assert [r["row_number"] for r in rows] == list(range(1, len(rows) + 1))
    assert keys == sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))


def test_load_refuses_a_second_run_without_recreating(spark, odd, scratch):
    counts = {r["table_name"]: r["rows_loaded"] for r in storage.load_report_tables(spark, odd, database="gf_load_test", out_dir=scratch).collect()}
    assert set(counts) == set(catalog.REPORT_TABLES)
    assert counts["model_features"] == load_features(spark, odd).count()
    from gameform.plans.features import write_stages
    from gameform.sources.raw import read_plays, read_schedules

    stages = write_stages(spark, read_schedules(spark, odd), read_plays(spark, odd), os.path.join(scratch, "again"))
    with pytest.raises(catalog.KeyViolation):
        catalog.load_report_tables(spark, stages, "gf_load_test", os.path.join(scratch, "staging2"))
    stored = {r["table_name"]: r["rows"] for r in catalog.table_rows(spark, "gf_load_test").collect()}
    assert stored == counts


def test_csv_keeps_blanks_and_line_breaks(spark, scratch):
    from gameform.sources.sinks import csv_scan, csv_sink

    columns = [("id", "int"), ("text", "string")]
    # Made-up text with blanks at its ends and a line break.
    rows = [(1, " A "), (2, "two\nlines, \"quoted\""), (3, ""), (4, None)]
    csv_sink(spark.createDataFrame(rows, "id int, text string"), scratch + "/csv", columns)
    assert sorted(map(tuple, csv_scan(spark, scratch + "/csv", columns).collect())) == rows


def test_recreated_report_tables_are_empty(spark, scratch):
    from gameform.sources import catalog

    catalog.create_report_tables(spark, "recreated", scratch + "/warehouse")
    spark.sql("INSERT INTO recreated.committed_loads VALUES ('first')")
    spark.sql("INSERT INTO recreated.games_by_load (game_id, load_id) VALUES ('G', 'first')")
    assert spark.table("recreated.games").count() == 1
    catalog.create_report_tables(spark, "recreated", scratch + "/warehouse")
    assert spark.table("recreated.games").count() == 0


def test_ingest_replaces_a_season_that_the_source_no_longer_has(spark, scratch):
    from gameform.sources import ingest

    rows = spark.createDataFrame([(2024, "a"), (2025, "b"), (2023, "c")], "season int, game_id string")
    path = scratch + "/landed"
    ingest.land_seasons(rows, path, [2023, 2024, 2025])
    ingest.land_seasons(rows.where("season != 2025"), path, [2024, 2025])
    assert sorted(map(tuple, ingest.read_landed(spark, path, rows).collect())) == [(2023, "c"), (2024, "a")]


def test_standing_report_tables_take_more_rows(spark, odd, scratch, monkeypatch):
    empty = {n: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns)) for n, columns in storage.STAGES.items()}
    one = lambda game: {**empty, "games": spark.createDataFrame([(game,)], "game_id string").join(empty["games"], "game_id", "left").select(empty["games"].columns)}
    monkeypatch.setattr(storage, "write_stages", lambda *a, **k: one("first"))
    storage.load_report_tables(spark, odd, database="standing", out_dir=scratch + "/a")
    monkeypatch.setattr(storage, "write_stages", lambda *a, **k: one("second"))
    storage.load_report_tables(spark, odd, database="standing", out_dir=scratch + "/b", recreate=False)
    assert {r.game_id for r in spark.table("standing.games").collect()} == {"first", "second"}


def test_a_season_is_added_to_all_tables_or_none(spark, odd, scratch, monkeypatch):
    from gameform.plans.features import write_stages
    from gameform.sources.raw import read_plays, read_schedules

    stages = write_stages(spark, read_schedules(spark, odd), read_plays(spark, odd), scratch + "/all")
    catalog.create_report_tables(spark, "by_season", scratch + "/warehouse")
    catalog.append_stages(spark, {n: rows.where("season < 2025") for n, rows in stages.items()}, "by_season", scratch + "/earlier")
    stored = lambda: {r.table_name: r.rows for r in catalog.table_rows(spark, "by_season").collect()}
    before = stored()

    conform, calls = catalog.conform, []
    def breaks_off(df, columns):
        calls.append(1)
        if len(calls) > 2:
            raise OSError("the third table cannot be written")
        return conform(df, columns)
    monkeypatch.setattr(catalog, "conform", breaks_off)
    with pytest.raises(OSError):
        storage.append_season_to_report_tables(spark, odd, "by_season", out_dir=scratch + "/broken")
    monkeypatch.setattr(catalog, "conform", conform)
    assert len(calls) == 3 and stored() == before

    added = {r.table_name: r for r in storage.append_season_to_report_tables(spark, odd, "by_season", out_dir=scratch + "/added").collect()}
    for name, rows in stages.items():
        assert (added[name].rows_before, added[name].rows_after) == (before[name], rows.count())
        assert added[name].rows_added == rows.where("season = 2025").count() > 0
    same_rows(spark.table("by_season.model_features").toPandas(), stages["model_features"].toPandas())

    with pytest.raises(catalog.KeyViolation, match="2025_"):
        storage.append_season_to_report_tables(spark, odd, "by_season", out_dir=scratch + "/again")
    assert stored() == {name: r.rows_after for name, r in added.items()}


def test_all_stages_as_csv(spark, odd, scratch):
    from gameform.plans.features import load_stages

    got = storage.export_all_stages_csv(spark, odd, out_dir=scratch).collect()
    assert len(got) == 114
    rows = load_stages(spark, odd).model_features.toPandas()
    mine = [r for r in got if r.stage == "model_features"]
    assert [r.column for r in sorted(mine, key=lambda r: r.position)] == list(rows.columns)
    assert all((r.rows, r.filled) == (len(rows), rows[r.column].notna().sum()) for r in mine)
    assert {r.type for r in got} == {"string", "int", "double", "date"}
