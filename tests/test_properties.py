"""Properties of the feature table: no leakage, order independence, stable tie-breaks."""

from __future__ import annotations

from pyspark.sql import functions as F

from gameform.operators import reports
from gameform.plans.features import feature_stages
from gameform.sources.raw import read_plays, read_schedules

from table_checks import same_rows

PRE_GAME = [
    "prev_points_for",
    "prev_win",
    "rolling_points_for_3",
    "rolling_win_pct_3",
    "rolling_point_diff_3",
    "opp_rolling_win_pct_3",
    "win_pct_diff_3",
    "point_diff_gap_3",
]


def test_changing_a_result_never_changes_that_games_pre_game_features(spark, odd):
    schedules = read_schedules(spark, odd)
    plays = read_plays(spark, odd)
    base = feature_stages(schedules, plays).model_features
    target = base.filter(F.col("win").isNotNull() & F.col("rolling_win_pct_3").isNotNull()).orderBy("game_id").first()
    gid = target["game_id"]
    flipped = schedules.withColumns(
        {
            "home_score": F.when(F.col("game_id") == gid, F.col("away_score") + 7).otherwise(F.col("home_score")),
        }
    )
    changed = feature_stages(flipped, plays).model_features
    before = base.filter(F.col("game_id") == gid).select("team", *PRE_GAME).orderBy("team").collect()
    after = changed.filter(F.col("game_id") == gid).select("team", *PRE_GAME).orderBy("team").collect()
    assert before == after
    day = target["gameday"]
    earlier = F.col("gameday") < F.lit(day)
    same_rows(
        changed.filter(earlier).select("game_id", "team", *PRE_GAME).toPandas(),
        base.filter(earlier).select("game_id", "team", *PRE_GAME).toPandas(),
        tol=0.0,
    )


def test_input_order_and_partitioning_do_not_matter(spark, odd):
    schedules = read_schedules(spark, odd)
    plays = read_plays(spark, odd)
    plain = feature_stages(schedules, plays).model_features
    shuffled = feature_stages(
        schedules.repartition(7, F.rand(3)), plays.repartition(5, F.rand(4)).orderBy(F.rand(5))
    ).model_features
    same_rows(shuffled.toPandas(), plain.toPandas())


def test_top_rows_are_stable_under_ties(spark):
    rows = [(2024, 1, f"G{i % 15:02d}", f"T{i:02d}", "X", 1, (1.0 if i % 2 else -1.0) * 2 / 3) for i in range(30)]
    df = spark.createDataFrame(rows, "season int, week int, game_id string, team string, opponent string, win int, win_pct_diff_3 double")
    first = [tuple(r) for r in reports.strongest_signals(df).collect()]
    again = [tuple(r) for r in reports.strongest_signals(df.repartition(4).orderBy(F.rand(1))).collect()]
    assert first == again and len(first) == 20
    assert [r[2] for r in first] == sorted(r[2] for r in first)


def test_every_game_gives_two_rows_that_sum_to_zero(spark, data_root):
    source = str(data_root / "sf0.01")
    features = feature_stages(read_schedules(spark, source), read_plays(spark, source)).model_features
    per_game = features.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.sum("win_pct_diff_3").alias("s"))
    assert per_game.filter(F.col("n") != 2).count() == 0
    assert per_game.filter(F.abs(F.col("s")) > 1e-12).count() == 0


def test_global_numbering_follows_the_order_on_a_hot_key(spark):
    from gameform.operators.ordering import numbered

    # Made-up rows: one key holds most of them, a third have a null key.
    ids = spark.range(0, 20000)
    key = F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.when(F.col("id") < 16000, F.lit(1)).otherwise(F.col("id") % 7))
    df = ids.select(key.alias("a"), (F.col("id") * 7919 % 20000).alias("b"))
    out = numbered(df, ["a", "b"]).orderBy("row_number").collect()
    assert [r["row_number"] for r in out] == list(range(1, 20001))
    keys = [(r["a"] is not None, r["a"] or 0, r["b"]) for r in out]
    assert keys == sorted(keys)
