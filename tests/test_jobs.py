"""Composed jobs: incremental refresh, model job outputs, validations and plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gameform.plans import checks, exploration, models, refresh
from gameform.plans.features import load_features, load_stages
from gameform.sources.raw import read_plays

from table_checks import same_rows


def test_incremental_refresh_equals_full_build(spark, odd, scratch):
    refresh.incremental_feature_refresh(spark, odd, out_dir=scratch).count()
    got = refresh.refreshed_features(spark, scratch)
    same_rows(got.toPandas(), load_features(spark, odd).toPandas())


def test_model_job_writes_its_tables_and_ranks_models(spark, odd, scratch):
    comparison = models.train_and_evaluate_models(spark, odd, out_dir=scratch).collect()
    assert len(comparison) == 5
    accs = [r["accuracy"] for r in comparison]
    assert accs == sorted(accs, reverse=True)
    for name in ("model_comparison", "test_predictions", "best_model_coefficients", "rule_baselines",
                 "classification_report", "confusion_matrix"):
        assert spark.read.parquet(os.path.join(scratch, name)).count() > 0
    preds = spark.read.parquet(os.path.join(scratch, "test_predictions"))
    assert preds.select("model_name").distinct().count() == 1
    assert preds.filter(F.col("season") != 2025).count() == 0


def test_model_views_agree(spark, odd):
    run = models.fit_models(spark, odd)
    best, acc = run.best()
    preds = run.best_predictions()
    labelled = preds.filter(F.col("win").isNotNull())
    assert abs(labelled.agg(F.avg((F.col("win") == F.col("pred_win")).cast("double"))).first()[0] - acc) < 1e-12
    coefs = [r["coefficient"] for r in run.coefficients().collect()]
    assert coefs == sorted(coefs, reverse=True)
    assert len(coefs) == len(best.feature_set.features)


def test_schedule_quarantine_counts_repeats_once_per_extra_copy(spark, odd):
    rows = checks.schedule_validation(spark, odd).collect()
    raw = spark.read.parquet(os.path.join(odd, "schedules.parquet")).filter("game_type = 'REG'")
    copies = raw.groupBy(*raw.columns).count().filter("count > 1").agg(F.sum(F.col("count") - 1)).first()[0] or 0
    assert sum(1 for r in rows if r["reason"] == "repeat") == copies


def test_play_validation_counts_every_extra_copy(spark, odd):
    counts = checks.play_validation(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "plays.parquet"))
    extra = raw.count() - raw.select("play_id").distinct().count()
    assert counts.filter("reason = 'repeat'").agg(F.sum("plays")).first()[0] == extra
    nulls = raw.filter(F.col("epa").isNull()).select("play_id").distinct().count()
    assert (counts.filter("reason = 'null_epa'").agg(F.sum("plays")).first()[0] or 0) == nulls


def test_exploration_rows_and_census(spark, odd):
    census = checks.feature_table_census(spark, odd).first()
    assert census["rows"] == load_features(spark, odd).count()
    assert census["self_games"] == 0
    binned = exploration.binned_win_rate(spark, odd).collect()
    assert len(binned) == 5


def test_feature_plan_pushes_filters_and_prunes_columns(spark, odd):
    from gameform.operators.play_stats import attach_stats, team_game_stats

    stages = load_stages(spark, odd)
    with_stats = attach_stats(stages.team_games_base, team_game_stats(read_plays(spark, odd)))
    plan = with_stats._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season_type), EqualTo(season_type,REG), IsNotNull(posteam), In(play_type, [pass,run])" in plan
    assert "play_text" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_feature_plan_collects_nothing_and_stays_in_the_jvm(spark, odd):
    plan = load_features(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "_bucket" in plan


def test_form_reports_read_no_plays_and_validations_shuffle_them_once(spark, odd):
    from gameform.operators.validation import late_plays, play_reasons
    from gameform.plans.features import load_form
    from gameform.sources.raw import read_schedules

    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "off_epa_per_play" in load_form(spark, odd).columns
    assert load_form(spark, odd).where("off_epa_per_play is not null").isEmpty()
    plays = spark.read.parquet(os.path.join(odd, "plays.parquet"))
    assert plan(late_plays(plays)).count("Exchange hashpartitioning") == 1
    counted = plan(play_reasons(plays, read_schedules(spark, odd)).where("reason = 'orphan'"))
    assert "Exchange hashpartitioning(play_id" not in counted
