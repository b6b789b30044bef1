"""Each query with an SQL statement of its result, compared with DuckDB on real tables."""

from __future__ import annotations

import pytest

from gameform.plans import checks, exploration, features, forecasts, form, reports

from table_checks import check_sql

CASES = [
    (features.build_games, features.GAMES_SQL),
    (features.build_team_games_base, features.TEAM_GAMES_BASE_SQL),
    (features.build_team_games_with_stats, features.TEAM_GAMES_WITH_STATS_SQL),
    (features.build_team_games_with_rolling, features.TEAM_GAMES_WITH_ROLLING_SQL),
    (features.build_model_features, features.MODEL_FEATURES_SQL),
    (reports.report_home_win_rate, reports.REPORT_HOME_WIN_RATE_SQL),
    (reports.report_form_by_outcome, reports.REPORT_FORM_BY_OUTCOME_SQL),
    (reports.report_epa_by_outcome, reports.REPORT_EPA_BY_OUTCOME_SQL),
    (reports.report_team_win_rate, reports.REPORT_TEAM_WIN_RATE_SQL),
    (reports.report_strongest_signals, reports.REPORT_STRONGEST_SIGNALS_SQL),
    (reports.strongest_signals_per_week, reports.STRONGEST_SIGNALS_PER_WEEK_SQL),
    (reports.preview_model_features, reports.PREVIEW_MODEL_FEATURES_SQL),
    (reports.form_rule_accuracy_by_week, reports.FORM_RULE_ACCURACY_BY_WEEK_SQL),
    (reports.season_top_teams, reports.SEASON_TOP_TEAMS_SQL),
    (reports.home_field_by_season, reports.HOME_FIELD_BY_SEASON_SQL),
    (reports.team_season_summary, reports.TEAM_SEASON_SUMMARY_SQL),
    (reports.rolling_window_sweep, reports.ROLLING_WINDOW_SWEEP_SQL),
    (reports.rest_advantage_win_rate, reports.REST_ADVANTAGE_WIN_RATE_SQL),
    (reports.head_to_head_records, reports.HEAD_TO_HEAD_RECORDS_SQL),
    (reports.conference_standings, reports.CONFERENCE_STANDINGS_SQL),
    (exploration.summary_stats, exploration.SUMMARY_STATS_SQL),
    (exploration.missingness, exploration.MISSINGNESS_SQL),
    (exploration.home_away_win_rate, exploration.HOME_AWAY_WIN_RATE_SQL),
    (exploration.histogram, exploration.HISTOGRAM_SQL),
    (exploration.outcome_summary, exploration.OUTCOME_SUMMARY_SQL),
    (exploration.binned_win_rate, exploration.BINNED_WIN_RATE_SQL),
    (exploration.form_bin_labels, exploration.FORM_BIN_LABELS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.team_form_quartiles, exploration.TEAM_FORM_QUARTILES_SQL),
    (exploration.scatter_density, exploration.SCATTER_DENSITY_SQL),
    (exploration.location_win_rate, exploration.LOCATION_WIN_RATE_SQL),
    (exploration.form_bin_win_rate, exploration.FORM_BIN_WIN_RATE_SQL),
    (forecasts.indicator_strength, forecasts.INDICATOR_STRENGTH_SQL),
    (form.opponent_adjusted_form, form.OPPONENT_ADJUSTED_FORM_SQL),
    (form.form_known_at_kickoff, form.FORM_KNOWN_AT_KICKOFF_SQL),
    (form.drive_efficiency, form.DRIVE_EFFICIENCY_SQL),
    (checks.primary_key_check, checks.PRIMARY_KEY_CHECK_SQL),
    (checks.gameday_parse_audit, checks.GAMEDAY_PARSE_AUDIT_SQL),
    (checks.late_play_audit, checks.LATE_PLAY_AUDIT_SQL),
    (checks.stats_coverage, checks.STATS_COVERAGE_SQL),
    (checks.feature_table_census, checks.FEATURE_TABLE_CENSUS_SQL),
    (checks.matchup_symmetry_check, checks.MATCHUP_SYMMETRY_CHECK_SQL),
]

ORDERED = {"report_home_win_rate", "report_form_by_outcome", "report_epa_by_outcome", "report_team_win_rate",
           "report_strongest_signals", "preview_model_features", "missingness", "form_bin_win_rate"}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_root, folder, query, sql):
    source = str(data_root / folder)
    check_sql(query(spark, source), sql, source, ordered=query.__name__ in ORDERED)
