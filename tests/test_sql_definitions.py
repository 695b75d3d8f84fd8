"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from courtcast.plans import (
    datasets,
    datasets_sql,
    features,
    features_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    workflows,
    workflows_sql,
)
from tests.support import assert_matches_sql

DEFINITIONS = {
    workflows.seed_baseline_submission: workflows_sql.SEED_BASELINE_SUBMISSION_SQL,
    workflows.explore_field: workflows_sql.EXPLORE_FIELD_SQL,
    workflows.validate_inputs: workflows_sql.VALIDATE_INPUTS_SQL,
    workflows.infer_column_types: workflows_sql.COLUMN_TYPES_SQL,
    workflows.audit_csv_quotes: workflows_sql.IRREGULAR_RECORDS_SQL,
    workflows.backfill_team_features: workflows_sql.BACKFILL_TEAM_FEATURES_SQL,
    workflows.merge_result_updates: workflows_sql.MERGE_RESULT_UPDATES_SQL,
    workflows.refresh_coach_rates: workflows_sql.REFRESH_COACH_RATES_SQL,
    features.seed_numbers: features_sql.SEED_NUMBERS_SQL,
    features.entrant_coaches: features_sql.ENTRANT_COACHES_SQL,
    features.coach_regular_rate: features_sql.COACH_REGULAR_RATE_SQL,
    features.coach_rate_by_stint: features_sql.COACH_RATE_BY_STINT_SQL,
    features.coach_tourney_rate: features_sql.COACH_TOURNEY_RATE_SQL,
    features.coach_rates_one_sided: features_sql.COACH_RATES_ONE_SIDED_SQL,
    features.team_season_stats: features_sql.TEAM_SEASON_STATS_SQL,
    features.team_stats_all_losses: features_sql.TEAM_STATS_ALL_LOSSES_SQL,
    features.team_features: features_sql.TEAM_FEATURES_SQL,
    datasets.seeded_games: datasets_sql.SEEDED_GAMES_SQL,
    datasets.game_feature_diffs: datasets_sql.GAME_FEATURE_DIFFS_SQL,
    datasets.training_set: datasets_sql.TRAINING_SET_SQL,
    datasets.standardized_features: datasets_sql.STANDARDIZED_FEATURES_SQL,
    datasets.cv_folds: datasets_sql.CV_FOLDS_SQL,
    datasets.feature_coverage: datasets_sql.FEATURE_COVERAGE_SQL,
    datasets.matchup_keys: datasets_sql.MATCHUP_KEYS_SQL,
    datasets.matchup_seed_gap: datasets_sql.MATCHUP_SEED_GAP_SQL,
    datasets.scoring_features: datasets_sql.SCORING_FEATURES_SQL,
    datasets.stored_scoring_features: datasets_sql.SCORING_FEATURES_SQL,
    datasets.all_matchups: datasets_sql.ALL_MATCHUPS_SQL,
    models.predictor_correlations: models_sql.PREDICTOR_CORRELATIONS_SQL,
    models.predictor_drift: models_sql.PREDICTOR_DRIFT_SQL,
    reports.entry_ranking: reports_sql.ENTRY_RANKING_SQL,
    reports.entry_summary: reports_sql.ENTRY_SUMMARY_SQL,
    reports.coach_rate_comparison: reports_sql.COACH_RATE_COMPARISON_SQL,
    reports.coach_rate_correlation: reports_sql.COACH_RATE_CORRELATION_SQL,
    reports.coach_underperformers: reports_sql.COACH_UNDERPERFORMERS_SQL,
    reports.reconcile_coach_names: reports_sql.RECONCILE_COACH_NAMES_SQL,
    reports.seed_pair_history: reports_sql.SEED_PAIR_HISTORY_SQL,
    reports.seed_baseline_log_loss: reports_sql.SEED_BASELINE_LOG_LOSS_SQL,
    reports.matchup_history: reports_sql.MATCHUP_HISTORY_SQL,
    reports.schedule_strength: reports_sql.SCHEDULE_STRENGTH_SQL,
    reports.reconcile_results: reports_sql.RECONCILE_RESULTS_SQL,
    streams.stream_team_totals: streams_sql.TEAM_TOTALS_SQL,
    streams.stream_coach_records: streams_sql.COACH_RECORDS_SQL,
    streams.stream_result_updates: streams_sql.GAME_STATES_SQL,
    streams.stream_daily_updates: streams_sql.DAILY_UPDATES_SQL,
}

pytestmark = pytest.mark.parametrize(
    "query", DEFINITIONS, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, DEFINITIONS[query])


def test_matches_sql_on_edge_case_data_with_salted_joins(
    spark, odd_dir, as_if_huge, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, DEFINITIONS[query])
