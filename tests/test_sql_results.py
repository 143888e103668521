"""Test that each batch job with a reference SQL query matches it on the sample tables."""

import pytest

from driftwork.plans import (
    audits,
    audits_sql,
    bands,
    bands_sql,
    forecasts,
    forecasts_sql,
    loads,
    loads_sql,
    metrics,
    metrics_sql,
    migration,
    migration_sql,
    tracks,
    tracks_sql,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    migration.migration_matrix: migration_sql.MIGRATION_MATRIX,
    migration.migration_matrix_by_segment: migration_sql.MATRIX_BY_SEGMENT,
    migration.replace_run: migration_sql.REFRESHED_RUNS,
    migration.matrix_backfill: migration_sql.BACKFILLED_RUNS,
    migration.matrix_run_diff: migration_sql.RUN_DIFFERENCES,
    migration.classify_segment: migration_sql.SEGMENTED_APPLICATIONS,
    migration.distinct_sub_products: migration_sql.SUB_PRODUCTS,
    migration.filter_snapshots: migration_sql.PERIOD_RATINGS,
    migration.rating_history: migration_sql.RATING_HISTORY,
    migration.pair_next_period: migration_sql.LOAN_MOVES,
    migration.transition_flows: migration_sql.TRANSITION_FLOWS,
    migration.filter_transitions: migration_sql.ELIGIBLE_FLOWS,
    migration.period_shares: migration_sql.PERIOD_SHARES,
    migration.rating_drift: migration_sql.RATING_DRIFT,
    forecasts.rating_matrix: forecasts_sql.RATING_MATRIX,
    forecasts.matrix_horizon: forecasts_sql.HORIZON_MATRICES,
    forecasts.balance_forecast: forecasts_sql.BALANCE_FORECAST,
    forecasts.loan_default_outlook: forecasts_sql.DEFAULT_OUTLOOK,
    forecasts.matrix_coverage_gaps: forecasts_sql.UNCOVERED_PORTFOLIO,
    forecasts.matrix_backtest: forecasts_sql.BACKTEST,
    audits.panel_join_audit: audits_sql.JOIN_OUTCOMES,
    audits.missing_snapshots: audits_sql.MISSING_SNAPSHOTS,
    audits.unpaired_balances: audits_sql.UNPAIRED_BALANCES,
    audits.delinquency_roll_rates: audits_sql.ROLL_RATES,
    audits.rating_momentum: audits_sql.RATING_MOMENTUM,
    audits.vintage_default_curves: audits_sql.VINTAGE_CURVES,
    audits.coverage_counts: audits_sql.COMBINATION_COUNTS,
    audits.missing_combinations: audits_sql.MISSING_COMBINATIONS,
    audits.coverage_by_month: audits_sql.MONTHLY_COVERAGE,
    loads.merge_late_flows: loads_sql.MERGED_FLOWS,
    loads.upsert_rating_snapshots: loads_sql.CURRENT_RATINGS,
    metrics.load_metrics: metrics_sql.SCALED_READINGS,
    metrics.widen_event_metrics: metrics_sql.EVENT_MINUTES,
    metrics.trailing_slice: metrics_sql.RECENT_READINGS,
    metrics.regularize_grid: metrics_sql.REGULAR_GRID,
    metrics.interpolate_gaps: metrics_sql.FILLED_MINUTES,
    metrics.metric_gaps: metrics_sql.METRIC_GAPS,
    metrics.rolling_stats: metrics_sql.FEATURE_HISTORY,
    metrics.latest_features: metrics_sql.LATEST_FEATURES,
    metrics.score_latest: metrics_sql.LATEST_SCORES,
    metrics.score_contributions: metrics_sql.SCORE_CONTRIBUTIONS,
    metrics.score_history: metrics_sql.SCORE_HISTORY,
    metrics.alert_episodes: metrics_sql.ALERT_EPISODES,
    metrics.score_threshold_report: metrics_sql.THRESHOLD_REPORT,
    metrics.scaler_drift: metrics_sql.SCALER_DRIFT,
    metrics.fit_scaler: metrics_sql.FITTED_SCALER,
    bands.running_total: bands_sql.LEVELS,
    bands.normalize_series: bands_sql.NORMALIZED_SERIES,
    bands.pivot_series: bands_sql.PIVOTED_SERIES,
    bands.flag_out_of_band: bands_sql.OUT_OF_BAND_POINTS,
    bands.count_out_of_band: bands_sql.OUT_OF_BAND_COUNTS,
    bands.band_excursions: bands_sql.EXCURSIONS,
    bands.band_loss_curve: bands_sql.LOSS_CURVES,
    bands.calibrate_band: bands_sql.BUNDLE_BANDS,
    bands.calibrate_shared_band: bands_sql.SHARED_BAND,
    bands.calibrate_metric_bands: bands_sql.METRIC_BANDS,
    tracks.fit_segments: tracks_sql.FITTED_SEGMENTS,
    tracks.sample_segments: tracks_sql.SEGMENT_SAMPLES,
    tracks.ease_moves: tracks_sql.EASED_SAMPLES,
    tracks.validate_tracks: tracks_sql.TRACK_STATUSES,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, STATEMENTS[job])


def test_comparison_detects_small_difference(spark, sample):
    perturbed_sql = (
        f"SELECT * REPLACE (level + 1e-6 AS level) FROM ({bands_sql.LEVELS})"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(bands.running_total(spark, sample), sample, perturbed_sql)
