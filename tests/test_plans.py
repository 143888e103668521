"""Test the physical plan properties that jobs rely on to scale."""

import re
from datetime import date

import pytest

from driftwork.operators import panel, panel_audit, scoring
from driftwork.plans import audits, bands, metrics, migration, requests, tracks
from driftwork.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [
        audits.missing_snapshots,
        metrics.score_latest,
        metrics.alert_episodes,
        requests.score_requests,
        bands.band_loss_curve,
        bands.search_band,
        tracks.segment_peaks,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_python_udfs_cross_joins_and_single_partitions(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [metrics.rolling_stats, bands.normalize_series, tracks.resample_tracks],
    ids=lambda job: job.__name__,
)
def test_blocks_and_summaries_share_one_file_scan(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") <= 1


def test_interpolated_grid_is_not_shuffled(spark, sample):
    plan = get_executed_plan(metrics.rolling_stats(spark, sample))
    downstream_plan, explode_node, _ = plan.partition("Generate explode(sequence(tick")
    assert explode_node
    assert "Exchange" not in downstream_plan


def test_metrics_are_scaled_only_after_last_shuffle(spark, sample):
    readings_df = read_table(spark, sample, "metric_readings")
    plan = get_executed_plan(
        scoring.feature_history(readings_df, scoring.Scaler({"queue_depth": (7.25, 3)}))
    )
    downstream_plan, _, upstream_plan = plan.partition("Exchange")
    assert "- 7.25" in downstream_plan
    assert "- 7.25" not in upstream_plan


def test_short_series_are_shuffled_once(spark, sample):
    assert (
        get_executed_plan(bands.normalize_series(spark, sample)).count("Exchange") == 1
    )


def test_source_and_period_filters_are_pushed_down(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(migration.rating_history(spark, sample))
    assert f"EqualTo(source_code,{panel.RATING_SOURCE})" in plan
    assert plan.count("GreaterThanOrEqual(snapshot_dt,2021-10-31)") == 2
    assert "loaded_at" not in plan


@pytest.fixture
def everything_is_large(settings):
    """Simulate large tables with the sample data, without forcing skew join optimization."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_hot_application_key_triggers_skew_join(spark, sample, everything_is_large):
    book = migration.read_book(spark, sample)
    details_df = book.loan_details.repartition(8, "loan_id")
    repartitioned_book = panel.LoanBook(
        book.risk_snapshots, details_df, book.applications, book.product_map
    )
    for result in (
        panel.rating_history(
            repartitioned_book, date(2021, 1, 1), date(2024, 1, 1), 12
        ),
        panel_audit.count_join_outcomes(
            book.risk_snapshots, details_df, book.applications
        ),
    ):
        assert re.search(
            r"Join\(skew=true\) \[application_no", get_executed_plan(result)
        )


def test_panel_reuses_partitioning_unless_loan_key_is_skewed(spark, sample, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    args = migration.read_book(spark, sample), migration.START, migration.END, 12
    default_df = panel.rating_history(*args)
    skew_aware_df = panel.rating_history(*args, hot_rows=2)
    assert get_executed_plan(default_df).count("Exchange hashpartitioning(loan_id") == 2
    assert (
        get_executed_plan(skew_aware_df).count("Exchange hashpartitioning(loan_id") == 4
    )
    assert collect_sorted_rows(default_df) == collect_sorted_rows(skew_aware_df)


def test_hot_service_key_triggers_skew_join(spark, sample, everything_is_large):
    readings_df = read_table(spark, sample, "metric_readings").repartition(8, "ts")
    assert "Join(skew=true)" in get_executed_plan(
        metrics.score_latest(spark, sample, readings_df)
    )
