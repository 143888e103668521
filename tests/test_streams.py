"""Test that streams match batch results across micro-batch splits and failures between writes."""

import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from driftwork.operators.levels import BLOCK_KEY
from driftwork.operators.panel import RATING_SOURCE
from driftwork.plans import metrics_sql, requests, tracks
from driftwork.sources.stored import StoredTable
from driftwork.sources.tables import SCHEMAS, read_table
from driftwork.streaming import loans, metrics, results_sql, sequences
from driftwork.streaming.runner import TriggerConfig, StreamJob
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    read_rows,
    collect_sorted_rows,
    write_model,
    write_table,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
NUM_PARTS = 3


def write_stream_file(data_dir, name, rows, part):
    """Write a part file and set its modification time so the stream reads parts in order."""
    write_table(data_dir, name, rows, part)
    mtime = datetime(2024, 1, 1).timestamp() + part
    os.utime(
        Path(data_dir, f"{name}.parquet", f"part-{part:04d}.parquet"), (mtime, mtime)
    )


@pytest.fixture(scope="module")
def feeds(spark, sample, tmp_path_factory):
    """Split sample tables into part files: readings in arrival order, others in random order."""
    data_dir = tmp_path_factory.mktemp("feeds")
    for name in SCHEMAS.keys() - {"events"}:
        rows = [tuple(row.values()) for row in read_rows(sample, name)]
        random.Random(name).shuffle(rows)
        if name == "metric_readings":
            rows.sort(key=lambda row: row[-1])
        part_size = len(rows) // NUM_PARTS + 1
        for part in range(NUM_PARTS):
            write_stream_file(
                data_dir, name, rows[part * part_size : (part + 1) * part_size], part
            )
    return str(data_dir)


@pytest.fixture
def interrupted(spark, feeds, tmp_path, monkeypatch):
    """Yield a runner that fails and restarts a job after each write in its second micro-batch."""
    original_write = StoredTable.write
    failed_schemas = set()

    def write_then_fail(table, df, batch_id):
        written_df = original_write(table, df, batch_id)
        if batch_id == 1 and table.schema not in failed_schemas:
            failed_schemas.add(table.schema)
            raise ConnectionError("stopped")
        return written_df

    def run_with_restarts(job):
        while True:
            prev_failure_count = len(failed_schemas)
            try:
                return job(spark, feeds, store=str(tmp_path), pace=ONE_FILE_PER_BATCH)
            except StreamingQueryException:
                if len(failed_schemas) == prev_failure_count:
                    raise

    monkeypatch.setattr(StoredTable, "write", write_then_fail)
    yield run_with_restarts
    assert failed_schemas


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loans.stream_rated_balances, results_sql.RATED_BALANCES),
        (loans.stream_rating_transitions, results_sql.RATING_MOVE_COUNTS),
        (loans.stream_coverage, results_sql.COMBINATION_STATES),
        (metrics.stream_minute_metrics, results_sql.INGESTED_MINUTES),
        (metrics.stream_day_windows, results_sql.DAY_WINDOWS),
        (metrics.stream_score_latest, metrics_sql.LATEST_SCORES),
        (sequences.stream_series_levels, results_sql.CURRENT_LEVELS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_restarted_stream_matches_reference_sql(interrupted, feeds, job, sql):
    assert_matches_sql(interrupted(job), feeds, sql)


def test_requests_are_processed_exactly_once(spark, interrupted, feeds, tmp_path):
    responses_df = interrupted(metrics.stream_score_requests)
    assert_rows(
        responses_df.drop("received_at"),
        collect_sorted_rows(requests.score_requests(spark, feeds)),
    )
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/request_answers/rejected", "request_id bigint"
    )
    assert collect_sorted_rows(quarantine_table.read()) == collect_sorted_rows(
        responses_df.filter("status = 'rejected'"), "request_id"
    )


def test_alerts_are_unaffected_by_restarts_and_batch_boundaries(
    spark, interrupted, feeds
):
    expected = collect_sorted_rows(metrics.stream_band_alerts(spark, feeds))
    assert (
        collect_sorted_rows(interrupted(metrics.stream_band_alerts)) == expected != []
    )


def test_track_costs_handle_out_of_order_points(spark, interrupted, feeds):
    statuses_df = tracks.validate_tracks(spark, feeds).select(
        "track_id", "points", "status"
    )
    costs_df = tracks.jerk_cost(spark, feeds).select("track_id", "cost")
    expected = collect_sorted_rows(statuses_df.join(costs_df, "track_id", "left"))
    assert_rows(interrupted(sequences.stream_track_costs), expected)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("risk_snapshots", "snapshot_dt"),
        ("loan_details", "snapshot_dt"),
        ("calibration_rows", "segment"),
        ("metric_readings", "service_id"),
        ("series_steps", "series_no"),
        ("scoring_requests", "shard"),
        ("track_points", "shard"),
    ],
)
def test_partitioned_stream_matches_unpartitioned_read(
    spark, sample, tmp_path, name, column
):
    write_table(
        tmp_path, name, [tuple(row.values()) for row in read_rows(sample, name)[:20]]
    )
    source_df = spark.read.parquet(f"{tmp_path}/{name}.parquet").selectExpr(
        "*", "hash(*) % 2 shard"
    )
    source_df.write.partitionBy(column).parquet(f"{tmp_path}/parts/{name}.parquet")
    job = StreamJob(spark, f"{tmp_path}/parts", str(tmp_path), "copy", TriggerConfig())
    streamed_rows = []
    job.run(
        job.source(name),
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df)),
    )
    assert repr(streamed_rows) == repr(
        collect_sorted_rows(read_table(spark, str(tmp_path), name))
    )


def test_rating_correction_retracts_superseded_transition(spark, tmp_path):
    january = date(2022, 1, 31)
    february = date(2022, 2, 28)

    def run_batch(part, *ratings):
        rows = [
            (1, snapshot_dt, grade, RATING_SOURCE, datetime(2022, 3, load_day))
            for snapshot_dt, grade, load_day in ratings
        ]
        write_stream_file(tmp_path, "risk_snapshots", rows, part)
        return collect_sorted_rows(
            loans.stream_rating_transitions(spark, str(tmp_path), store=f"{tmp_path}/s")
        )

    assert run_batch(0, (january, 5, 1), (february, 6, 1)) == [(february, 5, 6, 1, 1.0)]
    assert run_batch(1, (january, 4, 3)) == [(february, 4, 6, 1, 1.0)]
    assert run_batch(2, (january, 9, 2)) == [(february, 4, 6, 1, 1.0)]
    assert run_batch(3, (february, None, 4)) == []


def test_series_with_sparse_positions_uses_few_blocks(spark, tmp_path):
    def run_batch(part, indices):
        write_stream_file(
            tmp_path, "series_steps", [(1, 1, n * 10**9, 1.0) for n in indices], part
        )
        result_df = sequences.stream_series_levels(
            spark, str(tmp_path), store=f"{tmp_path}/s"
        )
        return collect_sorted_rows(result_df, "points", "level", "min_level")

    assert run_batch(0, [7]) == [(1, 1, 1)]
    assert run_batch(1, range(1, 10_000)) == [(9_999, 9_999, 1)]
    assert run_batch(2, [5_000, 10_000]) == [(10_000, 10_000, 1)]
    blocks_table = StoredTable(
        spark, f"{tmp_path}/s/series_levels/blocks", sequences.BLOCKS_SCHEMA, BLOCK_KEY
    )
    assert blocks_table.read().count() <= 6


def make_reading(minutes, delay=0, value=1.0):
    ts = datetime(2024, 3, 5) + timedelta(minutes=minutes)
    return (1, "host", ts, value, 1.0, 1.0, 1.0, None, ts + timedelta(minutes=delay))


def test_service_score_is_deleted_when_lookback_shrinks_to_one_minute(spark, tmp_path):
    write_model(tmp_path)

    def run_batch(part, *rows):
        write_stream_file(tmp_path, "metric_readings", rows, part)
        result_df = metrics.stream_score_latest(
            spark, str(tmp_path), store=f"{tmp_path}/s"
        )
        return collect_sorted_rows(result_df, "grid_points")

    assert run_batch(0, make_reading(0), make_reading(2)) == [(3,)]
    assert run_batch(1, make_reading(2000)) == []
    assert run_batch(2, make_reading(544), make_reading(545)) == [(1456,)]


def test_deduplicates_across_batches_and_quarantines_late_readings(spark, tmp_path):
    readings_at_cutoff = [make_reading(0, 1455, NAN), make_reading(0, 1455, 0.0)]
    write_stream_file(
        tmp_path,
        "metric_readings",
        [*readings_at_cutoff, make_reading(99_999, -98_544)],
        0,
    )
    duplicates = [make_reading(0, 1455, -NAN), make_reading(0, 1455, -0.0)]
    write_stream_file(
        tmp_path,
        "metric_readings",
        [*duplicates, make_reading(0.5, 1455, 4.0), make_reading(0, 1456)],
        1,
    )
    store = f"{tmp_path}/s"
    result_df = metrics.stream_minute_metrics(
        spark, str(tmp_path), store=store, pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(result_df, "readings", "latency_ms") == [
        (1, 1.0),
        (3, 2.0),
    ]
    late_table = StoredTable(
        spark, f"{store}/minute_metrics/too_late", SCHEMAS["metric_readings"]
    )
    assert collect_sorted_rows(late_table.read()) == [make_reading(0, 1456)]
