"""Test interpolation, rolling statistics and scoring against pandas and SQL on edge cases."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftwork.operators import gaps, rolling, scoring
from driftwork.operators.runs import consecutive_runs
from driftwork.plans import metrics, metrics_sql
from driftwork.sources.models import load_incident_model
from driftwork.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    write_model,
    write_table,
)

T0 = datetime(2024, 3, 5)


def generate_sparse_points(seed):
    rng = random.Random(seed)
    rows = [
        (1, 5, 2.0, None),
        (2, 0, None, None),
        (2, 70, None, 4.0),
        (2, 71, None, None),
    ]
    for key in range(3, 9):
        for tick in rng.sample(range(-90, 90), 4 * key - 9):
            a, b = (
                rng.uniform(-5, 5) if rng.random() < p else None for p in (0.8, 0.2)
            )
            rows.append((key, tick, a, b))
    return rows


def reindex_to_grid(rows):
    pdf = pd.DataFrame(rows, columns=["k", "tick", "a", "b"]).astype(
        {"a": float, "b": float}
    )
    for key, group in pdf.set_index("tick").groupby("k"):
        yield key, group[["a", "b"]].reindex(
            range(group.index.min(), group.index.max() + 1)
        )


def to_tuples(key, pdf):
    return [
        (key, *row) for row in pdf.astype(object).where(pdf.notna(), None).itertuples()
    ]


def create_points_df(spark, rows):
    return spark.createDataFrame(rows, "k int, tick long, a double, b double")


@pytest.mark.parametrize("block_ticks", [1, 7, 1000])
def test_interpolation_and_gaps_are_independent_of_block_size(spark, block_ticks):
    rows = generate_sparse_points(block_ticks)
    expected_rows, expected_gaps = [], []
    for key, grid in reindex_to_grid(rows):
        expected_rows += to_tuples(key, grid.interpolate(limit_direction="both"))
        for column in "ab":
            for is_missing, ticks in groupby(grid.index, key=grid[column].isna().get):
                ticks = list(ticks)
                expected_gaps += [(key, column, ticks[0], ticks[-1])] * int(is_missing)
    args = create_points_df(spark, rows), ["k"], ["a", "b"], block_ticks
    result = gaps.interpolate_gaps(*args)
    assert_rows(result.select("k", "tick", "a", "b"), expected_rows)
    assert_rows(result.where("observed").select("k", "tick"), [row[:2] for row in rows])
    assert_rows(gaps.find_gaps(*args).drop("kind"), expected_gaps)


@pytest.mark.parametrize("width", [2, 5, 60])
def test_rolling_and_latest_statistics_match_pandas(spark, width):
    rows = generate_sparse_points(width)
    expected_rolling, expected_latest = [], []
    for key, grid in reindex_to_grid(rows):
        filled = grid.interpolate(limit_direction="both")
        means = filled.rolling(width, min_periods=1).mean()
        stddevs = filled.rolling(width, min_periods=2).apply(
            lambda window: window.std()
        )
        expected_rolling += to_tuples(key, pd.concat([filled, means, stddevs], axis=1))
        expected_latest.append(expected_rolling[-1])
    points_df = create_points_df(spark, rows)
    columns = ["k", "tick", *rolling.feature_names("ab")]
    grid = gaps.interpolate_gaps(points_df, ["k"], ["a", "b"])
    assert_rows(
        rolling.rolling_stats(grid, ["k"], ["a", "b"], width).select(columns),
        expected_rolling,
    )
    assert_rows(
        rolling.interpolated_rolling_stats(points_df, ["k"], ["a", "b"], width).select(
            columns
        ),
        expected_rolling,
    )
    assert_rows(
        rolling.latest_stats(points_df, ["k"], ["a", "b"], width).select(columns),
        expected_latest,
    )


def test_scaling_before_or_after_shuffle_gives_identical_results(spark):
    rows = [
        *generate_sparse_points(3),
        (None, 2, 1.5, None),
        (None, 40, 0.1, 3.0),
        (9, None, 1.0, 1.0),
    ]
    scale = scoring.Scaler({"a": (0.3, 7.0), "b": (-2.0, 0.1)}).apply
    for points_df in (create_points_df(spark, rows), create_points_df(spark, [])):
        expected_df = rolling.interpolated_rolling_stats(
            scale(points_df), ["k"], ["a", "b"], 5
        )
        assert collect_sorted_rows(
            rolling.interpolated_rolling_stats(points_df, ["k"], ["a", "b"], 5, scale)
        ) == collect_sorted_rows(expected_df)


def test_outlier_does_not_affect_stddev_after_leaving_window(spark):
    points_df = create_points_df(
        spark, [(1, tick, 1e15 if tick == 3 else 0.1, 7e8) for tick in range(30)]
    )
    stats_df = rolling.rolling_stats(
        points_df.withColumn("position", col("tick")), ["k"], "ab", 10
    )
    assert set(collect_sorted_rows(stats_df.where("tick >= 13"), "a_std", "b_std")) <= {
        (0.0, 0.0)
    }
    assert collect_sorted_rows(
        rolling.latest_stats(points_df, ["k"], "ab", 10), "a_std", "b_std"
    ) == [(0.0, 0.0)]


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_consecutive_runs_are_merged_across_blocks(spark, block_rows):
    indexes = sorted(random.Random(block_rows).sample(range(-60, 60), 85))
    runs = [
        [i for _, i in run]
        for _, run in groupby(enumerate(indexes), lambda p: p[1] - p[0])
    ]
    df = spark.createDataFrame(
        [(1, i, i * i) for i in indexes], "k int, i long, v long"
    )
    assert_rows(
        consecutive_runs(df, ["k"], "i", {"v": F.sum}, block_rows),
        [(1, run[0], run[-1], len(run), sum(i * i for i in run)) for run in runs],
    )


def make_reading(service, minutes, values, incident=None):
    ts = T0 + timedelta(minutes=minutes)
    return (service, "host", ts, *values, incident, ts)


@pytest.fixture
def awkward(spark, tmp_path):
    normal = (100.0, 300.0, 0.01, 10.0)
    anomalous = (900.0, 10.0, 0.3, 90.0)
    rows = [
        make_reading(1, minute, (float(minute), *normal[1:])) for minute in range(1456)
    ]
    rows += [
        make_reading(2, 0, anomalous, True),
        make_reading(2, 1, normal),
        make_reading(2, 1456.5, anomalous, False),
    ]
    rows += [make_reading(3, 0.5, normal)]
    rows += [make_reading(4, -20_000, normal), make_reading(4, 0, anomalous, True)]
    rows += [make_reading(5, minute, (NAN, INF, -INF, None)) for minute in (0, 9)]
    rows += [
        make_reading(6, 0.25, (None, *normal[1:])),
        *[make_reading(6, 4.25, anomalous, True)] * 3,
    ]
    rows += [
        make_reading(6, 4.5, normal, False),
        make_reading(6, 8, (NAN, *anomalous[1:])),
    ]
    write_table(tmp_path, "metric_readings", rows)
    write_model(tmp_path)
    return str(tmp_path)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (metrics.regularize_grid, metrics_sql.REGULAR_GRID),
        (metrics.metric_gaps, metrics_sql.METRIC_GAPS),
        (metrics.score_latest, metrics_sql.LATEST_SCORES),
        (metrics.score_contributions, metrics_sql.SCORE_CONTRIBUTIONS),
        (metrics.score_history, metrics_sql.SCORE_HISTORY),
        (metrics.alert_episodes, metrics_sql.ALERT_EPISODES),
        (metrics.scaler_drift, metrics_sql.SCALER_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_cases(spark, awkward, job, sql):
    assert_matches_sql(job(spark, awkward), awkward, sql)


def test_latest_features_use_1440_minute_window_and_refitted_scaler(
    spark, awkward, tmp_path
):
    store = str(tmp_path / "store")
    identity_scaler_df = metrics.fit_scaler(
        spark, awkward, holdout_from=date(2000, 1, 1), store=store
    )
    assert (
        collect_sorted_rows(identity_scaler_df, "value_count", "center", "spread")
        == [(0, 0.0, 1.0)] * 4
    )
    features_df = metrics.latest_features(spark, awkward, scaler=f"{store}/scaler")
    assert_rows(
        features_df.where("service_id = 1").select("latency_ms_mean"), [(735.5,)]
    )


def test_score_latest_accepts_readings_df_and_validates_columns(spark, awkward):
    readings_df = spark.read.parquet(f"{awkward}/metric_readings.parquet").drop(
        "host", "incident"
    )
    result = metrics.score_latest(spark, awkward, readings_df)
    assert_matches_sql(result, awkward, metrics_sql.LATEST_SCORES)
    for column in ("ts", "error_rate"):
        with pytest.raises(ValueError, match=f"absent: .'{column}'"):
            metrics.score_latest(spark, awkward, readings_df.drop(column))


def test_python_classifier_matches_expression_classifier(spark, awkward):
    model = load_incident_model(spark, awkward)
    weights = pd.Series(model.classifier.weights)

    def predict(pdf):
        probability = 1 / (1 + np.exp(3 - pdf @ weights))
        return np.column_stack([probability, 1 - probability])

    classifier = scoring.PythonClassifier(lambda: predict, model.scaler.features)
    python_model = replace(model, classifier=classifier)
    result = scoring.score_latest(
        read_table(spark, awkward, "metric_readings"), python_model
    )
    assert_matches_sql(result, awkward, metrics_sql.LATEST_SCORES)


@pytest.mark.parametrize("rows", [0, 2])
def test_rejects_model_with_no_metrics_or_duplicate_metrics(spark, tmp_path, rows):
    write_table(tmp_path, "metric_readings", [])
    write_table(
        tmp_path, "metric_model", [("latency_ms", 0.0, 1.0, 1.0, 1.0, 1.0)] * rows
    )
    with pytest.raises(ValueError, match="one row for each"):
        metrics.score_latest(spark, str(tmp_path))


def test_quantiles_are_within_rank_error_bound(spark, sample, awkward):
    for tables in (sample, awkward):
        _, expected = run_sql(
            tables,
            f"""SELECT service_id, metric, list(value ORDER BY value)
            FROM ({metrics_sql.LONG_READINGS}) WHERE value IS NOT NULL GROUP BY ALL""",
        )
        actual = sorted(
            collect_sorted_rows(metrics.approx_metric_quantiles(spark, tables))
        )
        for row, (*group_key, values) in zip(actual, sorted(expected), strict=True):
            assert row[:3] == (*group_key, len(values))
            ranks = np.array([5, 25, 50, 75, 95]) / 100 * len(values)
            tolerance = len(values) / 100 + 1
            assert (np.searchsorted(values, row[3:], "left") <= ranks + tolerance).all()
            assert (
                np.searchsorted(values, row[3:], "right") >= ranks - tolerance
            ).all()
