"""Tests for the metric jobs on small inputs, with expected results computed by hand or in pandas."""

import math
import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from driftwork.plans import bands, metrics
from driftwork.sources.predictors import save_predictor
from driftwork.sources.tables import METRICS
from driftwork.streaming import metrics as metric_streams
from tests.support import NAN, assert_rows, collect_sorted_rows, write_table

T0 = datetime(2024, 3, 5)

# No scaling, and log-odds of -3 plus the latency.
MODEL = [(name, 0.0, 1.0, float(name == "latency_ms"), 0.0, 0.0) for name in METRICS]


def timestamp_at(minutes):
    return T0 + timedelta(minutes=minutes)


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def make_reading(minutes, latency, incident=None, service=1, delay=0):
    return (
        service,
        "host",
        timestamp_at(minutes),
        latency,
        1.0,
        1.0,
        1.0,
        incident,
        timestamp_at(minutes + delay),
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Write the readings and model tables and return their directory.

    Service 1 has latencies of 0, 4, 5 (interpolated), 6, 1 and 4 for minutes 0 to 5.
    Service 2 has only NaN latencies.
    """
    rows = [
        make_reading(0, 0.0),
        make_reading(1, 4.0, False),
        make_reading(3, 5.0),
        make_reading(3.5, 7.0, True),
    ]
    rows += [
        make_reading(4, 1.0, True),
        make_reading(5, 4.0),
        *(make_reading(n, NAN, service=2) for n in (0, 1)),
    ]
    write_table(tmp_path, "metric_readings", rows)
    write_table(tmp_path, "metric_model", MODEL)
    return str(tmp_path)


def test_grid_ignores_readings_not_aligned_to_minute(spark, tables):
    grid = metrics.regularize_grid(spark, tables).where("service_id = 1")
    latencies = enumerate([0.0, 4.0, None, 5.0, 1.0, 4.0])
    expected = [
        (timestamp_at(n), int(value is not None), value) for n, value in latencies
    ]
    assert_rows(grid.select("ts", "readings", "latency_ms"), expected)


def test_alert_episodes_and_threshold_report(spark, tables):
    episodes = [
        (1, timestamp_at(1), timestamp_at(3), 3, sigmoid(3), True),
        (1, timestamp_at(5), timestamp_at(5), 1, sigmoid(1), False),
    ]
    assert_rows(metrics.alert_episodes(spark, tables), episodes)
    assert_rows(
        metrics.score_threshold_report(spark, tables).where(
            "threshold_pct IN (10, 50, 80, 99)"
        ),
        [
            (10, 2, 1, 0, 0, 2 / 3, 1.0),
            (50, 1, 1, 1, 0, 0.5, 0.5),
            (80, 1, 0, 1, 1, 1.0, 0.5),
            (99, 0, 0, 2, 1, None, 0.0),
        ],
    )


def test_external_model_scoring_defaults_to_built_in_rule(spark, tables):
    latency = np.array([0, 4, 5, 6, 1, 4])
    expected = [(2, timestamp_at(1), None)]
    for n in range(1, 6):
        deviation = (latency[n] - latency[: n + 1].mean()) / (
            1 + latency[: n + 1].std(ddof=1)
        )
        expected.append((1, timestamp_at(n), sigmoid(-3 + 2 * max(deviation, 0))))
    assert_rows(metrics.score_external_model(spark, tables), expected)


def test_rejects_invalid_or_missing_model_file(spark, tables, tmp_path):
    (tmp_path / "notes").write_text("not a pickle")
    save_predictor(spark, tables, "number", 7)
    for name in ("notes", "number", "absent"):
        with pytest.raises(ValueError, match="cannot load a model"):
            metrics.score_external_model(spark, tables, model_file=f"{tables}/{name}")


def test_extra_model_row_adds_required_metric(spark, tables, tmp_path):
    model = [*MODEL, ("disk use", 1.0, 2.0, 0.5, 0.0, 0.0)]
    write_table(tmp_path, "metric_model", model)
    with pytest.raises(ValueError, match="absent: .'disk use'"):
        metrics.score_history(spark, tables)

    extended_dir = f"{tables}/wider"
    readings = spark.read.parquet(f"{tables}/metric_readings.parquet")
    readings.withColumn("disk use", lit(9.0)).write.parquet(
        f"{extended_dir}/metric_readings.parquet"
    )
    write_table(extended_dir, "metric_model", model)
    stub_predictor = SimpleNamespace(predict=lambda features: features[:, [9, 0]] / 10)
    predictor_path = save_predictor(spark, tables, "outside", stub_predictor)
    for job in (metrics.score_latest, metric_streams.stream_score_latest):
        assert_rows(
            job(spark, extended_dir).select("score"), [(sigmoid(-3 + 4 + 2),), (None,)]
        )
        assert_rows(
            job(spark, extended_dir, model=predictor_path).select("score"),
            [(0.4,), (None,)],
        )


def test_scaler_distinguishes_near_constant_from_constant_metrics(spark, tmp_path):
    def make_row(minutes, latency):
        return (1, "host", timestamp_at(minutes), latency, 0.1, None, 1.0, None, T0)

    write_table(
        tmp_path, "metric_readings", [make_row(0, 1e15)] * 3 + [make_row(1, 1e15 + 50)]
    )
    spreads = dict(
        collect_sorted_rows(
            metrics.fit_scaler(spark, str(tmp_path)), "metric", "spread"
        )
    )
    assert spreads == dict.fromkeys(METRICS, 1.0) | {"latency_ms": 25.0}


def test_limits_are_calibrated_once_and_breaches_accumulate_across_batches(
    spark, tmp_path
):
    write_table(
        tmp_path, "metric_readings", [make_reading(n, float(n)) for n in range(201)]
    )
    limits = bands.calibrate_metric_bands(spark, str(tmp_path))
    assert_rows(limits, [(1, "latency_ms", 201, 0.0025, 0.5, 199.5, 2)])

    def process_batch(part, *rows):
        write_table(tmp_path, "metric_readings", rows, part)
        alerts = metric_streams.stream_band_alerts(
            spark, str(tmp_path), store=f"{tmp_path}/s"
        )
        return alerts.drop("service_id", "metric")

    now = 2 * 1440
    non_breaching = [
        make_reading(now, 199.5001),
        make_reading(now, NAN),
        make_reading(now, 999.0, service=2),
    ]
    first_alerts = process_batch(
        1,
        *non_breaching,
        make_reading(now + 0.5, 300.0, delay=9),
        make_reading(now, -1.0),
    )
    low_alert = (timestamp_at(now), "low", 1, 0.5, -1.0, timestamp_at(now))
    assert_rows(
        first_alerts,
        [
            low_alert,
            (timestamp_at(now), "high", 1, 199.5, 300.0, timestamp_at(now + 9.5)),
        ],
    )
    second_alerts = process_batch(
        2, make_reading(5, 5000.0), *[make_reading(now, 250.0, delay=2)] * 2
    )
    assert_rows(
        second_alerts,
        [
            low_alert,
            (timestamp_at(now), "high", 3, 199.5, 300.0, timestamp_at(now + 2)),
        ],
    )


def write_events(data_dir, rows):
    write_table(
        data_dir,
        "events",
        [(1, ts, 1, event_type, value) for ts, event_type, value in rows],
    )
    return str(data_dir)


def test_events_are_pivoted_by_minute(spark, tmp_path):
    rows = [
        (timestamp_at(0), "click", 1.0),
        (timestamp_at(0.5), "click", 4.0),
        (timestamp_at(0), "view", NAN),
    ]
    rows += [
        (timestamp_at(2), "error", 7.0),
        (timestamp_at(3), "Click", 1.0),
        (None, "click", 1.0),
    ]
    expected = [
        (timestamp_at(0), 3, 2.5, *[None] * 4),
        (timestamp_at(2), 1, None, 7.0, *[None] * 3),
    ]
    assert_rows(
        metrics.widen_event_metrics(spark, write_events(tmp_path, rows)), expected
    )


def day_closes_with_pandas(rows):
    events = pd.DataFrame(rows, columns=["ts", "metric", "value"]).dropna()
    pivoted = events.pivot_table("value", events["ts"].dt.floor("min"), "metric")
    scaled = (pivoted - pivoted.mean()) / pivoted.std(ddof=0).replace(0, 1)
    for close_ts in scaled.index.to_series().groupby(scaled.index.date).max():
        grid = scaled.loc[close_ts - timedelta(minutes=1455) : close_ts].asfreq("min")
        window = grid.interpolate(limit_direction="both").tail(1440)
        features = pd.DataFrame([window.iloc[-1], window.mean(), window.std()]).T
        score = sigmoid(-3 + (features.to_numpy() @ [0.8, -0.6, 0.1]).sum())
        for metric, *stats in features.itertuples() if len(grid) > 1 else ():
            nullable_values = (
                None if math.isnan(value) else value for value in (*stats, score)
            )
            yield close_ts.date(), metric, close_ts.to_pydatetime(), *nullable_values


def test_arbitrary_metrics_are_scored_at_each_daily_close(spark, tmp_path):
    rng = random.Random(3)
    event_types = ["load", "Load", "a.b `c`", "", "é", "é"]
    rows = [
        (timestamp_at(rng.uniform(0, 4000)), rng.choice(event_types), rng.gauss(9, 3))
        for _ in range(400)
    ]
    rows += [
        (timestamp_at(-5000), "load", 1.0),
        (timestamp_at(1439), "rare", 2.0),
        (timestamp_at(4319), "load", 3.0),
    ]
    rows += [
        (timestamp_at(5765), "Load", 3.0),
        (timestamp_at(9000), "load", NAN),
        (None, "x", 1.0),
        (T0, None, 1.0),
    ]
    result = metrics.score_any_metrics(spark, write_events(tmp_path, rows))
    assert_rows(result, list(day_closes_with_pandas(rows)), tolerance=1e-7)
    assert metrics.score_any_metrics(
        spark, write_events(tmp_path / "none", [])
    ).isEmpty()


def test_scoring_jobs_can_use_fitted_model_table(spark, tmp_path):
    data_dir = write_events(
        tmp_path, [(timestamp_at(0), "load", 1.0), (timestamp_at(1), "load", 3.0)]
    )
    [(score,)] = collect_sorted_rows(
        metrics.score_any_metrics(spark, data_dir, store=data_dir), "score"
    )
    assert score == pytest.approx(sigmoid(-3 + 0.8 + 0.1 * math.sqrt(2)))

    events = spark.read.parquet(f"{data_dir}/events.parquet").withColumn(
        "service_id", lit(1)
    )
    readings = events.withColumnRenamed("value", "load")
    model_path = f"{data_dir}/event_model"
    assert_rows(
        metrics.score_latest(spark, data_dir, readings, model=model_path),
        [(1, timestamp_at(1), 2, score)],
    )
    with pytest.raises(ValueError, match="absent: .'load'"):
        metrics.score_latest(spark, data_dir, events, model=model_path)
