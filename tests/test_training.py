"""Tests for model training: holdout accuracy, data leakage, and reuse of the stored model."""

import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from driftwork.operators import learning
from driftwork.operators.downgrades import build_downgrade_examples
from driftwork.plans import metrics, training
from driftwork.sources.stored import published_path
from driftwork.sources.tables import read_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    read_rows,
    roc_auc,
    collect_sorted_rows,
    run_sql,
    write_model,
    write_table,
)

HOLDOUT_START = datetime(2024, 3, 7)

MINUTE_LABELS = """
    SELECT service_id, date_trunc('minute', ts) AS minute, bool_or(incident) AS incident
    FROM metric_readings GROUP BY ALL"""


def test_downgrade_model_predicts_holdout_months(spark, sample):
    result = training.train_downgrade_model(spark, sample)
    assert_matches_sql(
        result.drop("probability"),
        sample,
        """
        WITH rated AS (
            SELECT loan_id, snapshot_dt, max(rating) AS rating FROM risk_snapshots
            WHERE source_code = 'СВ ПВР' AND rating BETWEEN 1 AND 26
              AND snapshot_dt = last_day(snapshot_dt) GROUP BY ALL)
        SELECT o.*, d.rating > o.rating AS downgraded FROM rated o JOIN rated d
          ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
        WHERE o.rating < 26 AND o.snapshot_dt >= '2022-12-31'""",
    )
    labels, scores = np.transpose(
        collect_sorted_rows(result, "downgraded", "probability")
    )
    assert roc_auc(labels, scores) > 0.68
    assert abs(scores.mean() - labels.mean()) < 0.03


def test_downgrade_features_do_not_leak_future_data(spark, sample):
    ratings = read_table(spark, sample, "risk_snapshots")
    details = read_table(spark, sample, "loan_details")
    is_future = col("snapshot_dt") > date(2022, 12, 31)
    perturbed_rating = when(is_future, 27 - col("rating")).otherwise(col("rating"))
    perturbed_df = ratings.withColumn("rating", perturbed_rating)
    expected = build_downgrade_examples(ratings, details).filter(~is_future)
    actual = build_downgrade_examples(perturbed_df, details.filter(~is_future)).filter(
        ~is_future
    )
    assert collect_sorted_rows(actual.drop("label")) == collect_sorted_rows(
        expected.drop("label")
    )


def test_retrained_incident_model_beats_base_rate_and_can_be_served(
    spark, sample, tmp_path
):
    result = training.train_incident_model(spark, sample, store=str(tmp_path))
    labels, scores = np.transpose(
        collect_sorted_rows(result, "incident", "probability")
    )
    sql = f"SELECT avg(incident::INT) FROM ({MINUTE_LABELS}) WHERE minute < '{HOLDOUT_START}'"
    [(base_rate,)] = run_sql(sample, sql)[1]
    assert roc_auc(labels, scores) > 0.8
    assert ((scores - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()

    served_scores = metrics.score_history(
        spark, sample, model=f"{tmp_path}/incident_model"
    )
    score_pairs = collect_sorted_rows(
        result.join(served_scores, ["service_id", "ts"]), "probability", "score"
    )
    assert len(score_pairs) == len(scores)
    np.testing.assert_allclose(*np.transpose(score_pairs), atol=1e-12)

    model_path = published_path(spark, f"{tmp_path}/incident_model")
    no_training_result = training.select_incident_model(
        spark, sample, holdout_from=date(2020, 1, 1), store=str(tmp_path)
    )
    [(model, family, decision)] = collect_sorted_rows(
        no_training_result.dropna(subset="fate"), "model", "family", "fate"
    )
    assert (model, family) == ("in_use", "blend") and decision.startswith("kept")
    assert published_path(spark, f"{tmp_path}/incident_model") == model_path

    contributions = metrics.score_contributions(
        spark, sample, model=f"{tmp_path}/incident_model"
    )
    latest = metrics.score_latest(
        spark, sample, model=f"{tmp_path}/incident_model"
    ).dropna()
    totals = contributions.groupBy("service_id").agg(F.sum("log_odds").alias("sum"))
    intercepts = totals.join(latest, "service_id").selectExpr(
        "ln(score / (1 - score)) - sum"
    )
    assert np.ptp(collect_sorted_rows(intercepts)) < 1e-6


def test_holdout_labels_do_not_affect_training(spark, sample, tmp_path):
    flipped_rows = [
        (
            {**row, "incident": not row["incident"]}
            if row["ts"] >= HOLDOUT_START and row["incident"] is not None
            else row
        )
        for row in read_rows(sample, "metric_readings")
    ]
    write_table(
        tmp_path, "metric_readings", [tuple(row.values()) for row in flipped_rows]
    )
    shutil.copy(f"{sample}/metric_model.parquet", tmp_path)
    for job in (training.train_incident_model, training.learn_metric_anomalies):
        expected = collect_sorted_rows(job(spark, sample).drop("incident"))
        assert_rows(
            job(spark, str(tmp_path)).drop("incident"), expected, tolerance=1e-6
        )


def test_selected_blend_is_no_worse_than_any_candidate(spark, sample, tmp_path):
    result = training.select_incident_model(spark, sample, folds=2, store=str(tmp_path))
    leaderboard = {row.model: row for row in result.collect()}
    selected = leaderboard.pop("selected")
    in_use = leaderboard.pop("in_use")
    assert {row.family for row in leaderboard.values()} == set(learning.FAMILIES)
    assert sum(row.weight for row in leaderboard.values()) == pytest.approx(1)
    assert selected.fold_mse <= min(row.fold_mse for row in leaderboard.values())
    assert selected.holdout_minutes == in_use.holdout_minutes
    assert selected.holdout_auc > 0.8
    scores = metrics.score_latest(spark, sample, model=f"{tmp_path}/incident_model")
    unscored = collect_sorted_rows(
        metrics.score_latest(spark, sample).filter("score IS NULL")
    )
    assert (
        collect_sorted_rows(scores.filter("score IS NULL OR score NOT BETWEEN 0 AND 1"))
        == unscored
    )


def test_blend_weights_depend_on_error_correlation():
    assert learning.blend_weights(np.array([[1.0, 0.0], [0.0, 1.0]])).tolist() == [
        0.5,
        0.5,
    ]
    assert learning.blend_weights(np.array([[4.0, 2.0], [2.0, 1.0]])).tolist() == [
        0.0,
        1.0,
    ]


def test_evaluate_scores_returns_count_mse_and_auc(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scored = spark.createDataFrame(rows, "label boolean, score double").withColumn(
        "m", lit(1)
    )
    assert_rows(learning.evaluate_scores(scored, by="m"), [(1, 4, 0.13, 0.875)])


def test_roc_auc_is_exact_for_tiny_and_tied_scores(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 200, 1000) * 1e-9
    labels = {"ranked": scores > 1e-7, "noisy": rng.random(1000) < scores * 4e6}
    rows = [
        (m, bool(label), float(score))
        for m in labels
        for label, score in zip(labels[m], scores)
    ]
    scored = spark.createDataFrame(rows, "m string, label boolean, score double")
    expected = [("ranked", 1.0), ("noisy", roc_auc(labels["noisy"], scores))]
    assert_rows(learning.evaluate_scores(scored, by="m").select("m", "auc"), expected)


def test_training_set_is_downsampled_to_row_limit(spark):
    examples = spark.range(20_000).selectExpr("double(id) AS x", "id % 2 = 0 AS label")
    assert 900 < learning.TrainingSet.of(examples, ["x"], 1000).vectors.count() < 1100


def test_anomaly_scores_rank_incidents_above_normal_minutes(spark, sample):
    labels = {row[:2]: row[2] for row in run_sql(sample, MINUTE_LABELS)[1]}
    scored = collect_sorted_rows(training.learn_metric_anomalies(spark, sample))
    labeled_scores = [
        (labels[row[:2]], row[2]) for row in scored if labels[row[:2]] is not None
    ]
    assert roc_auc(*zip(*labeled_scores, strict=True)) > 0.72
    assert all(0 <= anomaly_score <= 1 for *_, anomaly_score in scored)


@pytest.mark.parametrize("earlier_minutes", [0, 5])
def test_handles_empty_or_single_class_training_data(spark, tmp_path, earlier_minutes):
    timestamps = [
        HOLDOUT_START + timedelta(minutes=n) for n in range(-earlier_minutes, 3)
    ]
    rows = [(1, "host", ts, 1.0, 1.0, 1.0, 1.0, False, ts) for ts in timestamps]
    rows += [(2, "host", ts, NAN, 1.0, 1.0, 1.0, True, ts) for ts in timestamps]
    write_table(tmp_path, "metric_readings", rows)
    write_model(tmp_path)
    for job in (training.train_incident_model, training.learn_metric_anomalies):
        actual = collect_sorted_rows(job(spark, str(tmp_path)))
        assert {row[0] for row in actual} == {1}
        assert all(0 <= row[-1] <= 1 for row in actual)
