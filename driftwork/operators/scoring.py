"""Compute incident probabilities, alerts and alert quality from service metrics with gaps."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pandas_udf, rint, struct, try_divide

from driftwork.functions.clock import MINUTES_PER_DAY, minute_start
from driftwork.functions.numbers import logistic, total
from driftwork.operators.gaps import aggregate_by_minute, filter_trailing_window
from driftwork.operators.rolling import (
    feature_names,
    interpolated_rolling_stats,
    latest_stats,
)
from driftwork.operators.runs import consecutive_runs

SERVICE_KEY = ["service_id"]

# Features cover one day. An extra 15 minutes of lookback allows interpolating a gap at its start.
WINDOW_MINUTES = MINUTES_PER_DAY
LOOKBACK_MINUTES = WINDOW_MINUTES + 15


@dataclass(frozen=True)
class Scaler:
    """Standardizes each metric using its center and spread."""

    parameters: Mapping[str, tuple[float, float]]

    @property
    def metrics(self) -> list[str]:
        """The metric names, in order."""
        return list(self.parameters)

    @property
    def features(self) -> list[str]:
        """The feature column names, in order."""
        return feature_names(self.metrics)

    def scale(self, metric: str, value: Column) -> Column:
        """Standardize a value by subtracting the metric's center and dividing by its spread."""
        center, spread = self.parameters[metric]
        return (value - center) / spread

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the metric columns of a wide table with their scaled values."""
        return df.withColumns(
            {name: self.scale(name, col(name)) for name in self.metrics}
        )


class Classifier(Protocol):
    """Interface for models that predict a probability from feature columns."""

    def score_rows(self, features: DataFrame) -> DataFrame:
        """Add a `score` column, which is null if any feature is null."""


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression with one weight per feature, evaluated as a native Spark expression."""

    weights: Mapping[str, float]
    intercept: float

    def score_rows(self, features: DataFrame) -> DataFrame:
        """Add a `score` column, which is null if any feature is null."""
        weighted_sum = total(
            col(name) * weight for name, weight in self.weights.items()
        )
        return features.withColumn("score", logistic(self.intercept + weighted_sum))


@dataclass(frozen=True)
class PythonClassifier:
    """A model trained outside Spark, applied in batches with a pandas UDF.

    `load` runs once per task and returns a function that maps a pandas DataFrame of `features` to
    probabilities. If it returns several columns, the first is the incident probability.
    """

    load: Callable[[], Callable[[pd.DataFrame], ArrayLike]]
    features: Sequence[str]

    def score_rows(self, features: DataFrame) -> DataFrame:
        """Add a `score` column. Rows with a null feature skip the model and get a null score."""
        load_model = self.load

        @pandas_udf("double")
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            predict = load_model()
            for batch in batches:
                complete_rows = batch.dropna()
                scores = pd.Series(np.nan, batch.index)
                if len(complete_rows):
                    predictions = np.asarray(predict(complete_rows), dtype=float)
                    scores[complete_rows.index] = predictions.reshape(
                        len(complete_rows), -1
                    )[:, 0]
                yield scores

        return features.withColumn("score", score(struct(*self.features)))


@dataclass(frozen=True)
class IncidentModel:
    """A classifier and the scaler used to build its features."""

    scaler: Scaler
    classifier: Classifier


def features_from_recent_points(
    recent_points: DataFrame, keys: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Build one feature row per key spanning at least two minutes, from per-minute lookback points."""
    scaled = scaler.apply(recent_points).repartition(*keys)
    stats = latest_stats(scaled, keys, scaler.metrics, WINDOW_MINUTES)
    return stats.where(col("grid_points") > 1).withColumn(
        "ts", minute_start(col("tick"))
    )


def latest_features(
    readings: DataFrame, scaler: Scaler, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Return the latest feature row for each key, ignoring readings before the lookback window."""
    recent_readings = filter_trailing_window(readings, keys, LOOKBACK_MINUTES)
    return features_from_recent_points(
        aggregate_by_minute(recent_readings, keys, scaler.metrics), keys, scaler
    )


def score_latest(
    readings: DataFrame, model: IncidentModel, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Return the latest incident probability for each key."""
    scored = model.classifier.score_rows(latest_features(readings, model.scaler, keys))
    return scored.select(*keys, "ts", "grid_points", "score")


def feature_history(
    readings: DataFrame, scaler: Scaler, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Compute features for every minute of a key except the first, which has no standard deviation.

    If the readings have an `incident` label, it is aggregated per minute: true if any reading is
    true, otherwise false if any is false, otherwise null.
    """
    label_aggs = (
        [F.max("incident").alias("incident")] if "incident" in readings.columns else []
    )
    points = aggregate_by_minute(readings, keys, scaler.metrics, *label_aggs)
    features = interpolated_rolling_stats(
        points, keys, scaler.metrics, WINDOW_MINUTES, scaler.apply
    )
    return features.where(col("position") > 0).withColumn(
        "ts", minute_start(col("tick"))
    )


def score_history(
    readings: DataFrame, model: IncidentModel, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Return `feature_history` with a `score` for each minute."""
    return model.classifier.score_rows(feature_history(readings, model.scaler, keys))


def alert_episodes(
    scored: DataFrame, threshold: float, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Merge consecutive minutes that score at least `threshold` into episodes."""
    alerts = scored.where(col("score") >= threshold)
    return consecutive_runs(
        alerts, keys, "tick", {"score": F.max, "incident": F.max}
    ).select(
        *keys,
        minute_start(col("first")).alias("start_ts"),
        minute_start(col("last")).alias("end_ts"),
        col("length").alias("minutes"),
        col("score").alias("peak_score"),
        col("incident").eqNullSafe(True).alias("confirmed"),
    )


def threshold_report(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold from 1% to 99%.

    Minutes are bucketed once, by the highest threshold they meet; later steps use at most 101 rows.
    """
    score = col("score")
    incident = col("incident")
    rounded_pct = rint(score * 100).cast("int")
    max_threshold_pct = rounded_pct - (score < rounded_pct / 100).cast("int")
    labeled_minutes = scored.dropna(subset=["score", "incident"]).select(
        max_threshold_pct.alias("threshold_pct"), incident
    )
    thresholds = scored.sparkSession.range(1, 100, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    histogram = (
        labeled_minutes.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(count_if(incident).alias("incidents"), count_if(~incident).alias("others"))
    )
    threshold_window = Window.orderBy("threshold_pct")
    at_or_above_window = threshold_window.rowsBetween(0, Window.unboundedFollowing)
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    true_positives = col("true_alerts")
    return (
        histogram.select(
            "threshold_pct",
            F.sum("incidents").over(at_or_above_window).alias("true_alerts"),
            F.sum("others").over(at_or_above_window).alias("false_alerts"),
            F.sum("incidents").over(below_window).alias("missed"),
            F.sum("others").over(below_window).alias("quiet"),
        )
        .where(col("threshold_pct").between(1, 99))
        .fillna(0)
        .withColumn(
            "alert_precision",
            try_divide(true_positives, true_positives + col("false_alerts")),
        )
        .withColumn(
            "alert_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )
