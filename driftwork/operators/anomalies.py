"""Unsupervised anomaly scores from robust per-service baselines.

Medians and interquartile ranges are used because the training data also contains incidents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hypot,
    lit,
    nullif,
    percentile_approx,
    sqrt,
)

from driftwork.functions.numbers import squared, total

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUANTILE_ACCURACY = 100

# Minutes of data at which a service's baseline and the fleet baseline have equal weight.
FLEET_WEIGHT_MINUTES = 30

# Root mean square of the robust z-scores that maps to an anomaly score of 0.5.
HALF_SCORE_DISTANCE = 3.0


def _center_and_spread(name: str) -> tuple[Column, Column]:
    quartiles = percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return quartiles[1], (quartiles[2] - quartiles[0]) / NORMAL_IQR


def fit_baselines(
    points: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per key with `<metric>_minutes`, `<metric>_center` and `<metric>_spread`."""
    agg_exprs = []
    for name in metrics:
        center, spread = _center_and_spread(name)
        agg_exprs += [
            count(name).alias(f"{name}_minutes"),
            center.alias(f"{name}_center"),
            spread.alias(f"{name}_spread"),
        ]
    return points.groupBy(*keys).agg(*agg_exprs)


def _fleet_baseline(name: str) -> Column:
    """Return the median center and a spread combining within-key and between-key variation."""
    center, between_spread = _center_and_spread(f"{name}_center")
    within_spread, _ = _center_and_spread(f"{name}_spread")
    spread = nullif(hypot(between_spread, within_spread), lit(0.0))
    return array(coalesce(center, lit(0.0)), coalesce(spread, lit(1.0)))


def score_anomalies(
    points: DataFrame, baselines: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add an `anomaly` score from 0 to 1, dropping points with any missing metric.

    Baselines with less data are shrunk more towards the fleet baseline, so an unseen key uses the
    fleet baseline alone. A metric with zero spread falls back to the fleet spread.
    """
    fleet_stats = baselines.agg(*map(_fleet_baseline, metrics)).first()
    squared_z_scores = []
    for name, (fleet_center, fleet_spread) in zip(metrics, fleet_stats, strict=True):
        minutes = coalesce(f"{name}_minutes", lit(0))
        key_weight = minutes / (minutes + FLEET_WEIGHT_MINUTES)
        key_center = coalesce(f"{name}_center", lit(fleet_center))
        key_spread = coalesce(nullif(f"{name}_spread", lit(0.0)), lit(fleet_spread))
        center = key_weight * key_center + (1 - key_weight) * fleet_center
        spread = key_weight * key_spread + (1 - key_weight) * fleet_spread
        squared_z_scores.append(squared((col(name) - center) / spread))
    distance = sqrt(total(squared_z_scores) / len(metrics))
    return (
        points.dropna(subset=list(metrics))
        .join(baselines, list(keys), "left")
        .select(
            *points.columns,
            (1 - 1 / (1 + distance / HALF_SCORE_DISTANCE)).alias("anomaly"),
        )
    )
