"""Reshape metric tables and profile their distributions.

Statistics are computed in wide format and only the results are unpivoted, which avoids multiplying
the scanned rows by the number of metrics.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    when,
)

from driftwork.functions.clock import epoch_minute, minute_start, utc_day
from driftwork.functions.nesting import struct_of
from driftwork.functions.numbers import finite_or_null, total
from driftwork.operators.rolling import feature_names
from driftwork.operators.scoring import LinearClassifier, Scaler

PerMetric = Callable[[str], Mapping[str, Column]]


def build_metric_structs(metrics: Sequence[str], build_fields: PerMetric) -> Column:
    """Build an array of one struct per metric, with its name as `metric` and its `build_fields`."""
    return array(
        *(struct_of(metric=lit(metric), **build_fields(metric)) for metric in metrics)
    )


def summarize_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    build_aggs: PerMetric,
) -> DataFrame:
    """Return one row per group and `metric`, with the aggregates defined by `build_aggs`."""
    summaries = df.groupBy(*group_cols).agg(
        build_metric_structs(metrics, build_aggs).alias("summaries")
    )
    return summaries.select(*group_cols, inline("summaries"))


def unpivot_metrics(
    readings: DataFrame, keep_cols: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Unpivot to one row per reading and `metric`, with `value` (null if non-finite) and `scaled`."""

    def build_fields(metric: str) -> dict[str, Column]:
        return {
            "value": finite_or_null(metric),
            "scaled": scaler.scale(metric, finite_or_null(metric)),
        }

    return readings.select(
        *keep_cols, inline(build_metric_structs(scaler.metrics, build_fields))
    )


def score_contributions(
    features: DataFrame,
    keep_cols: Sequence[str],
    metrics: Sequence[str],
    model: LinearClassifier,
) -> DataFrame:
    """Return the contribution to the incident log-odds for each feature row and `metric`.

    `log_odds` sums the contributions of the metric's value, mean and standard deviation. Summing it
    over a row's metrics and adding the intercept gives the log-odds of the row's score. Missing
    metrics produce nulls.
    """
    contribution_cols = "from_value", "from_mean", "from_std"

    def build_contributions(metric: str) -> dict[str, Column]:
        terms = (col(name) * model.weights[name] for name in feature_names([metric]))
        return dict(zip(contribution_cols, terms, strict=True))

    contributions = features.select(
        *keep_cols, inline(build_metric_structs(metrics, build_contributions))
    )
    return contributions.withColumn("log_odds", total(map(col, contribution_cols)))


def pivot_events(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Pivot events to one row per minute, with the event count and the mean value of each type."""
    mean_exprs = (
        avg(when(col("event_type") == name, finite_or_null("value"))).alias(
            f"{name}_value"
        )
        for name in event_types
    )
    return (
        events.filter(col("ts").isNotNull() & col("event_type").isin(*event_types))
        .groupBy(minute_start(epoch_minute("ts")).alias("ts"))
        .agg(count("*").alias("event_count"), *mean_exprs)
    )


def stable_minute_points(
    readings: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Like `aggregate_by_minute`, but averages identical readings without floating-point error."""

    def stable_mean(value: Column) -> Column:
        return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))

    mean_exprs = (stable_mean(finite_or_null(name)).alias(name) for name in metrics)
    return readings.groupBy(*keys, epoch_minute("ts").alias("tick")).agg(*mean_exprs)


def scaler_figures(metric: str) -> dict[str, Column]:
    """Build aggregate expressions for a metric's count, mean and population standard deviation.

    `center` defaults to 0 for a metric with no values, and `spread` to 1 for one with no variance.
    """
    return {
        "value_count": count(metric),
        "center": coalesce(avg(metric), lit(0.0)),
        "spread": when(F.min(metric) < F.max(metric), stddev_pop(metric)).otherwise(
            1.0
        ),
    }


def fit_scaler(
    readings: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute each metric's `scaler_figures` over equally weighted per-minute averages."""
    return summarize_metrics(
        stable_minute_points(readings, keys, metrics), [], metrics, scaler_figures
    )


def scaler_drift(
    readings: DataFrame,
    keys: Sequence[str],
    scaler: Scaler,
    outlier_threshold: float = 3.0,
) -> DataFrame:
    """Compute mean, standard deviation and outlier count of scaled values by key, day and metric."""

    def build_aggs(metric: str) -> dict[str, Column]:
        return {
            "value_count": count(metric),
            "scaled_mean": avg(metric),
            "scaled_std": stddev_samp(metric),
            "outliers": count_if(F.abs(metric) > outlier_threshold),
        }

    finite_cols = (finite_or_null(metric).alias(metric) for metric in scaler.metrics)
    scaled = scaler.apply(
        readings.select(*keys, utc_day("ts").alias("day"), *finite_cols)
    )
    drift = summarize_metrics(scaled, [*keys, "day"], scaler.metrics, build_aggs)
    return drift.filter(col("value_count") > 0)


def metric_quantiles(
    readings: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles by key and metric using mergeable sketches with rank error 1 / `accuracy`."""
    probabilities = [pct / 100 for pct in percentiles]

    def build_aggs(metric: str) -> dict[str, Column]:
        return {
            "value_count": count(finite_or_null(metric)),
            "quantiles": percentile_approx(
                finite_or_null(metric), probabilities, accuracy
            ),
        }

    quantile_cols = (
        col("quantiles")[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)
    )
    return (
        summarize_metrics(readings, keys, metrics, build_aggs)
        .filter(col("value_count") > 0)
        .select(*keys, "metric", "value_count", *quantile_cols)
    )
