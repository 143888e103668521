"""Scoring for long-format event logs, which allow any number of metrics with arbitrary names.

*Points* have one row per `metric` and minute `tick`, with the minute's mean as `value`. The model
is a table like `metric_model`; it is joined, never collected to the driver.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from driftwork.functions.clock import MINUTES_PER_DAY, minute_start
from driftwork.functions.numbers import floor_div, is_finite, logistic, total
from driftwork.operators.profiles import stable_minute_points, scaler_figures
from driftwork.operators.relational import join_hot_keys
from driftwork.operators.rolling import latest_stats
from driftwork.operators.scoring import LOOKBACK_MINUTES, WINDOW_MINUTES
from driftwork.sources.folders import materialize

FEATURES = ("value", "mean", "std")


def event_points(events: DataFrame) -> DataFrame:
    """Aggregate events that have a timestamp, a type and a finite value into per-minute points."""
    valid_events = events.dropna(subset=["ts", "event_type"]).filter(is_finite("value"))
    return stable_minute_points(
        valid_events.withColumnRenamed("event_type", "metric"), ["metric"], ["value"]
    )


def fit_model_table(points: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return one row per metric with its fitted `center` and `spread` and the given weights."""
    scaler_aggs = scaler_figures("value")
    scaler = points.groupBy("metric").agg(
        *(scaler_aggs[n].alias(n) for n in ("center", "spread"))
    )
    return scaler.withColumns(
        {name: lit(float(weight)) for name, weight in weights.items()}
    )


def _lookback_points(points: DataFrame) -> DataFrame:
    """Return, for each `day`, the points in the lookback window ending at its latest tick."""
    tick = col("tick")
    first_day, last_day = (
        floor_div(minute, MINUTES_PER_DAY) for minute in (tick, tick + LOOKBACK_MINUTES)
    )
    latest_ticks = materialize(
        points.groupBy(first_day.alias("day")).agg(F.max(tick).alias("newest"))
    )
    candidate_points = points.withColumn("day", explode(sequence(first_day, last_day)))
    joined = join_hot_keys(candidate_points, latest_ticks, ["day"])
    return joined.filter(tick >= col("newest") - LOOKBACK_MINUTES).drop("newest")


def score_days(points: DataFrame, model: DataFrame, intercept: float) -> DataFrame:
    """Return the end-of-day features of each model metric, along with the day's score.

    A day is scored only if its lookback grid covers at least two minutes. A metric without recent
    values has null features and makes the day's score null. Raises ValueError if a metric has no
    points at all.
    """
    missing_metrics = model.join(
        points.select("metric").distinct(), "metric", "left_anti"
    ).take(20)
    if missing_metrics:
        raise ValueError(
            f"required metrics are absent: {sorted(row.metric for row in missing_metrics)}"
        )
    recent_points = materialize(
        _lookback_points(join_hot_keys(points, model, ["metric"], "left_semi"))
    )

    # All metrics of a day share one grid, so pad each with null points at the first and last tick.
    # The collected list stays small because it has only one entry per day.
    grid_bounds = recent_points.groupBy("day").agg(
        array(F.min("tick"), F.max("tick")).alias("ends")
    )
    boundary_points = (
        model.select(
            "metric", grid_bounds.agg(collect_list(struct("*"))).scalar().alias("grids")
        )
        .select("metric", inline("grids"))
        .select("metric", "day", explode("ends").alias("tick"))
    )
    padded_points = (
        recent_points.unionByName(boundary_points, allowMissingColumns=True)
        .repartition("day", "metric")
        .groupBy("day", "metric", "tick")
        .agg(F.max("value").alias("value"))
    )
    stats = latest_stats(padded_points, ["day", "metric"], ["value"], WINDOW_MINUTES)
    center, spread = col("center"), col("spread")
    scaled = {
        "value": (col("value") - center) / spread,
        "mean": (col("value_mean") - center) / spread,
        "std": col("value_std") / spread,
    }
    features = materialize(
        stats.filter("grid_points > 1").join(model, "metric").withColumns(scaled)
    )

    log_odds = total(col(name) * col(f"w_{name}") for name in FEATURES)
    score = when(count(log_odds) == count("*"), logistic(intercept + F.sum(log_odds)))
    scores = features.groupBy("day").agg(score.alias("score"))
    return join_hot_keys(features, scores, ["day"]).select(
        date_from_unix_date(col("day").cast("int")).alias("day"),
        "metric",
        minute_start(col("tick")).alias("ts"),
        *FEATURES,
        "score",
    )
