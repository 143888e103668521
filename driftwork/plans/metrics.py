"""Jobs that prepare, profile and score service metrics.

Per-minute values are the mean of a service's finite readings in that minute. `model` is the path to
a saved model directory or an externally trained model file, and `scaler` is the path to a refitted
scaler directory. Both default to the `metric_model` table and determine which metrics are read.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftwork.functions.clock import utc_day_start, minute_start
from driftwork.operators import gaps, long_scoring, profiles, scoring
from driftwork.operators.learning import as_linear
from driftwork.operators.scoring import SERVICE_KEY
from driftwork.sources.folders import materialize, scratch_folder
from driftwork.sources.models import (
    TABLE_INTERCEPT,
    load_incident_model,
    load_external_model,
    load_scaler,
)
from driftwork.sources.predictors import deviation_rule, save_predictor
from driftwork.sources.stored import publish
from driftwork.sources.tables import (
    METRICS,
    conform_to_schema,
    metric_columns,
    read_readings,
    read_table,
)

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")

# Models and scalers are trained on readings before this date and evaluated on the rest.
HOLDOUT_FROM = date(2024, 3, 7)


def _read_metric_readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_readings")


def _minutes(spark: SparkSession, tables: str) -> DataFrame:
    return gaps.aggregate_by_minute(
        _read_metric_readings(spark, tables), SERVICE_KEY, METRICS
    )


def _scored_minutes(spark: SparkSession, tables: str, model: str | None) -> DataFrame:
    incident_model = load_incident_model(spark, tables, model)
    readings = read_readings(spark, tables, incident_model.scaler.metrics)
    return scoring.score_history(readings, incident_model)


def load_metrics(
    spark: SparkSession, tables: str, *, scaler: str | None = None
) -> DataFrame:
    """Unpivot readings to one row per metric, nulling invalid values and scaling the rest."""
    fitted_scaler = load_scaler(spark, tables, scaler)
    readings = read_readings(spark, tables, fitted_scaler.metrics)
    return profiles.unpivot_metrics(
        readings, ["service_id", "host", "ts"], fitted_scaler
    )


def widen_event_metrics(
    spark: SparkSession,
    tables: str,
    *,
    event_types: Sequence[str] = EVENT_TYPES,
    store: str | None = None,
) -> DataFrame:
    """Pivot the raw event log into a wide table with one row per minute and publish it."""
    pivoted = profiles.pivot_events(read_table(spark, tables, "events"), event_types)
    return publish(pivoted, store, "event_minutes")


def trailing_slice(
    spark: SparkSession, tables: str, *, minutes: int = scoring.LOOKBACK_MINUTES
) -> DataFrame:
    """Return the readings in the lookback window used for each service's latest score."""
    return gaps.filter_trailing_window(
        _read_metric_readings(spark, tables), SERVICE_KEY, minutes
    )


def regularize_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each service's readings to a regular one-minute grid to expose gaps."""
    return gaps.regularize_grid(
        _read_metric_readings(spark, tables), SERVICE_KEY, METRICS
    )


def interpolate_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Linearly interpolate gaps in each service's full history at one-minute resolution."""
    interpolated = gaps.interpolate_gaps(_minutes(spark, tables), SERVICE_KEY, METRICS)
    return interpolated.select(
        "service_id", minute_start(col("tick")).alias("ts"), *METRICS
    )


def metric_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intervals of missing values for each service and metric."""
    start = col("start_tick")
    end = col("end_tick")
    return gaps.find_gaps(_minutes(spark, tables), SERVICE_KEY, METRICS).select(
        "service_id",
        "metric",
        minute_start(start).alias("start_ts"),
        minute_start(end).alias("end_ts"),
        (end - start + 1).alias("minutes"),
        "kind",
    )


def rolling_stats(
    spark: SparkSession, tables: str, *, scaler: str | None = None
) -> DataFrame:
    """Compute per-minute scaled values with their one-day rolling mean and standard deviation."""
    fitted_scaler = load_scaler(spark, tables, scaler)
    features = scoring.feature_history(
        read_readings(spark, tables, fitted_scaler.metrics), fitted_scaler
    )
    return features.select("service_id", "ts", *fitted_scaler.features)


def latest_features(
    spark: SparkSession, tables: str, *, scaler: str | None = None
) -> DataFrame:
    """Return the latest feature row for each service, as input to the incident model."""
    fitted_scaler = load_scaler(spark, tables, scaler)
    features = scoring.latest_features(
        read_readings(spark, tables, fitted_scaler.metrics), fitted_scaler
    )
    return features.select("service_id", "ts", *fitted_scaler.features)


def score_latest(
    spark: SparkSession,
    tables: str,
    readings: DataFrame | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Predict each service's current incident probability from its last day of metrics.

    Scores `readings` if provided, otherwise the stored readings. The input may contain gaps.
    Raises ValueError if a required column is missing.
    """
    incident_model = load_incident_model(spark, tables, model)
    metrics = incident_model.scaler.metrics
    if readings is None:
        readings = read_readings(spark, tables, metrics)
    model_input = conform_to_schema(
        readings, f"service_id bigint, ts timestamp, {metric_columns(metrics)}"
    )
    return scoring.score_latest(model_input, incident_model)


def score_contributions(
    spark: SparkSession, tables: str, *, model: str | None = None
) -> DataFrame:
    """Break down each service's latest score by metric to show its drivers and missing inputs."""
    incident_model = load_incident_model(spark, tables, model)
    scaler = incident_model.scaler
    weights = as_linear(incident_model.classifier)
    features = scoring.latest_features(
        read_readings(spark, tables, scaler.metrics), scaler
    )
    return profiles.score_contributions(
        features, [*SERVICE_KEY, "ts"], scaler.metrics, weights
    )


def score_external_model(
    spark: SparkSession,
    tables: str,
    *,
    model_file: str | None = None,
    scaler: str | None = None,
) -> DataFrame:
    """Score every minute of every service with an external predictor loaded from a file.

    The score is the predictor's first output, or null if any feature is null. If `model_file` is
    omitted, the built-in `deviation_rule` is serialized to a scratch file and loaded the same way.
    """
    if model_file is None:
        model_file = save_predictor(
            spark, scratch_folder(spark), "rule.pickle", deviation_rule
        )
    model = load_external_model(spark, model_file, load_scaler(spark, tables, scaler))
    scored = scoring.score_history(
        read_readings(spark, tables, model.scaler.metrics), model
    )
    return scored.select("service_id", "ts", "score")


def score_any_metrics(
    spark: SparkSession,
    tables: str,
    *,
    w_value: float = 0.8,
    w_mean: float = -0.6,
    w_std: float = 0.1,
    store: str | None = None,
) -> DataFrame:
    """Treat each event type in the log as a metric, fit a scaler and compute end-of-day scores.

    The model table is written to `<store>/event_model`, which the scoring jobs accept as `model`.
    """
    points = materialize(long_scoring.event_points(read_table(spark, tables, "events")))
    weights = {"w_value": w_value, "w_mean": w_mean, "w_std": w_std}
    model = publish(long_scoring.fit_model_table(points, weights), store, "event_model")
    return long_scoring.score_days(points, model, TABLE_INTERCEPT)


def score_history(
    spark: SparkSession,
    tables: str,
    *,
    model: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Backfill and publish per-minute incident probabilities for every service."""
    scores = _scored_minutes(spark, tables, model).select(
        "service_id", "ts", "observed", "score"
    )
    return publish(scores, store, "score_history")


def alert_episodes(
    spark: SparkSession,
    tables: str,
    *,
    threshold: float = 0.5,
    model: str | None = None,
) -> DataFrame:
    """Group consecutive high-scoring minutes into alert episodes and flag confirmed incidents."""
    return scoring.alert_episodes(_scored_minutes(spark, tables, model), threshold)


def score_threshold_report(
    spark: SparkSession, tables: str, *, model: str | None = None
) -> DataFrame:
    """Evaluate the model against the operators' labels at each alert threshold."""
    return scoring.threshold_report(_scored_minutes(spark, tables, model))


def scaler_drift(
    spark: SparkSession, tables: str, *, scaler: str | None = None
) -> DataFrame:
    """Measure metric drift from the scaler's fitted statistics, by service and day."""
    fitted_scaler = load_scaler(spark, tables, scaler)
    return profiles.scaler_drift(
        read_readings(spark, tables, fitted_scaler.metrics), SERVICE_KEY, fitted_scaler
    )


def approx_metric_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each service's metric quantiles, for robust scaling and alert thresholds."""
    return profiles.metric_quantiles(
        _read_metric_readings(spark, tables), SERVICE_KEY, METRICS
    )


def fit_scaler(
    spark: SparkSession,
    tables: str,
    *,
    holdout_from: date = HOLDOUT_FROM,
    store: str | None = None,
) -> DataFrame:
    """Refit the scaler on the training period and write it to `<store>/scaler`."""
    train_readings = _read_metric_readings(spark, tables).filter(
        col("ts") < utc_day_start(holdout_from)
    )
    return publish(
        profiles.fit_scaler(train_readings, SERVICE_KEY, METRICS), store, "scaler"
    )
