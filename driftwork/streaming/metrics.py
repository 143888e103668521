"""Streaming jobs for service metric readings and scoring requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    timestamp_micros,
    to_json,
    try_divide,
    unhex,
    unix_micros,
    when,
)

from driftwork.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_minute,
    utc_day_start,
    minute_start,
)
from driftwork.functions.moments import MOMENTS_SCHEMA, Moments, merge_moments
from driftwork.functions.nesting import struct_of
from driftwork.functions.numbers import finite_or_null, floor_div
from driftwork.operators import bands, requests
from driftwork.operators.gaps import filter_trailing_window
from driftwork.operators.profiles import summarize_metrics
from driftwork.operators.relational import computed_once
from driftwork.operators.scoring import (
    LOOKBACK_MINUTES,
    SERVICE_KEY,
    features_from_recent_points,
)
from driftwork.plans.metrics import HOLDOUT_FROM
from driftwork.sources.folders import materialize
from driftwork.sources.models import load_incident_model
from driftwork.sources.stored import Layout
from driftwork.sources.tables import (
    METRICS,
    SCHEMAS,
    metric_columns,
    read_table,
    readings_schema,
)
from driftwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    merge_totals,
)

MINUTE_KEY = ["service_id", "tick"]
WINDOW_KEYS = ["service_id", "metric", "end_hour"]
HOURS_PER_DAY = 24

# A micro-batch typically covers a few recent minutes across many services.
MINUTE_LAYOUT = Layout(bucket_by=SERVICE_KEY, sort_by=["tick", "service_id"])
WINDOW_LAYOUT = Layout(bucket_by=SERVICE_KEY, sort_by=["end_hour", "service_id"])
ARRIVAL_LAYOUT = Layout(sort_by=["received_at"])

RECEIPTS_SCHEMA = "received_at timestamp, digest binary"
THRESHOLDS_SCHEMA = "service_id bigint, metric string, low double, high double"
ALERTS_SCHEMA = """
    service_id bigint, metric string, ts timestamp, side string, breaches bigint, threshold double,
    worst double, first_received_at timestamp, tick bigint"""
SCORES_SCHEMA = "service_id bigint, ts timestamp, grid_points int, score double"
WINDOWS_SCHEMA = f"""
    service_id bigint, metric string, window_end timestamp, value_count bigint, mean double,
    std double, end_hour bigint, summary {MOMENTS_SCHEMA}"""
RESPONSES_SCHEMA = "request_id bigint, received_at timestamp, status string, ts timestamp, score double"


def _build_sums_schema(metrics: Sequence[str]) -> str:
    metric_fields = (f"`{name}_sum` double, `{name}_count` bigint" for name in metrics)
    return ", ".join(
        ["service_id bigint, tick bigint, readings bigint", *metric_fields]
    )


def _aggregate_by_minute(
    readings: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute sums and counts per service and minute. Unlike means, these add up across batches."""
    agg_exprs = [count("*").alias("readings")]
    for name in metrics:
        value = finite_or_null(name)
        agg_exprs += [
            F.sum(value).alias(f"{name}_sum"),
            count(value).alias(f"{name}_count"),
        ]
    return readings.groupBy("service_id", epoch_minute("ts").alias("tick")).agg(
        *agg_exprs
    )


def _with_means(sums_df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    means = {name: try_divide(f"{name}_sum", f"{name}_count") for name in metrics}
    return sums_df.withColumns(means)


def _hash_reading() -> Column:
    """Return a 16-byte hash for deduplicating readings with the same `received_at`.

    Adding 0.0 normalizes -0.0 to 0.0.
    """
    values = struct_of(
        ts=unix_micros("ts"), **{name: col(name) + 0.0 for name in METRICS}
    )
    reading = struct("service_id", "host", "incident", values)
    return substring(unhex(sha2(to_json(reading), 256)), 1, 16)


def stream_minute_metrics(
    spark: SparkSession,
    tables: str,
    *,
    late_minutes: int = LOOKBACK_MINUTES,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate readings and aggregate them into a wide table with one row per service and minute.

    Readings received more than `late_minutes` after their event time are routed to `too_late`. A
    watermark would silently drop out-of-order files, so duplicates are detected using stored hashes
    instead. Duplicates share `received_at`, which limits the lookup to a few pages.
    """
    job = StreamJob(spark, tables, store, "minute_metrics", pace)
    late_table = job.table("too_late", SCHEMAS["metric_readings"])
    receipts_table = job.table("receipts", RECEIPTS_SCHEMA, layout=ARRIVAL_LAYOUT)
    schema = f"ts timestamp, {_build_sums_schema(METRICS)}, {metric_columns(METRICS)}"
    minutes_table = job.table("minutes", schema, MINUTE_KEY, MINUTE_LAYOUT)
    delay_micros = unix_micros("received_at") - unix_micros("ts")
    is_late = delay_micros > late_minutes * MICROS_PER_MINUTE

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.write(batch_df.filter(is_late), batch_id)
        seen_df = receipts_table.lookup(batch_df, ["received_at"], batch_id)
        on_time_df = (
            batch_df.filter(~is_late).distinct().withColumn("digest", _hash_reading())
        )
        deduplicated_df = materialize(
            on_time_df.join(seen_df, seen_df.columns, "left_anti")
        )
        receipts_table.write(deduplicated_df, batch_id)
        incoming_df = _aggregate_by_minute(deduplicated_df)
        merged_df = merge_totals(
            minutes_table.lookup(incoming_df, MINUTE_KEY, batch_id),
            incoming_df,
            MINUTE_KEY,
        )
        minutes_table.write(
            _with_means(merged_df).withColumn("ts", minute_start(col("tick"))), batch_id
        )

    job.run(job.source("metric_readings"), process_batch)
    return minutes_table.read().select("service_id", "ts", "readings", *METRICS)


def _aggregate_day_windows(readings: DataFrame) -> DataFrame:
    """Compute each metric's `summary` for every sliding 24-hour window that contains readings.

    Readings are pre-aggregated by hour. Each hourly aggregate is shuffled only to the two days on
    which its 24 windows end, and each day builds its windows from at most 47 hourly aggregates.
    """
    hour = col("hour")
    day = col("day")
    end_hour = col("end_hour")
    hourly_df = summarize_metrics(
        readings.withColumn(
            "hour", floor_div(unix_micros("ts") - 1, MICROS_PER_HOUR) + 1
        ),
        ["service_id", "hour"],
        METRICS,
        lambda metric: {"summary": Moments.of(finite_or_null(metric)).pack()},
    )
    end_days = sequence(
        floor_div(hour, HOURS_PER_DAY),
        floor_div(hour + HOURS_PER_DAY - 1, HOURS_PER_DAY),
    )
    window_hours = F.filter(
        "hours",
        lambda x: (x["hour"] <= end_hour) & (x["hour"] > end_hour - HOURS_PER_DAY),
    )
    windows_df = (
        hourly_df.filter(col("summary.n") > 0)
        .withColumn("day", explode(end_days))
        .groupBy("service_id", "metric", "day")
        .agg(collect_list(struct("hour", "summary")).alias("hours"))
        .withColumn(
            "end_hour",
            explode(sequence(day * HOURS_PER_DAY, (day + 1) * HOURS_PER_DAY - 1)),
        )
    )
    merged_df = computed_once(
        windows_df, summary=merge_moments(window_hours["summary"])
    )
    return merged_df.filter(col("summary.n") > 0).select(*WINDOW_KEYS, "summary")


def stream_day_windows(
    spark: SparkSession,
    tables: str,
    *,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each metric's mean and standard deviation over sliding 24-hour windows.

    Windows end on each full hour, inclusive. Lateness is unbounded, so no watermark could close a
    window. Windows are therefore kept in a stored table instead of the streaming state store.
    """
    job = StreamJob(spark, tables, store, "day_windows", pace)
    windows_table = job.table("windows", WINDOWS_SCHEMA, WINDOW_KEYS, WINDOW_LAYOUT)
    summary = Moments.unpack(col("summary"))
    merged_summary = summary.merge(Moments.unpack(col("held"))).pack()
    updated_summary = when(col("held").isNotNull(), merged_summary).otherwise(
        col("summary")
    )
    output_columns = {
        "window_end": timestamp_micros(col("end_hour") * MICROS_PER_HOUR),
        "value_count": summary.n,
        "mean": summary.mean,
        "std": summary.sample_std(),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(_aggregate_day_windows(batch_df))
        existing_df = windows_table.lookup(incoming_df, WINDOW_KEYS, batch_id)
        existing_summaries_df = existing_df.select(
            *WINDOW_KEYS, col("summary").alias("held")
        )
        updated_df = incoming_df.join(
            existing_summaries_df, WINDOW_KEYS, "left"
        ).withColumn("summary", updated_summary)
        windows_table.write(updated_df.withColumns(output_columns), batch_id)

    job.run(job.source("metric_readings"), process_batch)
    return windows_table.read().select("service_id", "metric", *output_columns)


def stream_score_latest(
    spark: SparkSession,
    tables: str,
    *,
    model: str | None = None,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each service's incident probability as its readings arrive, in any order.

    A service's latest minute never decreases, so only the minutes in its lookback window are kept
    as state. Each batch writes only the minutes that changed or expired from that window.
    """
    incident_model = load_incident_model(spark, tables, model)
    metrics = incident_model.scaler.metrics
    job = StreamJob(spark, tables, store, "latest_scores", pace)
    minutes_table = job.table(
        "minutes",
        _build_sums_schema(metrics),
        MINUTE_KEY,
        Layout(SERVICE_KEY, sort_by=MINUTE_KEY),
    )
    scores_table = job.table("scores", SCORES_SCHEMA, SERVICE_KEY)
    age_minutes = F.max("tick").over(Window.partitionBy(*SERVICE_KEY)) - col("tick")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _aggregate_by_minute(
            filter_trailing_window(batch_df, SERVICE_KEY, LOOKBACK_MINUTES), metrics
        )
        existing_df = minutes_table.lookup(batch_df, SERVICE_KEY, batch_id).withColumn(
            "changes", lit(0)
        )
        minutes_df = merge_totals(
            existing_df, incoming_df.withColumn("changes", lit(1)), MINUTE_KEY
        )
        minutes_df = materialize(
            minutes_df.withColumn("_removed", age_minutes > LOOKBACK_MINUTES)
        )
        minutes_table.write(minutes_df.filter("changes > 0 OR _removed"), batch_id)

        points_df = _with_means(minutes_df.filter("NOT _removed"), metrics)
        features_df = features_from_recent_points(
            points_df, SERVICE_KEY, incident_model.scaler
        )
        affected_services_df = minutes_df.select(*SERVICE_KEY).distinct()
        scored_df = affected_services_df.join(
            incident_model.classifier.score_rows(features_df), SERVICE_KEY, "left"
        )
        scores_table.write(
            scored_df.withColumn("_removed", col("ts").isNull()), batch_id
        )

    job.run(job.source("metric_readings", readings_schema(metrics)), process_batch)
    return scores_table.read()


def stream_band_alerts(
    spark: SparkSession,
    tables: str,
    *,
    judge_from: date = HOLDOUT_FROM,
    percent: float = 1.0,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for every minute in which new readings breach their service's thresholds.

    The first run calibrates the thresholds on readings before `judge_from` and stores them. They
    then stay fixed and apply to every reading from that date onward, however late it arrives.
    """
    job = StreamJob(spark, tables, store, "band_alerts", pace)
    thresholds_table = job.table(
        "limits", THRESHOLDS_SCHEMA, layout=Layout(sort_by=SERVICE_KEY)
    )
    alerts_table = job.table(
        "alerts", ALERTS_SCHEMA, [*MINUTE_KEY, "metric", "side"], MINUTE_LAYOUT
    )
    in_alert_period = col("ts") >= utc_day_start(judge_from)
    if thresholds_table.versions.next_number() == 0:
        calibration_df = read_table(spark, tables, "metric_readings").filter(
            ~in_alert_period
        )
        thresholds_table.write(
            bands.calibrate_metric_bands(calibration_df, SERVICE_KEY, METRICS, percent),
            0,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        breaches_df = bands.find_breaches(
            batch_df,
            thresholds_table.lookup(batch_df, SERVICE_KEY, 1),
            SERVICE_KEY,
            METRICS,
        )
        incoming_df = materialize(bands.merge_alerts(breaches_df, alerts_table.keys))
        existing_df = alerts_table.lookup(
            incoming_df, alerts_table.keys, batch_id
        ).drop("ts")
        merged_df = bands.merge_alerts(
            existing_df.unionByName(incoming_df), alerts_table.keys
        )
        alerts_table.write(
            merged_df.withColumn("ts", minute_start(col("tick"))), batch_id
        )

    job.run(job.source("metric_readings").filter(in_alert_period), process_batch)
    return alerts_table.read().drop("tick")


def stream_score_requests(
    spark: SparkSession,
    tables: str,
    *,
    model: str | None = None,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Process each JSON request exactly once as its file arrives, and quarantine rejected requests.

    A request may be redelivered at any time, so the streaming state retains every processed ID.
    """
    incident_model = load_incident_model(spark, tables, model)
    job = StreamJob(spark, tables, store, "request_answers", pace)
    rejected_table = job.table(
        "rejected", SCHEMAS["scoring_requests"] + ", status string"
    )
    responses_table = job.table("answers", RESPONSES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        parsed_df = requests.parse_requests(batch_df)
        responses_df = responses_table.write(
            requests.answer_requests(parsed_df, incident_model), batch_id
        )
        rejected_responses_df = responses_df.filter(col("status") == "rejected")
        rejected_requests_df = batch_df.join(
            rejected_responses_df, "request_id", "left_semi"
        )
        rejected_table.write(
            requests.get_rejected_requests(
                requests.parse_requests(rejected_requests_df)
            ),
            batch_id,
        )

    job.run(
        requests.deduplicate_requests(job.source("scoring_requests")), process_batch
    )
    return responses_table.read()
