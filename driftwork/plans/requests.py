"""Jobs for JSON scoring requests. Requests are deduplicated, and invalid ones don't fail a job."""

from pyspark.sql import DataFrame, SparkSession

from driftwork.operators import requests
from driftwork.sources.folders import materialize
from driftwork.sources.models import load_incident_model
from driftwork.sources.stored import publish
from driftwork.sources.tables import read_table


def _load_parsed_requests(spark: SparkSession, tables: str) -> DataFrame:
    raw_requests = read_table(spark, tables, "scoring_requests")
    return requests.parse_requests(requests.deduplicate_requests(raw_requests))


def validate_requests(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Return each request's validation status and quarantine the invalid requests."""
    statuses = materialize(
        requests.get_request_statuses(_load_parsed_requests(spark, tables))
    )
    publish(requests.get_rejected_requests(statuses), store, "rejected_requests")
    return statuses.select("request_id", "status", "row_count", "metric_count")


def split_requests(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Split valid requests into timestamped metric rows.

    Their parameters are written to `request_params`, and invalid requests to `rejected_requests`.
    """
    request_parts = materialize(requests.split(_load_parsed_requests(spark, tables)))
    publish(requests.extract_params_json(request_parts), store, "request_params")
    publish(requests.get_rejected_requests(request_parts), store, "rejected_requests")
    return requests.extract_metric_rows(request_parts)


def request_params(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the parameters of valid requests, preserving their JSON types."""
    return requests.extract_typed_params(_load_parsed_requests(spark, tables))


def score_requests(
    spark: SparkSession, tables: str, *, model: str | None = None
) -> DataFrame:
    """Predict the incident probability for each request from the metrics in its payload."""
    incident_model = load_incident_model(spark, tables, model)
    return requests.answer_requests(
        _load_parsed_requests(spark, tables), incident_model
    ).drop("received_at")
