"""Validate, flatten and score JSON scoring requests.

A payload looks like `{"params": {...}, "dataframe": {"timestamp": [...], "<metric>": [...]}}`. It
is parsed once, into a variant, which preserves JSON types. Malformed payloads never raise errors.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    get,
    get_json_object,
    isnull,
    length,
    lit,
    map_filter,
    map_values,
    posexplode,
    schema_of_variant,
    size,
    substring,
    timestamp_micros,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from driftwork.functions.clock import MICROS_PER_MINUTE
from driftwork.functions.nesting import bind
from driftwork.functions.numbers import floor_div
from driftwork.operators.relational import computed_once
from driftwork.operators.rolling import latest_stats
from driftwork.operators.scoring import LOOKBACK_MINUTES, WINDOW_MINUTES, IncidentModel

VALID_STATUS = "ok"
TIMESTAMP_KEY = "timestamp"

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
DATE_LENGTH = len("yyyy-MM-dd")

# Maps a serialized value's first character to its JSON type; any other character means a number.
JSON_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}

JSON_OBJECT_SCHEMA = "map<string, variant>"

# Grouping key: the columns that are constant across all grid points of a request.
GRID_KEY = ["request_id", "received_at", "valid", "origin"]


def _parse_object(payload: Column) -> Column:
    """Parse the payload into a map, or return null if it is not exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array with its hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))

    def unwrap(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(
            is_single_value, try_variant_get(parsed, "$[0]", JSON_OBJECT_SCHEMA)
        )

    return bind(wrapped, unwrap)


def _parse_time(element: Column) -> Column:
    text = element.try_cast("string")
    utc_suffix = when(length(text) == DATE_LENGTH, "T00:00:00Z").otherwise("Z")
    return when(
        text.rlike(TIME_PATTERN), concat(text, utc_suffix).try_cast("timestamp")
    )


def _parse_number(element: Column) -> Column:
    """Return a JSON number as a double, else null. A plain cast would accept `"7"` and `true`."""
    is_string_or_boolean = schema_of_variant(element).isin("STRING", "BOOLEAN")
    return when(~is_string_or_boolean, element.try_cast("double"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream by `request_id`, assuming rows with one ID are identical."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse payloads, adding `status` and (meaningful only if 'ok') `params`, `frame` and `times`.

    The status is the first match among 'bad_json', 'no_params', 'no_dataframe', 'ragged',
    'no_timestamp', 'bad_timestamp' and 'ok'. `frame` maps each dataframe column to its values.
    """
    envelope = col("envelope")
    frame = col("frame")
    df = computed_once(requests, envelope=_parse_object(col("payload")))
    df = computed_once(
        df, frame=envelope["dataframe"].try_cast("map<string, array<variant>>")
    )
    df = computed_once(df, times=transform(frame[TIMESTAMP_KEY], _parse_time))

    lengths = array_distinct(transform(map_values(frame), array_size))
    status = (
        when(envelope.isNull(), "bad_json")
        .when(envelope["params"].try_cast(JSON_OBJECT_SCHEMA).isNull(), "no_params")
        .when(frame.isNull(), "no_dataframe")
        .when((size(lengths) > 1) | exists(lengths, isnull), "ragged")
        .when(col("times").isNull(), "no_timestamp")
        .when(exists("times", isnull), "bad_timestamp")
        .otherwise(VALID_STATUS)
    )
    return computed_once(df, status=status, params=envelope["params"]).drop("envelope")


def _params_json() -> Column:
    """Extract `params` as JSON text. A variant would serialize 1.0 as 1, and -0.0 as 0."""
    return get_json_object("payload", "$.params")


def _filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == VALID_STATUS)


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their payload and rejection reason."""
    invalid = parsed.filter(col("status") != VALID_STATUS)
    return invalid.select("request_id", "received_at", "payload", "status")


def get_request_statuses(parsed: DataFrame) -> DataFrame:
    """Return each request's status, with row and metric counts for valid requests."""
    is_valid = col("status") == VALID_STATUS
    return parsed.withColumns(
        {
            "row_count": when(is_valid, size("times")),
            "metric_count": when(is_valid, size("frame") - 1),
            "payload": when(~is_valid, col("payload")),
        }
    ).select(
        "request_id", "received_at", "payload", "status", "row_count", "metric_count"
    )


def split(parsed: DataFrame) -> DataFrame:
    """Split requests into non-variant columns: `params` as JSON text, `metrics` as numeric arrays.

    Only rejected requests keep their payload, so this is the compact format for storage.
    """
    is_valid = col("status") == VALID_STATUS
    metrics = transform_values(
        map_filter("frame", lambda name, _: name != TIMESTAMP_KEY),
        lambda _, elements: transform(elements, _parse_number),
    )
    return parsed.select(
        "request_id",
        "received_at",
        "status",
        when(~is_valid, col("payload")).alias("payload"),
        when(is_valid, _params_json()).alias("params"),
        when(is_valid, col("times")).alias("times"),
        when(is_valid, metrics).alias("metrics"),
    )


def extract_params_json(split_requests: DataFrame) -> DataFrame:
    """Return each valid request's parameters as one JSON object, given the output of `split`."""
    return _filter_valid(split_requests).select("request_id", "params")


def extract_metric_rows(split_requests: DataFrame) -> DataFrame:
    """Explode the output of `split` into one row per valid request, row number and metric."""
    return (
        split_requests.select(
            "request_id", "times", explode("metrics").alias("metric", "values")
        )
        .select("*", posexplode("values").alias("row_no", "value"))
        .select(
            "request_id",
            "row_no",
            get("times", "row_no").alias("ts"),
            "metric",
            "value",
        )
    )


def extract_typed_params(parsed: DataFrame) -> DataFrame:
    """Return one row per parameter of each valid request, with its JSON type and value."""
    value, kind = col("value"), col("kind")
    kind_lookup = create_map(
        *map(lit, chain.from_iterable(JSON_TYPE_BY_FIRST_CHARACTER.items()))
    )
    raw_json = when(kind != "string", try_element_at("written", col("name")))
    return (
        _filter_valid(parsed)
        .withColumn("written", from_json(_params_json(), "map<string, string>"))
        .select(
            "*", explode(col("params").cast(JSON_OBJECT_SCHEMA)).alias("name", "value")
        )
        .withColumn("json_value", to_json(value))
        .withColumn(
            "kind", coalesce(kind_lookup[substring("json_value", 1, 1)], lit("number"))
        )
        .select(
            "request_id",
            "name",
            "kind",
            when(kind == "number", value.try_cast("double")).alias("number_value"),
            when(kind.isin("string", "boolean"), value.cast("string")).alias(
                "text_value"
            ),
            coalesce(raw_json, "json_value").alias("json_value"),
        )
    )


def _grid_points(parsed: DataFrame, metrics: list[str]) -> DataFrame:
    """Average each request's values on a minute grid starting at its first time in the lookback.

    An extra row marks the grid's last minute, which may have no matching timestamp. For a rejected
    request this is the only row, and it ensures the request still gets a response.
    """
    is_valid = col("status") == VALID_STATUS
    origin = col("origin")
    latest_time = col("newest")
    row_no = col("row_no")
    requests = parsed.select(
        "request_id",
        "received_at",
        is_valid.alias("valid"),
        when(is_valid, transform("times", unix_micros))
        .otherwise(array())
        .alias("times"),
        *(col("frame")[name].alias(name) for name in metrics),
    )
    requests = computed_once(requests, newest=array_max("times"))
    recent_times = F.filter(
        "times", lambda time: time >= latest_time - LOOKBACK_MINUTES * MICROS_PER_MINUTE
    )
    requests = computed_once(requests, origin=array_min(recent_times))

    grid_end = latest_time - (latest_time - origin) % MICROS_PER_MINUTE
    offset = coalesce(col("time") - origin, lit(0))
    return (
        requests.select(
            "*", posexplode(array_append("times", grid_end)).alias("row_no", "time")
        )
        .filter((offset >= 0) & (offset % MICROS_PER_MINUTE == 0))
        .withColumns({name: _parse_number(get(name, row_no)) for name in metrics})
        .groupBy(*GRID_KEY, floor_div(offset, MICROS_PER_MINUTE).alias("tick"))
        .agg(*(avg(name).alias(name) for name in metrics))
    )


def answer_requests(parsed: DataFrame, model: IncidentModel) -> DataFrame:
    """Return one response per request: 'rejected', 'too_short', 'no_data', or 'scored' with a score."""
    metrics = model.scaler.metrics
    points = model.scaler.apply(_grid_points(parsed, metrics))
    scored = model.classifier.score_rows(
        latest_stats(points, GRID_KEY, metrics, WINDOW_MINUTES)
    )
    status = (
        when(~col("valid"), "rejected")
        .when(col("grid_points") < 2, "too_short")
        .when(col("score").isNull(), "no_data")
        .otherwise("scored")
    )
    is_scored = col("status") == "scored"
    grid_end = timestamp_micros(col("origin") + col("tick") * MICROS_PER_MINUTE)
    return scored.withColumn("status", status).select(
        "request_id",
        "received_at",
        "status",
        when(is_scored, grid_end).alias("ts"),
        when(is_scored, col("score")).alias("score"),
    )
