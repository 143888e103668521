"""Input table schemas and readers.

`tables` is a directory containing each table as `<name>.parquet`, either a single file or an
optionally partitioned directory. Batch jobs also accept `catalog:<database>`. Timestamps are stored
without a time zone and interpreted as UTC.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from driftwork.functions.clock import as_utc
from driftwork.sources.folders import Folder

CATALOG_PREFIX = "catalog:"

METRICS = ("latency_ms", "request_rate", "error_rate", "queue_depth")

SCHEMAS = {
    "risk_snapshots": """
        loan_id bigint, snapshot_dt date, rating int, source_code string, loaded_at timestamp""",
    "loan_details": """
        loan_id bigint, snapshot_dt date, application_no string, product_type string,
        issue_dt date, days_past_due int, due_amt decimal(18,2), overdue_amt decimal(18,2),
        loaded_at timestamp""",
    "applications": "app_id bigint, product string",
    "product_map": "product string, sub_product string, gov_support boolean",
    "expected_day_types": """
        calendar_dt date, month_begin date, day_type string, segment int, report_day_type string""",
    "calibration_rows": """
        calib_id bigint, month_begin date, day_type string, segment int, report_day_type string,
        loaded_at timestamp""",
    "metric_readings": """
        service_id bigint, host string, ts timestamp, latency_ms double, request_rate double,
        error_rate double, queue_depth double, incident boolean, received_at timestamp""",
    "metric_model": """
        metric string, center double, spread double, w_value double, w_mean double, w_std double""",
    "scoring_requests": "request_id bigint, received_at timestamp, payload string",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
    "series_steps": "bundle_id bigint, series_no int, pos bigint, delta double",
    "track_points": """
        track_id bigint, seq int, device_id bigint, t double,
        pos array<double>, vel array<double>, acc array<double>""",
    "axis_moves": """
        move_id bigint, device_id bigint, x0 double, v0 double, a0 double, x1 double, v1 double,
        a1 double, duration double, mean_velocity double, frequency double""",
}


def open_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    if tables.startswith(CATALOG_PREFIX):
        return spark.table(f"{tables.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order; Spark appends partition columns, declared or not."""
    column_names = StructType.fromDDL(schema).names
    return df if df.columns == column_names else df.select(*column_names)


def read_with_schema(
    spark: SparkSession, tables: str, name: str, schema: str
) -> DataFrame:
    """Read a table with the given schema. The Parquet reader treats naive timestamps as UTC."""
    if tables.startswith(CATALOG_PREFIX):
        return conform_to_schema(open_table(spark, tables, name), schema)
    return _select_schema_columns(
        spark.read.schema(schema).parquet(f"{tables}/{name}.parquet"), schema
    )


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_with_schema(spark, tables, name, SCHEMAS[name])


def metric_columns(metrics: Sequence[str]) -> str:
    """Return DDL with one column per metric. Raises ValueError for invalid or duplicate names."""
    if len({name.lower() for name in metrics if not {".", "`"} & set(name)}) < len(
        metrics
    ):
        raise ValueError(
            f"these metrics can be scored only from a log of rows: {list(metrics)}"
        )
    return ", ".join(f"`{name}` double" for name in metrics)


def readings_schema(metrics: Sequence[str]) -> str:
    """Return the `metric_readings` schema, extended with any non-standard `metrics`."""
    extra_columns = metric_columns([name for name in metrics if name not in METRICS])
    return ", ".join(filter(None, [SCHEMAS["metric_readings"], extra_columns]))


def read_readings(
    spark: SparkSession, tables: str, metrics: Sequence[str]
) -> DataFrame:
    """Read `metric_readings` with `metrics`. Raises ValueError if a required column is missing."""
    required_schema = f"service_id bigint, ts timestamp, {metric_columns(metrics)}"
    require_columns(open_table(spark, tables, "metric_readings"), required_schema)
    return read_with_schema(spark, tables, "metric_readings", readings_schema(metrics))


def stream_table(
    spark: SparkSession,
    tables: str,
    name: str,
    files_per_batch: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Stream a table's files, oldest first, using its declared schema by default."""
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{tables}/{name}.parquet"
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{tables}/{{{name}.parquet}}" if Folder(spark, path).is_file() else path
    return _select_schema_columns(reader.parquet(pattern), schema)


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ValueError for missing columns, which an explicit schema silently reads as null."""
    missing = [
        name for name in StructType.fromDDL(schema).names if name not in df.columns
    ]
    if missing:
        raise ValueError(f"required columns are absent: {missing}; found {df.columns}")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate, select and cast the columns of `schema`, treating naive timestamps as UTC."""
    require_columns(df, schema)
    columns = []
    for field in StructType.fromDDL(schema):
        column = col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(field.dataType, TimestampType) and not isinstance(
            source_type, TimestampType
        ):
            column = as_utc(column)
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)
