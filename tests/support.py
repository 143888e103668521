"""Test helpers for building small tables and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwork.sources.tables import METRICS, SCHEMAS

NAN, INF = float("nan"), float("inf")


def write_table(data_dir, table_name, rows, part=0):
    """Write tuples, with values in schema order, as a Parquet part file of the table."""
    ntz_ddl = SCHEMAS[table_name].replace("timestamp", "timestamp_ntz")
    schema = to_arrow_schema(StructType.fromDDL(ntz_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"part-{part:04d}.parquet"
    )


def write_model(data_dir):
    """Write the scaler and linear model parameters for the four metrics."""
    model_params = [
        (100.0, 50.0, 0.8, -0.6, -0.1),
        (300.0, 200.0, -0.3, 0.2, 0.1),
        (0.01, 0.02, 0.7, -0.5, -0.2),
        (10.0, 8.0, 0.4, -0.3, 0.2),
    ]
    rows = [(metric, *row) for metric, row in zip(METRICS, model_params, strict=True)]
    write_table(data_dir, "metric_model", rows)


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        tuple(map(_strip_timezone, row.values())) for row in table.to_pylist()
    )


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return repr(exact_values), [
            float(f"{value:.8g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame's rows match the expected tuples, ignoring row order."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if not all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"{df.columns}: found {actual_row}, expected {expected_row}"
            )


def run_sql(data_dir, sql, tables=tuple(SCHEMAS)):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        relation = connection.sql(sql)
        return relation.columns, [
            tuple(map(_strip_timezone, row)) for row in relation.fetchall()
        ]


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    """Assert that a DataFrame's columns and rows match the SQL result, ignoring `created_at`."""
    if "created_at" in df.columns:
        df = df.drop("created_at")
        sql = f"SELECT * EXCLUDE (created_at) FROM ({sql})"
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows, tolerance)


def roc_auc(labels, scores):
    """Compute ROC AUC: the probability that a positive example ranks above a negative one."""
    labels = pd.Series(labels, dtype=bool)
    n_pos = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
