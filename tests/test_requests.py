"""Test request jobs against a row-by-row reference implementation using json and pandas."""

import json
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from driftwork.plans import requests
from driftwork.sources.stored import published_path
from driftwork.sources.tables import METRICS
from tests.support import (
    assert_rows,
    read_rows,
    collect_sorted_rows,
    write_model,
    write_table,
)

JSON_TYPES = {
    bool: "boolean",
    str: "string",
    type(None): "null",
    list: "array",
    dict: "object",
}


def make_payload(times, params=None, **columns):
    return json.dumps(
        {"params": params or {}, "dataframe": {"timestamp": times, **columns}}
    )


def make_metrics_payload(times, values):
    return make_payload(times, **dict.fromkeys(METRICS, values))


VALID_PAYLOAD = make_payload(
    ["2022-01-01", "2022-01-02"], {"param1": 10, "param2": "abc"}, value=[1, 2]
)

# Synthetic payloads, many of them intentionally malformed.
PAYLOADS = [
    *(
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    ),
    *(
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + ",1]",
        f"[{VALID_PAYLOAD}]",
        json.dumps(VALID_PAYLOAD),
        VALID_PAYLOAD.replace('"', "'"),
    ),
    *(
        None,
        "",
        "null",
        "7",
        "{}",
        VALID_PAYLOAD.replace("[1, 2]", "[NaN, 2]"),
        VALID_PAYLOAD.replace("par", "Par"),
    ),
    '{"params": [], "dataframe": {}}',
    '{"params": "{}", "dataframe": {}}',
    '{"params": null, "dataframe": {}}',
    '{"params": {}, "dataframe": []}',
    '{"params": {}, "dataframe": {}}',
    '{"params": {}, "dataframe": {"time": [1], "value": [1, 2]}}',
    '{"params": {}, "dataframe": {"\\u0074imestamp": ["2024-03-05"], "a.b\\"": [1E2], "": [-0.0]}}',
    *(
        make_payload([]),
        make_payload(None),
        make_payload("2024-03-05"),
        make_payload(["2024-03-05"], v="[1]"),
    ),
    *(
        make_payload([time])
        for time in ("2023-02-29", "2024-3-5", "2024-03-05 24:00:00")
    ),
    *(make_payload([time]) for time in (None, 20240305)),
    *(
        make_payload([time])
        for time in ("2024-03-05\n", "2024-03-05T10:00:60", "2024-03-05 10:00")
    ),
    *(
        make_payload([time])
        for time in ("2024-03-05T10:00:00Z", ["2024-03-05"], "1582-10-10")
    ),
    make_payload(["2024-02-29"] * 7, v=[1e300, "7", True, None, [1], {"a": 1}, 10**30]),
    make_payload(
        [],
        {
            "n": 1e-9,
            "s": " 10 ✓\n",
            "b": False,
            "z": None,
            "a": [1, "x"],
            "o": {"k": {}},
        },
    ),
    make_metrics_payload(["2024-03-05 10:00:00", "2024-03-05 10:00:59"], [1, 2]),
    make_metrics_payload(["2024-03-05 10:00:00", "2024-03-05 10:02:30"], [1, 2]),
    make_metrics_payload(["2024-03-05 10:00:00", "2024-03-05 10:02:30"], ["1", 2]),
    make_metrics_payload(
        ["2024-03-05T10:03:30", "2024-03-05T10:00:30"] * 2, [0.1, 0.2, 0.3, None]
    ),
    make_metrics_payload(
        ["2024-03-04 09:44:59", "2024-03-04 09:45:00", "2024-03-05 10:00:00"],
        [9, 0.1, 0],
    ),
    make_metrics_payload(["1969-12-30", "1969-12-31", "1970-01-01"], [0.3, 0.2, 0.1]),
]


@pytest.fixture(scope="module")
def tables(spark, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("requests")
    synthetic_rows = [
        (i, datetime(2024, 3, 5), payload) for i, payload in enumerate(PAYLOADS)
    ]
    sample_rows = [tuple(row.values()) for row in read_rows(sample, "scoring_requests")]
    write_table(data_dir, "scoring_requests", synthetic_rows * 2 + sample_rows)
    write_model(data_dir)
    return str(data_dir)


def is_time(value):
    try:
        format_match = re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", value)
        return format_match and datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return False


def number(value):
    return float(value) if type(value) in (int, float) else None


def expected_status(payload):
    try:
        body = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return "bad_json"
    for field in ("params", "dataframe"):
        if not isinstance(body.get(field), dict):
            return f"no_{field}"
    columns = body["dataframe"].values()
    lengths = {len(column) if isinstance(column, list) else None for column in columns}
    if len(lengths) > 1 or None in lengths:
        return "ragged"
    if "timestamp" not in body["dataframe"]:
        return "no_timestamp"
    return (
        "ok" if all(map(is_time, body["dataframe"]["timestamp"])) else "bad_timestamp"
    )


def read_payloads(tables):
    return {
        row["request_id"]: row["payload"]
        for row in read_rows(tables, "scoring_requests")
    }


def valid_requests(tables):
    for request_id, payload in read_payloads(tables).items():
        if expected_status(payload) == "ok":
            body = json.loads(payload)
            times = list(
                map(datetime.fromisoformat, body["dataframe"].pop("timestamp"))
            )
            yield request_id, body["params"], times, body["dataframe"]


def invalid_requests(tables):
    validated = (
        (request_id, payload, expected_status(payload))
        for request_id, payload in read_payloads(tables).items()
    )
    return [row for row in validated if row[2] != "ok"]


def expected_response(times, columns, model):
    metric_columns = {
        name: list(map(number, columns.get(name, times))) for name in METRICS
    }
    pdf = pd.DataFrame(
        metric_columns, index=pd.DatetimeIndex(times, dtype="M8[s]"), dtype=float
    )
    if len(set(times)) < 2:
        return "too_short", None, None
    lookback_pdf = (
        pdf.groupby(level=0).mean().loc[max(times) - pd.Timedelta(minutes=1455) :]
    )
    grid = lookback_pdf.asfreq("min").interpolate(limit_direction="both")
    if len(grid) < 2 or grid.isna().any(axis=None):
        return "too_short" if len(grid) < 2 else "no_data", None, None
    window = ((grid - model.center) / model.spread).tail(1440)
    terms = (
        model.w_value * window.iloc[-1]
        + model.w_mean * window.mean()
        + model.w_std * window.std()
    )
    logit = -3 + terms.sum()
    return "scored", grid.index[-1].to_pydatetime(), float(1 / (1 + np.exp(-logit)))


def read_stored_table(spark, store, name):
    return spark.read.parquet(published_path(spark, f"{store}/{name}"))


def test_validation_assigns_statuses_and_quarantines_invalid_requests(
    spark, tables, tmp_path
):
    valid = valid_requests(tables)
    expected = [(i, "ok", len(times), len(columns)) for i, _, times, columns in valid]
    expected += [(i, status, None, None) for i, _, status in invalid_requests(tables)]
    assert_rows(
        requests.validate_requests(spark, tables, store=str(tmp_path)), expected
    )
    assert len({row[1] for row in expected}) == 7
    quarantine_df = read_stored_table(spark, tmp_path, "rejected_requests").drop(
        "received_at"
    )
    assert_rows(quarantine_df, invalid_requests(tables))


def test_split_outputs_rows_params_and_rejected_requests(spark, tables, tmp_path):
    expected = [
        (request_id, position, time, name, number(values[position]))
        for request_id, _, times, columns in valid_requests(tables)
        for name, values in columns.items()
        for position, time in enumerate(times)
    ]
    assert_rows(requests.split_requests(spark, tables, store=str(tmp_path)), expected)
    stored_params = {
        i: json.loads(text)
        for i, text in collect_sorted_rows(
            read_stored_table(spark, tmp_path, "request_params")
        )
    }
    assert stored_params == {
        request_id: params for request_id, params, _, _ in valid_requests(tables)
    }
    assert read_stored_table(spark, tmp_path, "rejected_requests").count() == len(
        invalid_requests(tables)
    )


def test_params_preserve_json_types(spark, tables):
    def to_text(value):
        return (
            json.dumps(value)
            if type(value) is bool
            else value if type(value) is str else None
        )

    actual = collect_sorted_rows(requests.request_params(spark, tables))
    assert {row[:2]: (*row[2:5], json.loads(row[5])) for row in actual} == {
        (request_id, name): (
            JSON_TYPES.get(type(value), "number"),
            number(value),
            to_text(value),
            value,
        )
        for request_id, params, _, _ in valid_requests(tables)
        for name, value in params.items()
    }


def test_scoring_returns_a_response_for_every_request(spark, tables):
    model = pd.DataFrame(read_rows(tables, "metric_model")).set_index("metric")
    valid = valid_requests(tables)
    expected = [
        (i, *expected_response(times, columns, model)) for i, _, times, columns in valid
    ]
    expected += [(i, "rejected", None, None) for i, _, _ in invalid_requests(tables)]
    assert_rows(requests.score_requests(spark, tables), expected)
    assert {row[1] for row in expected} == {
        "scored",
        "rejected",
        "too_short",
        "no_data",
    }


def test_numeric_params_preserve_type_and_sign(spark, tmp_path):
    params = {
        "one": 1.0,
        "zero": -0.0,
        "count": 10,
        "inner": {"list": [2.0, 1e-9]},
        "text": "1.0",
    }
    request = (1, datetime(2024, 3, 5), make_payload(["2024-03-05"], params))
    write_table(tmp_path, "scoring_requests", [request])
    requests.split_requests(spark, str(tmp_path), store=str(tmp_path))
    [(_, params_json)] = collect_sorted_rows(
        read_stored_table(spark, tmp_path, "request_params")
    )
    assert repr(json.loads(params_json)) == repr(params)
    for name, json_value in collect_sorted_rows(
        requests.request_params(spark, str(tmp_path)), "name", "json_value"
    ):
        assert repr(json.loads(json_value)) == repr(params[name])
