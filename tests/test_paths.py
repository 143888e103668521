"""Test rating momentum and vintage curves on a few loans with hand-computed results."""

from datetime import date, datetime

import pandas as pd
import pytest

from driftwork.operators.panel import RATING_SOURCE
from driftwork.plans import audits, audits_sql
from tests.support import assert_matches_sql, assert_rows, write_table

MONTH_ENDS = [end.date() for end in pd.date_range("2022-03-31", periods=5, freq="ME")]
ISSUED = date(2022, 3, 10)
LOADED = datetime(2022, 9, 1)

# Loan ID -> (issue date, ratings from March to July). April's month-end is a mass re-rating.
PATHS = {
    1: (ISSUED, [3, 4, 5, 6, 6]),
    2: (ISSUED, [5, 5, 5, 5, 26]),
    3: (ISSUED, [5, 26, 5, 26, 26]),
    4: (ISSUED, [5, 5, None, 5, 99]),
    5: (None, [9, 6, 5, 4, None]),
}


@pytest.fixture
def tables(spark, tmp_path):
    ratings = [
        (loan_id, snapshot_dt, rating, RATING_SOURCE, LOADED)
        for loan_id, (_, rating_path) in PATHS.items()
        for snapshot_dt, rating in zip(MONTH_ENDS, rating_path, strict=True)
    ]
    ignored_ratings = [
        (1, MONTH_ENDS[3], 2, RATING_SOURCE, LOADED),
        (1, date(2022, 6, 15), 26, RATING_SOURCE, LOADED),
        (4, MONTH_ENDS[2], 26, None, LOADED),
    ]
    details = [
        (loan_id, MONTH_ENDS[0], None, None, issue_dt, 0, 1, 0, LOADED)
        for loan_id, (issue_dt, _) in PATHS.items()
    ]
    write_table(tmp_path, "risk_snapshots", ratings * 2 + ignored_ratings)
    write_table(tmp_path, "loan_details", details * 2)
    return str(tmp_path)


def test_momentum_requires_two_consecutive_regular_transitions(spark, tables):
    result = audits.rating_momentum(spark, tables)
    assert_rows(
        result,
        [
            (5, "down", 1, 0, 1, 1.0, 1 / 0.6),
            (5, "none", 2, 0, 1, 0.5, 0.5 / 0.6),
            (5, "up", 2, 1, 1, 0.5, 0.5 / 0.6),
            (6, "down", 1, 0, 0, 0.0, None),
        ],
    )
    assert_matches_sql(result, tables, audits_sql.RATING_MOMENTUM)


def test_vintage_curves_count_only_first_defaults_in_observed_months(spark, tables):
    result = audits.vintage_default_curves(spark, tables)
    quarter = date(2022, 1, 1)
    assert_rows(
        result,
        [
            (quarter, 1, 4, 1, 0.25, 0.25),
            (quarter, 2, 2, 0, 0.0, 0.25),
            (quarter, 3, 2, 0, 0.0, 0.25),
            (quarter, 4, 2, 1, 0.5, 0.625),
        ],
    )
    assert_matches_sql(result, tables, audits_sql.VINTAGE_CURVES)
