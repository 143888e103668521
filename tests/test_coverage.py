"""Test coverage audits, where null join keys never match."""

from datetime import date, datetime

import pytest

from driftwork.plans import audits
from tests.support import assert_rows, write_table

MONTH = date(2022, 1, 1)


@pytest.fixture
def tables(spark, tmp_path):
    expected = [
        (MONTH, MONTH, "workday", segment, "plain") for segment in (0, 1, 1, None)
    ]
    actual = [(MONTH, "workday", 0), (MONTH, "workday", 0), (MONTH, "Workday", 1)]
    actual += [(MONTH, "workday", None), (None, "workday", 0)]
    write_table(tmp_path, "expected_day_types", expected)
    rows = [(i, *row, "plain", datetime(2022, 2, 1)) for i, row in enumerate(actual)]
    write_table(tmp_path, "calibration_rows", rows)
    return str(tmp_path)


def test_missing_combinations_are_reported_once(spark, tables):
    assert_rows(
        audits.missing_combinations(spark, tables).select("segment"), [(1,), (None,)]
    )


def test_months_are_reconciled_in_both_directions(spark, tables):
    expected = [(MONTH, 3, 1, 2, 2, 2, 1 / 3), (None, 0, 0, 0, 1, 1, None)]
    assert_rows(audits.coverage_by_month(spark, tables), expected)
