"""Tests for the loan jobs on a small loan book, with hand-calculated expected results.

Three loans start at rating 5 and are older than the cap on months on book.
Each month shows the rating and balance.

    loan  segment  January  February        March
    1     2        5: 300   5: 300          26: 100, 40 days past due
    2     2        5: 100   5: 100          5: 400, 40 days past due
    3     0        5: 60    (no snapshot)   4: 50

Loan 4 has only a rating and loan 5 only balances, so both are excluded from the panel.
"""

from datetime import date, datetime

import duckdb
import pytest

from driftwork.operators.matrix import Run
from driftwork.operators.panel import PRODUCT_TYPE, RATING_SOURCE
from driftwork.plans import audits, forecasts, loads, migration
from driftwork.sources.stored import StoredTable
from driftwork.streaming import loans as loan_streams
from tests.support import assert_rows, collect_sorted_rows, write_table

JAN = date(2023, 1, 31)
FEB = date(2023, 2, 28)
MAR = date(2023, 3, 31)
EARLY = datetime(2023, 3, 1)
LATE = datetime(2023, 6, 1)
TRANSITION_KEYS = "segment", "rating_from", "rating_to"

# loan ID, snapshot date, rating, days past due, debt, load timestamp
SNAPSHOTS = [
    (1, JAN, 5, 0, 300, EARLY),
    (1, FEB, 5, 0, 300, EARLY),
    (1, MAR, 26, 40, 100, LATE),
    (2, JAN, 5, 0, 100, EARLY),
    (2, FEB, 5, 0, 100, LATE),
    (2, MAR, 5, 40, 400, EARLY),
    (3, JAN, 5, 0, 60, EARLY),
    (3, MAR, 4, 0, 50, EARLY),
]

# Across all days past due, a balance of 900 starts at rating 5 in segment 2: 800 stays, 100 defaults.
STAY_PROBABILITY = 8 / 9


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("book")
    ratings = [
        (loan_id, snapshot_dt, rating, RATING_SOURCE, loaded_at)
        for loan_id, snapshot_dt, rating, _, _, loaded_at in SNAPSHOTS
    ]
    details = [
        (
            loan_id,
            snapshot_dt,
            str(loan_id),
            PRODUCT_TYPE,
            date(2020, 1, 1),
            dpd,
            debt,
            0,
            loaded_at,
        )
        for loan_id, snapshot_dt, _, dpd, debt, loaded_at in SNAPSHOTS
    ]
    write_table(
        data_dir, "risk_snapshots", [*ratings, (4, JAN, 9, RATING_SOURCE, EARLY)]
    )
    unrated = [
        (5, snapshot_dt, "5", PRODUCT_TYPE, None, 0, 125, 0, EARLY)
        for snapshot_dt in (FEB, MAR)
    ]
    write_table(data_dir, "loan_details", details + unrated)
    write_table(data_dir, "applications", [(1, "resale"), (2, "resale"), (3, "build")])
    write_table(
        data_dir, "product_map", [("build", "ИЖС", True), ("resale", "Вторичка", False)]
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def published(spark, book, tmp_path_factory):
    store = tmp_path_factory.mktemp("store")
    refreshes = [Run(1, JAN, FEB), Run(2, FEB, MAR, max_mob=2), Run(1, JAN, MAR)]
    migration.replace_run(spark, book, refreshes=refreshes, store=str(store))
    return f"{store}/matrix"


def test_external_reader_sees_latest_refresh_of_each_run(published):
    sql = f"SELECT run_id, rating_to, mob, balance FROM '{published}/**/*.parquet' ORDER BY ALL"
    assert duckdb.sql(sql).fetchall() == [
        (1, 5, 12, 400),
        (1, 5, 12, 400),
        (1, 26, 12, 100),
        (1, 26, 12, 1000),
        (2, 5, 2, 400),
        (2, 26, 2, 100),
        (2, 26, 2, 1000),
    ]


def test_new_loan_defaults_start_at_observed_months_on_book(spark, published):
    expected = [
        (
            run_id,
            segment,
            rating,
            month,
            1 - stay_prob ** max(month - max_mob + 1, 0) if can_default else 0.0,
        )
        for run_id, max_mob, stay_prob in ((1, 12, STAY_PROBABILITY), (2, 2, 0.8))
        for segment in (2, None)
        for rating in range(1, 26)
        for can_default in [(segment, rating) == (2, 5)]
        for month in range(1, 37)
    ]
    assert_rows(
        forecasts.forecast_stored_runs(spark, "no tables", runs=published), expected
    )
    with pytest.raises(ValueError, match=r"no runs \[7\]"):
        forecasts.forecast_stored_runs(
            spark, "no tables", runs=published, run_ids=[1, 7]
        )


def test_matrix_by_segment(spark, book):
    result = migration.migration_matrix_by_segment(spark, book)
    observed = [(2, 2, 5, 5, 0, 1.0), (2, 2, 5, 5, 40, 0.8), (2, 2, 5, 26, 40, 0.2)]
    absorbing = (1, 0, 26, 26, 1261, 1.0)
    assert_rows(
        result.select("product_code", *TRANSITION_KEYS, "dpd", "share"),
        [*observed, absorbing],
    )


def test_backfill(spark, book):
    result = migration.matrix_backfill(spark, book, first=JAN, last=MAR, months=1)
    absorbing = [(run_id, 26, 26, 1.0) for run_id in (202301, 202302, 202303)]
    observed = [(202302, 5, 5, 1.0), (202303, 5, 5, 0.8), (202303, 5, 26, 0.2)]
    assert_rows(
        result.select("run_id", *TRANSITION_KEYS[1:], "share"), absorbing + observed
    )


def test_run_diff(spark, book):
    result = migration.matrix_run_diff(
        spark, book, old=Run(1, JAN, FEB), new=Run(2, FEB, MAR)
    )
    expected = [(5, 0, -1.0, "removed"), (5, 40, 0.8, "added"), (26, 40, 0.2, "added")]
    changes = result.select("rating_to", "dpd", "share_change", "status")
    assert_rows(changes, [*expected, (26, 1261, 0.0, "both")])


def test_period_shares_and_drift(spark, book):
    shares = migration.period_shares(spark, book).select("date_from", "dpd", "share")
    expected_shares = [
        (JAN, 0, 400 / 400.0001),
        (FEB, 40, 400 / 500.0001),
        (FEB, 40, 100 / 500.0001),
    ]
    assert_rows(shares, expected_shares)
    expected_drift = [(FEB, 2, 0, 400, 0, 0.0), (MAR, 2, 0, 400, 100, 21 * 100 / 500)]
    assert_rows(migration.rating_drift(spark, book), expected_drift)


@pytest.mark.parametrize("stored", [False, True])
def test_forecasts_from_source_tables_or_stored_run(spark, book, published, stored):
    runs_path = published if stored else None
    horizon = forecasts.matrix_horizon(spark, book, runs=runs_path, horizons=[3])
    from_rating_5 = horizon.filter(
        "segment = 2 AND rating_from = 5 AND probability > 0"
    )
    assert_rows(
        from_rating_5,
        [(2, 3, 5, 5, STAY_PROBABILITY**3), (2, 3, 5, 26, 1 - STAY_PROBABILITY**3)],
    )

    balances = forecasts.balance_forecast(spark, book, runs=runs_path).filter(
        "month_no = 2"
    )
    expected = [
        (2, 0, 4, 50.0),
        (2, 2, 5, 400 * STAY_PROBABILITY**2),
        (2, 2, 26, 500 - 400 * STAY_PROBABILITY**2),
    ]
    assert_rows(balances.filter("balance > 0"), expected)

    at_risk_loan = (
        2,
        400,
        400 * (1 - STAY_PROBABILITY**12),
        400 * (1 - STAY_PROBABILITY**36),
    )
    outlook = forecasts.loan_default_outlook(spark, book, runs=runs_path)
    assert_rows(outlook, [(1, 100, 100.0, 100.0), at_risk_loan, (3, 50, 0.0, 0.0)])

    gaps = forecasts.matrix_coverage_gaps(spark, book, runs=runs_path)
    assert_rows(gaps, [(0, 4, 12, 1, 50), (2, 26, 12, 1, 100)])


def test_backtest(spark, book):
    result = forecasts.matrix_backtest(spark, book, learn_until=FEB)
    assert_rows(result, [(MAR, 2, 5, 500.0, 400), (MAR, 2, 26, 0.0, 100)])


def test_audits(spark, book):
    assert_rows(
        audits.panel_join_audit(spark, book),
        [
            (JAN, "no_details", 1, 0, 0, 0),
            (JAN, "single", 3, 3, 460, 460),
            (FEB, "single", 2, 2, 400, 400),
            (MAR, "single", 3, 3, 550, 550),
        ],
    )
    expected_missing = [(3, FEB, False, False), (4, JAN, True, False)]
    expected_missing += [(5, FEB, False, True), (5, MAR, False, True)]
    assert_rows(audits.missing_snapshots(spark, book), expected_missing)
    assert_rows(audits.unpaired_balances(spark, book), [(JAN, 0, 5, "gap", 1, 60)])
    expected_rates = [
        (FEB, 0, 0, 2, 400, 1.0),
        (MAR, 0, 0, 1, 125, 0.2),
        (MAR, 0, 2, 2, 500, 0.8),
    ]
    assert_rows(audits.delinquency_roll_rates(spark, book), expected_rates)


def test_late_load_updates_one_flow_and_inserts_two(spark, book):
    result = loads.merge_late_flows(spark, book, cutoffs=[date(2023, 4, 1)])
    flows = result.select("date_to", "rating_to", "balance", "first_load", "last_load")
    assert_rows(flows, [(FEB, 5, 400, 1, 2), (MAR, 5, 400, 2, 2), (MAR, 26, 100, 2, 2)])


def test_upsert_keeps_latest_record_and_breaks_ties_by_highest_rating(spark, tmp_path):
    next_year = datetime(2024, 1, 1)
    updates = [
        (1, 9, EARLY),
        (1, 3, next_year),
        (2, 4, LATE),
        (2, 7, LATE),
        (2, None, LATE),
    ]
    updates += [(3, 5, LATE), (3, None, next_year)]
    write_table(
        tmp_path,
        "risk_snapshots",
        [
            (loan_id, JAN, rating, None, loaded_at)
            for loan_id, rating, loaded_at in updates
        ],
    )
    result = loads.upsert_rating_snapshots(spark, str(tmp_path))
    assert collect_sorted_rows(result, "loan_id", "rating") == [
        (1, 3),
        (2, 7),
        (3, None),
    ]


def test_stream_quarantines_late_rows(spark, book, tmp_path):
    result = loan_streams.stream_rated_balances(spark, book, store=str(tmp_path))
    assert_rows(
        result, [(JAN, 5, 3, 460), (FEB, 5, 1, 300), (MAR, 5, 1, 400), (MAR, 4, 1, 50)]
    )
    quarantine = StoredTable(
        spark, f"{tmp_path}/rated_balances/too_late", loan_streams.FEED_SCHEMA
    )
    expected = [(1, MAR, False), (1, MAR, True), (2, FEB, False), (2, FEB, True)]
    assert (
        collect_sorted_rows(quarantine.read(), "loan_id", "snapshot_dt", "is_rating")
        == expected
    )
