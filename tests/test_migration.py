"""Test the migration matrix and related jobs on a small loan book with hand-computed results."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from driftwork.operators import bootstrap, markov, panel
from driftwork.operators.matrix import Run
from driftwork.operators.panel import CELL_KEY
from driftwork.plans import (
    audits,
    audits_sql,
    forecasts,
    loads,
    loads_sql,
    migration,
    migration_sql,
)
from driftwork.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
)

JAN = date(2022, 1, 31)
FEB = date(2022, 2, 28)
MAR = date(2022, 3, 31)
APR = date(2022, 4, 30)
OLD, NEW = date(2020, 1, 15), date(2022, 1, 10)
LOADED = datetime(2022, 5, 1)
LATE = datetime(2023, 1, 1)
SOURCE = panel.RATING_SOURCE
PRODUCT = panel.PRODUCT_TYPE

PRODUCTS = [
    ("build", "ИЖС", True),
    ("new", "Первичка", True),
    ("resale", "Вторичка", False),
]

# loan, product, issue date, snapshot date, rating, days past due, current debt, overdue debt
LOANS = [
    (1, "resale", OLD, JAN, 5, 0, 110, 0),
    (1, "resale", OLD, FEB, 5, None, 100, None),
    (1, "resale", OLD, MAR, 6, 0, 80, 20),
    (1, "resale", OLD, APR, 7, 0, 90, 0),
    (2, "resale", OLD, JAN, 5, 0, 250, 0),
    (2, "resale", OLD, FEB, 6, 0, 200, 0),
    (3, "build", None, JAN, 5, 0, 60, 0),
    (3, "build", None, FEB, 7, 92, 50, 0),
    (4, "build", OLD, JAN, 5, 0, 70, 0),
    (4, "build", OLD, FEB, 9, 93, 70, 0),
    (5, "new", OLD, JAN, 4, 0, 10, 0),
    (5, "new", OLD, MAR, 4, 0, 10, 0),
    (6, "new", NEW, JAN, 3, 0, 45, 0),
    (6, "new", NEW, date(2022, 2, 15), 3, 0, 42, 0),
    (6, "new", NEW, FEB, 4, 0, 40, 0),
    (7, "resale", OLD, JAN, 5, 0, 10, 0),
    (7, "resale", OLD, FEB, 8, 0, -10, 0),
    (8, "other", OLD, JAN, 2, 0, 35, 0),
    (8, "other", OLD, FEB, 2, 0, 30, 0),
]


def write_loan_tables(
    tables_dir, more_ratings=(), more_details=(), more_applications=()
):
    ratings = [
        (loan_id, snapshot_dt, rating, SOURCE, LOADED)
        for loan_id, _, _, snapshot_dt, rating, *_ in LOANS
    ]
    details = [
        (
            loan_id,
            snapshot_dt,
            str(loan_id),
            PRODUCT,
            issue_dt,
            dpd,
            current_debt,
            overdue_debt,
            LOADED,
        )
        for loan_id, _, issue_dt, snapshot_dt, _, dpd, current_debt, overdue_debt in LOANS
    ]
    write_table(tables_dir, "risk_snapshots", [*ratings, *more_ratings])
    write_table(tables_dir, "loan_details", [*details, *more_details])
    write_table(
        tables_dir, "applications", [*{row[:2] for row in LOANS}, *more_applications]
    )
    write_table(tables_dir, "product_map", PRODUCTS)
    return str(tables_dir)


@pytest.fixture
def book(spark, tmp_path):
    return write_loan_tables(tmp_path / "tables")


@pytest.fixture
def dirty_book(spark, tmp_path):
    return write_loan_tables(
        tmp_path / "tables",
        more_ratings=[
            *[(1, FEB, 5, SOURCE, LATE)] * 3,
            (1, JAN, None, SOURCE, LATE),
            (2, FEB, 99, SOURCE, datetime(2023, 6, 1)),
            (2, FEB, 1, SOURCE.lower(), LOADED),
            (2, FEB, 2, None, LOADED),
            (5, FEB, 4, SOURCE, LATE),
            (9, date(2021, 11, 15), 4, SOURCE, LOADED),
            (9, date(2022, 3, 15), 4, SOURCE, LOADED),
        ],
        more_details=[
            (1, JAN, "1", PRODUCT, NEW, 5000, Decimal("0.01"), None, LATE),
            (1, FEB, "01", PRODUCT, OLD, 0, 7, 0, LOADED),
            (2, JAN, "2", None, date(2023, 1, 1), -1, 3, 0, LOADED),
            (3, FEB, "3", PRODUCT, None, 92, 0, 0, LATE),
            (5, FEB, "5", PRODUCT, OLD, 0, Decimal("9999999999999999.99"), 1, LOADED),
            (8, MAR, None, PRODUCT, OLD, 0, 1, 0, LOADED),
        ],
        more_applications=[(1, "resale"), (1, "build"), (2, None), *[(5, "new")] * 20],
    )


def test_migration_matrix_matches_expected_values(spark, book):
    result = migration.migration_matrix(
        spark, book, start=JAN, end=date(2022, 5, 31), max_mob=3
    )
    assert_rows(
        result.select(*CELL_KEY, "balance", "share"),
        [
            (2, 5, 5, 3, 0, Decimal("100.00"), 0.25),
            (2, 5, 6, 3, 0, Decimal("300.00"), 0.75),
            (0, 5, 7, 3, 92, Decimal("50.00"), 1.0),
            (1, 3, 4, 1, 0, Decimal("80.00"), 1.0),
            (None, 2, 2, 3, 0, Decimal("30.00"), 1.0),
            (None, 26, 26, 3, 1261, Decimal("1000.00"), 1.0),
        ],
    )
    assert (
        len(set(collect_sorted_rows(result, "product_code", "run_id", "created_at")))
        == 1
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (migration.transition_flows, migration_sql.TRANSITION_FLOWS),
        (migration.migration_matrix_by_segment, migration_sql.MATRIX_BY_SEGMENT),
        (audits.panel_join_audit, audits_sql.JOIN_OUTCOMES),
        (audits.missing_snapshots, audits_sql.MISSING_SNAPSHOTS),
        (audits.unpaired_balances, audits_sql.UNPAIRED_BALANCES),
        (audits.delinquency_roll_rates, audits_sql.ROLL_RATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_duplicates_and_nulls_follow_sql_join_semantics(spark, dirty_book, job, sql):
    assert_matches_sql(job(spark, dirty_book), dirty_book, sql)


def test_rerun_overwrites_only_matching_run_id(spark, book, tmp_path):
    store = str(tmp_path / "store")
    migration.migration_matrix(spark, book, run_id=1, store=store)
    other_run_rows = collect_sorted_rows(
        migration.migration_matrix(spark, book, run_id=7, store=store)
    )
    migration.migration_matrix(spark, book, start=MAR, end=MAR, run_id=1, store=store)
    table = migration.matrix_table(spark, store)
    assert collect_sorted_rows(table.read([7])) == other_run_rows
    assert collect_sorted_rows(table.read([1]), "rating_from", "dpd") == [(26, 1261)]
    assert table.read().count() == len(other_run_rows) + 1


def test_run_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Run(1, MAR, JAN)


def test_application_gov_support_overrides_product_map(spark):
    applications_df = spark.createDataFrame(
        [(1, "new", False)], ["app_id", "product", "gov_support"]
    )
    products_df = spark.createDataFrame(
        PRODUCTS, ["product", "sub_product", "gov_support"]
    )
    assert collect_sorted_rows(
        panel.classify_segment(applications_df, products_df), "segment"
    ) == [(2,)]


def test_merge_late_flows_resumes_from_failed_batch(
    spark, dirty_book, tmp_path, monkeypatch
):
    store = str(tmp_path / "store")
    original_write = StoredTable.write
    attempted_batches = []

    def fail_once_on_third_batch(table, rows, batch):
        attempted_batches.append(batch)
        if attempted_batches == [0, 1, 2]:
            raise ConnectionError("storage went away")
        return original_write(table, rows, batch)

    monkeypatch.setattr(StoredTable, "write", fail_once_on_third_batch)
    with pytest.raises(ConnectionError):
        loads.merge_late_flows(spark, dirty_book, store=store)
    for _ in range(2):
        result = loads.merge_late_flows(spark, dirty_book, store=store)
        assert_matches_sql(result, dirty_book, loads_sql.MERGED_FLOWS)
    assert attempted_batches == [0, 1, 2, 2, 3]


def test_rating_upsert_is_idempotent_and_order_independent(spark, dirty_book):
    result = loads.upsert_rating_snapshots(
        spark, dirty_book, years=[2023, 2022, 2023, 2030]
    )
    assert_matches_sql(result, dirty_book, loads_sql.CURRENT_RATINGS)


def test_absorption_with_closed_class_and_near_absorbing_state(spark):
    transitions = [
        (1, 1, 50),
        (1, 2, 25),
        (1, 26, 25),
        (2, 3, 9),
        (3, 2, 9),
        (4, 4, 10**12),
        (4, 26, 1),
    ]
    cells_df = spark.createDataFrame(
        transitions, "rating_from int, rating_to int, balance long"
    )
    monthly_matrix = markov.rating_matrix(
        cells_df.withColumn("segment", lit(None).cast("int"))
    )
    result = markov.absorption_stats(monthly_matrix)
    never_absorbed = [(None, rating, 0.0, None) for rating in (2, 3, *range(5, 26))]
    assert_rows(
        result, [(None, 1, 0.5, 2.0), (None, 4, 1.0, 1e12 + 1), *never_absorbed]
    )


def test_absorption_matches_limit_of_repeated_transitions(spark, sample):
    matrices = defaultdict(lambda: np.zeros((26, 26)))
    for segment, rating_from, rating_to, _, prob in collect_sorted_rows(
        forecasts.rating_matrix(spark, sample)
    ):
        matrices[segment][rating_from - 1, rating_to - 1] = prob
    result = collect_sorted_rows(forecasts.months_to_absorption(spark, sample))
    assert len(result) == 25 * len(matrices)
    for segment, rating, actual_prob, months in result:
        transient = matrices[segment][:25, :25]
        prob = matrices[segment][:25, 25]
        weighted_months = prob
        for doubling in range(30):
            weighted_months = weighted_months + transient @ (
                weighted_months + 2**doubling * prob
            )
            prob = prob + transient @ prob
            transient = transient @ transient
        assert actual_prob == pytest.approx(prob[rating - 1], abs=1e-9)
        expected = (
            pytest.approx(weighted_months[rating - 1] / actual_prob)
            if actual_prob
            else None
        )
        assert months == expected


def test_transition_support_has_exact_pair_and_approximate_loan_counts(spark, sample):
    _, expected = run_sql(
        sample,
        f"""
        WITH rated AS (
            SELECT DISTINCT loan_id, snapshot_dt, rating
            FROM ({audits_sql.TRUSTED_RATINGS}) WHERE rating IS NOT NULL)
        SELECT o.rating, d.rating, count(*), count(DISTINCT o.loan_id)
        FROM rated o JOIN rated d
          ON d.loan_id = o.loan_id AND d.snapshot_dt = last_day(o.snapshot_dt + 1)
        GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(
        collect_sorted_rows(audits.approx_transition_support(spark, sample))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def create_loan_flows_df(spark, rows):
    schema = "loan_id long, rating_from int, rating_to int, balance long"
    flows_df = spark.createDataFrame(rows, schema)
    return flows_df.withColumns(
        {"segment": lit(None).cast("int"), "mob": lit(1), "dpd": lit(0)}
    )


def test_bootstrap_intervals_match_binomial_and_resample_by_loan(spark):
    binomial_rows = [
        (loan_id, 5, 6 if loan_id < 80 else 5, 100) for loan_id in range(400)
    ]
    edge_case_rows = [(1000, 9, None, 7), (1001, 9, 3, -7)]
    columns = (
        "rating_from",
        "rating_to",
        "loans",
        "share",
        "share_low",
        "share_high",
        "std_error",
    )
    result = collect_sorted_rows(
        bootstrap.share_intervals(
            create_loan_flows_df(spark, binomial_rows + edge_case_rows), 1000
        ),
        *columns,
    )

    std_error = (0.2 * 0.8 / 400) ** 0.5
    assert result[1][:4] == (5, 6, 80, 0.2)
    assert result[1][4:6] == pytest.approx(
        (0.2 - 1.96 * std_error, 0.2 + 1.96 * std_error), abs=0.008
    )
    assert result[1][6] == pytest.approx(std_error, rel=0.15)
    assert result[2:] == [(9, None, 1, 1.0, 1.0, 1.0, 0.0)]

    ten_month_result = bootstrap.share_intervals(
        create_loan_flows_df(spark, (binomial_rows + edge_case_rows) * 10), 1000
    )
    assert_rows(ten_month_result.select(*columns), result)


def test_two_loans_with_different_outcomes_give_full_range_interval(spark):
    pairs = [(170, 32), *((1000 + 2 * n, 1001 + 2 * n) for n in range(300))]
    rows = [
        (loan_id, n, rating_to, 100)
        for n, pair in enumerate(pairs)
        for rating_to, loan_id in enumerate(pair)
    ]
    result = bootstrap.share_intervals(create_loan_flows_df(spark, rows))
    assert set(collect_sorted_rows(result, "share_low", "share_high")) == {(0, 1)}


def test_weights_are_independent_poisson_draws():
    weights = bootstrap.loan_weights(np.arange(-10_000, 10_000), 20)
    assert weights.mean() == pytest.approx(1, abs=0.01)
    np.testing.assert_allclose(np.cov(weights.T), np.eye(20), atol=0.05)


def test_bootstrap_intervals_contain_matrix_shares(spark, sample):
    result = migration.matrix_share_intervals(spark, sample)
    matrix_sql = migration_sql.MIGRATION_MATRIX
    observed_sql = (
        f"SELECT {', '.join(CELL_KEY)}, share FROM {matrix_sql} WHERE dpd < 93"
    )
    assert_matches_sql(result.select(*CELL_KEY, "share"), sample, observed_sql)
    for low, share, high in collect_sorted_rows(
        result, "share_low", "share", "share_high"
    ):
        assert 0 <= low <= share <= high <= 1
