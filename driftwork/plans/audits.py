"""Jobs that audit the loan tables and the day-type coverage of a calibration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftwork.operators import coverage, panel_audit, paths
from driftwork.operators.matrix import SINGLE_PRODUCT_RULES
from driftwork.operators.panel import filter_ratings_by_source
from driftwork.plans.migration import END, START, rating_history, read_book
from driftwork.sources.tables import read_table

COMBINATION_KEY = ["month_begin", "day_type", "segment", "report_day_type"]


def panel_join_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count, by date, the rating rows that the migration matrix's joins drop or duplicate."""
    book = read_book(spark, tables)
    ratings = filter_ratings_by_source(book.risk_snapshots)
    return panel_audit.count_join_outcomes(
        ratings, book.loan_details, book.applications
    )


def missing_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """List the month-ends within each loan's lifetime that are missing a rating or a balance."""
    book = read_book(spark, tables)
    return panel_audit.missing_snapshots(
        filter_ratings_by_source(book.risk_snapshots), book.loan_details
    )


def unpaired_balances(
    spark: SparkSession, tables: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Sum the balances excluded from the matrix because a loan has no next snapshot."""
    return panel_audit.unpaired_balances(
        rating_history(spark, tables, start=start, end=end), end
    )


def delinquency_roll_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Build the monthly migration matrix between days-past-due buckets instead of ratings."""
    return panel_audit.delinquency_roll_rates(read_table(spark, tables, "loan_details"))


def approx_transition_support(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct loan count per rating transition, to find cells with low support."""
    ratings = filter_ratings_by_source(read_table(spark, tables, "risk_snapshots"))
    return panel_audit.transition_support(ratings)


def _load_rating_paths(spark: SparkSession, tables: str) -> DataFrame:
    return paths.rating_paths(
        filter_ratings_by_source(read_table(spark, tables, "risk_snapshots"))
    )


def rating_momentum(
    spark: SparkSession,
    tables: str,
    *,
    skip_dates: Sequence[date] = SINGLE_PRODUCT_RULES.skip_dates
) -> DataFrame:
    """Test whether a loan's last transition predicts its next, violating the Markov assumption."""
    return paths.rating_momentum(_load_rating_paths(spark, tables), skip_dates)


def vintage_default_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute default curves by issue quarter and loan age, to choose the months-on-book cap."""
    details = read_table(spark, tables, "loan_details")
    return paths.vintage_default_curves(_load_rating_paths(spark, tables), details)


def coverage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count calibration rows by month, day type, segment and report day type."""
    return coverage.coverage_counts(
        read_table(spark, tables, "calibration_rows"), COMBINATION_KEY
    )


def missing_combinations(spark: SparkSession, tables: str) -> DataFrame:
    """List the expected calendar combinations that have no calibration row."""
    expected = read_table(spark, tables, "expected_day_types")
    actual = read_table(spark, tables, "calibration_rows")
    return coverage.missing_combinations(expected, actual, COMBINATION_KEY)


def coverage_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile expected and observed combinations by month, in both directions."""
    expected = read_table(spark, tables, "expected_day_types")
    actual = read_table(spark, tables, "calibration_rows")
    return coverage.reconcile(expected, actual, COMBINATION_KEY, by="month_begin")
