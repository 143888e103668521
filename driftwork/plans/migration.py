"""Jobs that build, store and compare rating migration matrices, plus their intermediate stages."""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from driftwork.operators import bootstrap, matrix, panel
from driftwork.operators.matrix import (
    BY_SEGMENT_RULES,
    SINGLE_PRODUCT_RULES,
    MatrixRules,
    Run,
)
from driftwork.sources.folders import materialize
from driftwork.sources.stored import RunTable, store_path
from driftwork.sources.tables import read_table

# Default observation period and cap on months on book (MOB).
START = date(2021, 10, 31)
END = date(2023, 3, 31)
MAX_MOB = 12

STANDARD_REFRESHES = (
    Run(1, START, END, 12),
    Run(2, date(2022, 1, 31), date(2022, 12, 31), 24),
    Run(3, date(2022, 12, 31), END, 12),
    Run(1, date(2022, 6, 30), date(2023, 6, 30), 6),
    Run(3, END, END, 12),
)


def read_book(spark: SparkSession, tables: str) -> panel.LoanBook:
    """Read the four source tables that make up the loan book."""
    table_names = "risk_snapshots", "loan_details", "applications", "product_map"
    return panel.LoanBook(*(read_table(spark, tables, name) for name in table_names))


def matrix_table(spark: SparkSession, store: str | None) -> RunTable:
    """Return the table of all stored matrix runs. Any Parquet reader can query `<store>/matrix`."""
    path = store_path(spark, store, "migration_matrix")
    return RunTable(
        spark, path, matrix.MATRIX_SCHEMA, published=store and f"{store}/matrix"
    )


def _refresh_runs(
    spark: SparkSession,
    tables: str,
    runs: Sequence[Run],
    rules: MatrixRules,
    store: str | None,
) -> DataFrame:
    table = matrix_table(spark, store)
    with matrix.eligible_moves(read_book(spark, tables), runs, rules) as transitions:
        # Flows are duplicated per run, so pre-aggregate across loans when there are multiple runs.
        flows = panel.sum_flows(transitions) if len(runs) > 1 else transitions
        table.replace_runs(matrix.migration_matrix(flows, runs, rules))
    return table.read([run.run_id for run in runs])


def migration_matrix(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
    run_id: int = 1,
    store: str | None = None,
) -> DataFrame:
    """Refresh one run of the balance-weighted monthly rating migration matrix for one product.

    Cells are keyed by segment, origin and destination rating, and the months on book and days past
    due at the destination. A cell's share is its fraction of the positive balance transitioning
    from the same origin rating.
    """
    return _refresh_runs(
        spark, tables, [Run(run_id, start, end, max_mob)], SINGLE_PRODUCT_RULES, store
    )


def migration_matrix_by_segment(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
    run_id: int = 2,
    store: str | None = None,
) -> DataFrame:
    """Refresh one run of the matrix over all product types, with the segment as product code."""
    return _refresh_runs(
        spark, tables, [Run(run_id, start, end, max_mob)], BY_SEGMENT_RULES, store
    )


def replace_run(
    spark: SparkSession,
    tables: str,
    *,
    refreshes: Sequence[Run] = STANDARD_REFRESHES,
    store: str | None = None,
) -> DataFrame:
    """Apply the refreshes in order, overwriting by run ID, and return all stored runs.

    The loan book is read once for all refreshes.
    """
    flows = matrix.eligible_flows(read_book(spark, tables), refreshes)
    table = matrix_table(spark, store)
    for run in refreshes:
        table.replace_runs(matrix.migration_matrix(flows, [run]))
    return table.read()


def matrix_backfill(
    spark: SparkSession,
    tables: str,
    *,
    first: date = date(2022, 9, 30),
    last: date = date(2023, 6, 30),
    months: int = 12,
    max_mob: int = MAX_MOB,
    store: str | None = None,
) -> DataFrame:
    """Backfill one run per month-end over its trailing `months`, with a YYYYMM run ID.

    All runs are computed in one pass over the loan book and committed atomically, so an
    interrupted backfill can safely be rerun.
    """
    month_offset = pd.offsets.MonthEnd()
    runs = [
        Run(
            end.year * 100 + end.month,
            (end - months * month_offset).date(),
            end.date(),
            max_mob,
        )
        for end in pd.date_range(first, last, freq=month_offset)
    ]
    if not runs:
        raise ValueError(f"there is no month-end from {first} to {last}")
    return _refresh_runs(spark, tables, runs, SINGLE_PRODUCT_RULES, store)


def matrix_run_diff(
    spark: SparkSession,
    tables: str,
    *,
    old: Run = Run(1, START, date(2022, 10, 31)),
    new: Run = Run(2, date(2022, 3, 31), END),
) -> DataFrame:
    """Compare two runs cell by cell before one replaces the other in forecasts."""
    flows = matrix.eligible_flows(read_book(spark, tables), [old, new])
    return matrix.compare_runs(
        matrix.migration_matrix(flows, [old, new]), old.run_id, new.run_id
    )


def matrix_share_intervals(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for each observed cell's share by resampling whole loans."""
    with matrix.eligible_moves(
        read_book(spark, tables), [Run(1, start, end, max_mob)]
    ) as transitions:
        return materialize(
            bootstrap.share_intervals(transitions, replicates, confidence, seed)
        )


def classify_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each application with its sub-product, government support flag and segment."""
    book = read_book(spark, tables)
    return panel.classify_segment(book.applications, book.product_map)


def distinct_sub_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct sub-products across all applications."""
    book = read_book(spark, tables)
    return panel.distinct_sub_products(book.applications, book.product_map)


def filter_snapshots(
    spark: SparkSession, tables: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Return the rating snapshots used as input to a run over the given period."""
    return panel.filter_snapshots(
        read_table(spark, tables, "risk_snapshots"), start, end
    )


def rating_history(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
) -> DataFrame:
    """Build the loan panel for the matrix: balance by loan, date, rating, segment, MOB and DPD."""
    return panel.rating_history(read_book(spark, tables), start, end, max_mob)


def pair_next_period(
    spark: SparkSession, tables: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Return loan-level transitions to the next month-end, to trace a flow back to its loans."""
    with panel.loan_moves(
        rating_history(spark, tables, start=start, end=end)
    ) as transitions:
        return materialize(transitions.select("loan_id", *panel.FLOW_KEY, "balance"))


def transition_flows(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
) -> DataFrame:
    """Sum balances by rating transition and period, before eligibility filtering or pooling."""
    history = rating_history(spark, tables, start=start, end=end, max_mob=max_mob)
    return panel.transition_flows(history)


def filter_transitions(
    spark: SparkSession,
    tables: str,
    *,
    start: date = START,
    end: date = END,
    max_mob: int = MAX_MOB,
) -> DataFrame:
    """Return the flows eligible for the matrix, to trace a cell back to its periods."""
    return matrix.eligible_flows(
        read_book(spark, tables), [Run(1, start, end, max_mob)]
    )


def period_shares(
    spark: SparkSession, tables: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute each flow's share of the total balance from its origin rating in the same period."""
    return matrix.period_shares(transition_flows(spark, tables, start=start, end=end))


def rating_drift(
    spark: SparkSession, tables: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Track upgraded and downgraded balance by month, to find dates to exclude from the matrix."""
    all_dates_rules = MatrixRules(skip_dates=(), skip_ranges=())
    flows = matrix.eligible_flows(
        read_book(spark, tables), [Run(1, start, end)], all_dates_rules
    )
    return matrix.rating_drift(flows)
