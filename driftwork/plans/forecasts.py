"""Jobs that forecast with a period's migration matrix and evaluate its reliability.

The *closing portfolio* is the panel filtered to the modelled product on the period's last day. If
`runs`, the path of a published matrix table, is set, a job reads the stored run with the requested
id instead of rebuilding it from the loan tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from driftwork.operators import markov, matrix, panel
from driftwork.operators.matrix import Run
from driftwork.plans.migration import (
    END,
    MAX_MOB,
    START,
    matrix_table,
    read_book,
    replace_run,
)
from driftwork.sources.folders import materialize, scratch_folder

STANDARD_RUN = Run(1, START, END, MAX_MOB)


def _read_stored_runs(
    spark: SparkSession, runs: str, run_ids: Sequence[int]
) -> DataFrame:
    """Read the published runs in `run_ids` (all if empty). Raises ValueError if any is missing."""
    rows = spark.read.schema(matrix.MATRIX_SCHEMA).parquet(runs)
    if run_ids:
        rows = rows.filter(col("run_id").isin(*run_ids))
        if missing_ids := set(run_ids) - set(
            rows.agg(collect_set("run_id")).first()[0]
        ):
            raise ValueError(f"{runs} holds no runs {sorted(missing_ids)}")
    return rows


def _load_cells(
    spark: SparkSession, tables: str, run: Run, runs: str | None
) -> DataFrame:
    if runs is not None:
        observed = _read_stored_runs(spark, runs, [run.run_id]).filter(
            ~matrix.is_absorbing_row()
        )
        return observed.select(*panel.CELL_KEY, "balance")
    with matrix.eligible_moves(read_book(spark, tables), [run]) as transitions:
        return materialize(matrix.pool_transitions(transitions, panel.CELL_KEY))


def _closing_portfolio(spark: SparkSession, tables: str, run: Run) -> DataFrame:
    closing_panel = panel.rating_history(
        read_book(spark, tables), run.end, run.end, run.max_mob
    )
    return closing_panel.filter(col("product_type") == panel.PRODUCT_TYPE)


def rating_matrix(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
) -> DataFrame:
    """Build a dense 26-by-26 transition matrix per segment, with default as an absorbing state."""
    return markov.rating_matrix(_load_cells(spark, tables, run, runs))


def matrix_horizon(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
    horizons: Sequence[int] = (3, 6, 12, 24, 36, 60),
) -> DataFrame:
    """Compute transition and default probabilities per horizon from powers of the monthly matrix."""
    return markov.horizon_matrices(
        rating_matrix(spark, tables, run=run, runs=runs), horizons
    )


def months_to_absorption(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
) -> DataFrame:
    """Compute each rating's probability of eventual default and expected months to default."""
    return markov.absorption_stats(rating_matrix(spark, tables, run=run, runs=runs))


def balance_forecast(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
    months: int = 24,
) -> DataFrame:
    """Roll the closing portfolio forward monthly, using the matrix for the loan age at each step."""
    portfolio = _closing_portfolio(spark, tables, run)
    return markov.balance_forecast(
        portfolio, _load_cells(spark, tables, run, runs), run.max_mob, months
    )


def loan_default_outlook(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
    horizons: Sequence[int] = (12, 36),
) -> DataFrame:
    """Compute the expected defaulted balance per horizon for each loan in the closing portfolio."""
    portfolio = _closing_portfolio(spark, tables, run)
    cells = _load_cells(spark, tables, run, runs)
    return markov.default_outlook(portfolio, cells, run.max_mob, horizons)


def forecast_stored_runs(
    spark: SparkSession,
    tables: str,
    *,
    runs: str | None = None,
    run_ids: Sequence[int] = (),
    months: int = 36,
) -> DataFrame:
    """Forecast a new loan's default probability by month, using only published matrix runs.

    If `runs` is set, no loan table is read. Otherwise, the standard refreshes are published first.
    """
    if runs is None:
        store = scratch_folder(spark)
        replace_run(spark, tables, store=store)
        runs = matrix_table(spark, store).published
    return markov.default_curves(_read_stored_runs(spark, runs, run_ids), months)


def matrix_coverage_gaps(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    runs: str | None = None,
) -> DataFrame:
    """Find the parts of the closing portfolio that have no matching matrix row to forecast with."""
    if runs is None:
        flows = matrix.eligible_flows(read_book(spark, tables), [run])
        matrix_rows = matrix.migration_matrix(flows, [run])
    else:
        matrix_rows = _read_stored_runs(spark, runs, [run.run_id])
    return matrix.coverage_gaps(
        _closing_portfolio(spark, tables, run), matrix_rows, run.max_mob
    )


def matrix_backtest(
    spark: SparkSession,
    tables: str,
    *,
    run: Run = STANDARD_RUN,
    learn_until: date = date(2022, 9, 30),
) -> DataFrame:
    """Backtest transition rates from earlier months against later months' rating distributions."""
    return matrix.backtest(
        matrix.eligible_flows(read_book(spark, tables), [run]), learn_until
    )
