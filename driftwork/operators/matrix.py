"""Rating migration matrices: aggregate transition flows per run and evaluate the results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    inline,
    least,
    lit,
    when,
)

from driftwork.functions.credit import (
    DEFAULT_RATING,
    MONEY,
    is_month_end,
    money_sum,
    next_period_end,
    is_valid_rating,
)
from driftwork.functions.nesting import struct_of
from driftwork.operators.panel import (
    CELL_KEY,
    PRODUCT_TYPE,
    LoanBook,
    PanelRules,
    loan_moves,
    rating_history,
    sum_flows,
)
from driftwork.operators.relational import join_null_safe, normalize_shares
from driftwork.sources.folders import materialize

MATRIX_ROW_KEY = ["segment", "rating_from", "mob", "dpd"]

MATRIX_SCHEMA = """
    product_code int, rating_from int, rating_to int, mob int, dpd int, balance decimal(38,2),
    share double, run_id bigint, created_at timestamp, segment int"""


@dataclass(frozen=True)
class Run:
    """A matrix version, defined by an inclusive date range and a cap on months on book."""

    run_id: int
    start: date
    end: date
    max_mob: int = 12

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"run {self.run_id} starts on {self.start}, after its end {self.end}"
            )


@dataclass(frozen=True)
class MatrixRules:
    """Eligibility rules for flows. Date and days-past-due filters apply to the destination."""

    panel: PanelRules = PanelRules()
    product_type: str | None = PRODUCT_TYPE
    dpd_below: int = 93
    # Exclude month-ends on which most loans were re-rated in bulk, and the New Year holidays.
    skip_dates: tuple[date, ...] = (date(2021, 12, 31), date(2022, 4, 30))
    skip_ranges: tuple[tuple[date, date], ...] = ((date(2023, 1, 1), date(2023, 1, 9)),)
    segment_is_product: bool = False
    absorbing_segment: int | None = None
    absorbing_balance: int = 1000


SINGLE_PRODUCT_RULES = MatrixRules()
BY_SEGMENT_RULES = MatrixRules(
    panel=PanelRules(
        detail_attributes=(),
        application_attributes=("segment", "sub_product", "gov_support"),
    ),
    product_type=None,
    skip_ranges=(),
    segment_is_product=True,
    absorbing_segment=0,
)


def _is_eligible_date(date_col: Column, rules: MatrixRules) -> Column:
    is_eligible = ~date_col.isin(*rules.skip_dates)
    for range_start, range_end in rules.skip_ranges:
        is_eligible &= ~date_col.between(range_start, range_end)
    return is_eligible


def _is_eligible_product(rules: MatrixRules) -> Column:
    product_type = rules.product_type
    return lit(True) if product_type is None else col("product_type") == product_type


def filter_transitions(
    flows: DataFrame, rules: MatrixRules = SINGLE_PRODUCT_RULES
) -> DataFrame:
    """Filter flows to performing loans of the configured product with an eligible end date."""
    is_performing = col("dpd") < rules.dpd_below
    return flows.filter(
        is_performing
        & _is_eligible_date(col("date_to"), rules)
        & _is_eligible_product(rules)
    )


def _prefilter_history(history: DataFrame, rules: MatrixRules) -> DataFrame:
    """Keep rows that could be the origin or destination of a flow passing `filter_transitions`."""
    snapshot_dt = col("snapshot_dt")
    is_origin = _is_eligible_product(rules) & _is_eligible_date(
        next_period_end(snapshot_dt), rules
    )
    is_destination = (
        is_month_end("snapshot_dt")
        & (col("dpd") < rules.dpd_below)
        & _is_eligible_date(snapshot_dt, rules)
    )
    return history.filter(is_origin | is_destination)


@contextmanager
def eligible_moves(
    book: LoanBook, runs: Sequence[Run], rules: MatrixRules = SINGLE_PRODUCT_RULES
) -> Iterator[DataFrame]:
    """Yield the `loan_moves` eligible for any of the runs, in a single pass over the loan book."""
    history = rating_history(
        book,
        start=min(run.start for run in runs),
        end=max(run.end for run in runs),
        max_mob=max(run.max_mob for run in runs),
        rules=rules.panel,
    )
    with loan_moves(_prefilter_history(history, rules)) as transitions:
        yield filter_transitions(transitions, rules)


def eligible_flows(
    book: LoanBook, runs: Sequence[Run], rules: MatrixRules = SINGLE_PRODUCT_RULES
) -> DataFrame:
    """Sum `eligible_moves` across loans and eagerly materialize the result to a scratch table."""
    with eligible_moves(book, runs, rules) as transitions:
        return materialize(sum_flows(transitions))


def pool_transitions(flows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum flow balances by `group_cols` and keep the cells with a positive total."""
    cells = flows.groupBy(*group_cols).agg(money_sum("balance").alias("balance"))
    return cells.filter(col("balance") > 0)


def _explode_runs(runs: Sequence[Run]) -> Column:
    def to_struct(run: Run) -> Column:
        return struct_of(
            run_id=lit(run.run_id).cast("long"),
            start=lit(run.start),
            end=lit(run.end),
            max_mob=lit(run.max_mob),
        )

    return inline(array(*map(to_struct, runs)))


def observed_cells(flows: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Compute balance and share per run and cell from eligible loan transitions or flows."""
    if len({run.run_id for run in runs}) < len(runs):
        raise ValueError("runs that are computed together need different ids")
    run_flows = (
        flows.select("*", _explode_runs(runs))
        .filter((col("date_from") >= col("start")) & (col("date_to") <= col("end")))
        .withColumn("mob", least("mob", "max_mob"))
    )
    return normalize_shares(
        pool_transitions(run_flows, ["run_id", *CELL_KEY]), ["run_id", *MATRIX_ROW_KEY]
    )


def add_absorbing_state(
    cells: DataFrame, runs: Sequence[Run], rules: MatrixRules = SINGLE_PRODUCT_RULES
) -> DataFrame:
    """Append the absorbing default-to-default cell to every run, including empty runs."""
    runs_df = cells.sparkSession.range(1, numPartitions=1).select(_explode_runs(runs))
    return cells.unionByName(
        runs_df.select(
            "run_id",
            lit(1).alias("product_code"),
            lit(rules.absorbing_segment).cast("int").alias("segment"),
            lit(DEFAULT_RATING).alias("rating_from"),
            lit(DEFAULT_RATING).alias("rating_to"),
            col("max_mob").alias("mob"),
            lit(rules.panel.dpd_cap).alias("dpd"),
            lit(rules.absorbing_balance).cast(MONEY).alias("balance"),
            lit(1.0).alias("share"),
        )
    )


def is_absorbing_row(rules: MatrixRules = SINGLE_PRODUCT_RULES) -> Column:
    """Match the synthetic absorbing row. Observed cells never reach the days-past-due cap."""
    return col("dpd") == rules.panel.dpd_cap


def migration_matrix(
    flows: DataFrame, runs: Sequence[Run], rules: MatrixRules = SINGLE_PRODUCT_RULES
) -> DataFrame:
    """Build each run's full matrix in `MATRIX_SCHEMA` from eligible loan transitions or flows."""
    product_code = col("segment") if rules.segment_is_product else lit(1)
    cells = observed_cells(flows, runs).withColumn("product_code", product_code)
    return add_absorbing_state(cells, runs, rules).select(
        "product_code",
        "rating_from",
        "rating_to",
        "mob",
        "dpd",
        "balance",
        "share",
        "run_id",
        current_timestamp().alias("created_at"),
        "segment",
    )


def period_shares(
    flows: DataFrame, dpd_below: int = 93, epsilon: float = 0.0001
) -> DataFrame:
    """Add `total` and `share` within each period. `epsilon` prevents division by zero."""
    origin_window = Window.partitionBy(
        "date_from", "product_type", "rating_from", "dpd", "mob"
    )
    return (
        flows.filter(col("dpd") < dpd_below)
        .withColumn("total", F.sum("balance").over(origin_window))
        .withColumn("share", col("balance") / (col("total").cast("double") + epsilon))
    )


def compare_runs(matrix: DataFrame, old_run_id: int, new_run_id: int) -> DataFrame:
    """Compare the balances and shares of two runs, with one row per cell present in either."""
    pivot_exprs = [
        F.max(when(col("run_id") == run_id, col(measure))).alias(f"{prefix}_{measure}")
        for measure in ("balance", "share")
        for prefix, run_id in (("old", old_run_id), ("new", new_run_id))
    ]
    share_change = coalesce("new_share", lit(0.0)) - coalesce("old_share", lit(0.0))
    status = (
        when(col("old_balance").isNull(), "added")
        .when(col("new_balance").isNull(), "removed")
        .otherwise("both")
    )
    cells = (
        matrix.filter(col("run_id").isin(old_run_id, new_run_id))
        .groupBy(*CELL_KEY)
        .agg(*pivot_exprs)
    )
    return cells.withColumns({"share_change": share_change, "status": status})


def coverage_gaps(portfolio: DataFrame, matrix: DataFrame, max_mob: int) -> DataFrame:
    """Return the portfolio groups that have no matrix row for their next month on book."""
    join_keys = ["segment", "rating", "next_mob"]
    portfolio_groups = (
        portfolio.withColumn("next_mob", least(col("mob") + 1, lit(max_mob)))
        .groupBy(*join_keys)
        .agg(
            count_distinct("loan_id").alias("loans"),
            money_sum("balance").alias("balance"),
        )
    )
    covered_states = matrix.select("segment", "rating_from", "mob").toDF(*join_keys)
    return join_null_safe(portfolio_groups, covered_states, join_keys, "left_anti")


def filter_on_scale_moves(flows: DataFrame) -> DataFrame:
    """Keep flows or cells with a positive balance and valid origin and destination ratings."""
    return flows.filter(
        (col("balance") > 0)
        & is_valid_rating("rating_from")
        & is_valid_rating("rating_to")
    )


def rating_drift(flows: DataFrame) -> DataFrame:
    """Compute balance by migration direction and weighted mean notch change per month and segment."""
    balance = col("balance")
    notches = col("rating_to") - col("rating_from")
    mean_notches = F.sum(balance * notches).cast("double") / F.sum(balance).cast(
        "double"
    )
    return (
        filter_on_scale_moves(flows)
        .groupBy("date_to", "segment")
        .agg(
            money_sum(when(notches < 0, balance)).alias("upgraded"),
            money_sum(when(notches == 0, balance)).alias("unchanged"),
            money_sum(when(notches > 0, balance)).alias("downgraded"),
            mean_notches.alias("mean_notches"),
        )
    )


def backtest(flows: DataFrame, train_end: date) -> DataFrame:
    """Return predicted and actual balances by rating for each month after `train_end`.

    Shares are estimated on months up to and including `train_end`. Origin states absent from the
    training data are predicted to keep their rating.
    """
    origin_keys = ["segment", "rating_from"]
    valid_flows = filter_on_scale_moves(flows)
    is_train = col("date_to") <= train_end
    train_cells = pool_transitions(
        valid_flows.filter(is_train), [*origin_keys, "rating_to"]
    )
    shares = normalize_shares(train_cells, origin_keys).drop("balance")
    test_flows = valid_flows.filter(~is_train)
    opening_balances = pool_transitions(test_flows, ["date_to", *origin_keys])
    predicted = join_null_safe(opening_balances, shares, origin_keys, "left").select(
        "date_to",
        "segment",
        coalesce("rating_to", "rating_from").alias("rating"),
        (col("balance") * coalesce("share", lit(1.0))).alias("predicted"),
    )
    actual = test_flows.select(
        "date_to", "segment", col("rating_to").alias("rating"), "balance"
    )
    return (
        predicted.unionByName(actual, allowMissingColumns=True)
        .groupBy("date_to", "segment", "rating")
        .agg(
            coalesce(F.sum("predicted"), lit(0.0)).alias("predicted"),
            money_sum("balance").alias("actual"),
        )
    )
