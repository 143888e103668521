"""Build the loan panel from ratings, balances and applications, and derive its monthly flows.

Duplicate keys cause these joins to fan out. To get the same totals without generating the extra
rows, each side is pre-aggregated with a count or a sum, and amounts are multiplied by the counts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from driftwork.functions.credit import (
    MONEY,
    capped_dpd,
    money_sum,
    months_on_book,
    next_period_end,
    outstanding_balance,
)
from driftwork.operators.relational import HOT_KEY_ROWS, cached, has_hot_key
from driftwork.sources.folders import materialize

SNAPSHOT_KEY = ["loan_id", "snapshot_dt"]
CELL_KEY = ["segment", "rating_from", "rating_to", "mob", "dpd"]
FLOW_KEY = ["date_from", "date_to", "product_type", *CELL_KEY]

# Warehouse codes for the trusted rating source, the modelled product type and self-build loans.
RATING_SOURCE = "СВ ПВР"
PRODUCT_TYPE = "ПК"
SELF_BUILD = "ИЖС"


@dataclass(frozen=True)
class LoanBook:
    """The four source tables of the loan panel."""

    risk_snapshots: DataFrame
    loan_details: DataFrame
    applications: DataFrame
    product_map: DataFrame


@dataclass(frozen=True)
class PanelRules:
    """Panel settings, including the rating source and the grouping attributes per loan and date."""

    source_code: str = RATING_SOURCE
    self_build: str = SELF_BUILD
    dpd_cap: int = 1261
    detail_attributes: tuple[str, ...] = ("product_type",)
    application_attributes: tuple[str, ...] = ("segment",)


def classify_segment(
    applications: DataFrame, product_map: DataFrame, self_build_code: str = SELF_BUILD
) -> DataFrame:
    """Add `sub_product`, `gov_support` and `segment` to every application.

    The segment is 0 for self-build, otherwise 1 with government support, 2 without and null if
    unknown. An existing `gov_support` column in `applications` takes precedence over `product_map`.
    """
    if "gov_support" in applications.columns:
        product_map = product_map.drop("gov_support")
    lookup_cols = [name for name in product_map.columns if name != "product"]
    segment = (
        when(col("sub_product") == self_build_code, 0)
        .when(col("gov_support"), 1)
        .when(~col("gov_support"), 2)
    )
    return applications.join(product_map, "product", "left").select(
        *applications.columns, *lookup_cols, segment.alias("segment")
    )


def distinct_sub_products(applications: DataFrame, product_map: DataFrame) -> DataFrame:
    """Return the distinct sub-products applied for, with a single null for unmapped products."""
    products = applications.select("product").distinct()
    return (
        products.join(product_map, "product", "left").select("sub_product").distinct()
    )


def filter_ratings_by_source(
    risk_snapshots: DataFrame, source_code: str = RATING_SOURCE
) -> DataFrame:
    """Filter ratings by exact `source_code`. Visually similar codes are different sources."""
    return risk_snapshots.filter(col("source_code") == source_code)


def filter_snapshots(
    risk_snapshots: DataFrame, start: date, end: date, source_code: str = RATING_SOURCE
) -> DataFrame:
    """Return the ratings from one source between `start` and `end`, inclusive."""
    in_period = col("snapshot_dt").between(start, end)
    return filter_ratings_by_source(risk_snapshots, source_code).filter(in_period)


def rating_history(
    book: LoanBook,
    start: date,
    end: date,
    max_mob: int,
    rules: PanelRules = PanelRules(),
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Aggregate balance by loan, date, rating, configured attributes, issue date and days past due.

    Rows without a matching rating, details or application are dropped. Details are joined to
    applications before aggregation, so adaptive query execution can split a skewed application key
    across tasks.

    Each side's aggregation and the join reuse one partitioning by loan and date. The sides are
    pre-aggregated in separate shuffles only if sampling finds a loan with about `hot_rows` rows or
    more on one date.
    """
    in_period = col("snapshot_dt").between(start, end)
    snapshots = filter_snapshots(book.risk_snapshots, start, end, rules.source_code)
    details = book.loan_details.filter(in_period)
    is_skewed = has_hot_key(
        snapshots.select(SNAPSHOT_KEY).union(details.select(SNAPSHOT_KEY)),
        SNAPSHOT_KEY,
        hot_rows,
    )

    def repartition_unless_skewed(df: DataFrame) -> DataFrame:
        return df if is_skewed else df.repartition(*SNAPSHOT_KEY)

    attributes = [*rules.detail_attributes, *rules.application_attributes]
    application_no = col("app_id").cast("string").alias("application_no")
    application_counts = (
        classify_segment(book.applications, book.product_map, rules.self_build)
        .groupBy(application_no, *rules.application_attributes)
        .agg(count("*").alias("copies"))
    )
    dpd = capped_dpd("days_past_due", rules.dpd_cap)
    balances = (
        repartition_unless_skewed(details.join(application_counts, "application_no"))
        .groupBy(*SNAPSHOT_KEY, *attributes, "issue_dt", dpd.alias("dpd"))
        .agg(F.sum(outstanding_balance() * col("copies")).alias("balance"))
    )
    rating_counts = (
        repartition_unless_skewed(snapshots)
        .groupBy(*SNAPSHOT_KEY, "rating")
        .agg(count("*").alias("copies"))
    )
    return rating_counts.join(balances, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "rating",
        *attributes,
        "issue_dt",
        months_on_book("snapshot_dt", "issue_dt", max_mob).alias("mob"),
        "dpd",
        (col("balance") * col("copies")).cast(MONEY).alias("balance"),
    )


def pair_next_period(origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Join each origin row to the same loan's destination rows at the next month-end.

    The snapshot dates become `date_from` and `date_to`; other non-key column names must not clash.
    A mid-month origin matches the end of the same month. Origins with no match are dropped.
    """
    return (
        origins.withColumnRenamed("snapshot_dt", "date_from")
        .withColumn("date_to", next_period_end("date_from"))
        .join(
            destinations.withColumnRenamed("snapshot_dt", "date_to"),
            ["loan_id", "date_to"],
        )
    )


@contextmanager
def loan_moves(history: DataFrame) -> Iterator[DataFrame]:
    """Yield each loan's contribution to each flow, for use inside the `with` block.

    A flow is the destination balance, counted once per origin row and grouped by `FLOW_KEY`.
    Product and segment come from the origin; `mob` and `dpd` come from the destination. Both sides
    are pre-aggregated before the join, so a loan contributes at most one row per flow. The history
    is cached for the self-join and unpersisted on exit.
    """
    origin_cols = [
        name for name in ("product_type", "segment") if name in history.columns
    ]
    with cached(
        history.select(*SNAPSHOT_KEY, *origin_cols, "rating", "mob", "dpd", "balance")
    ) as states:
        origins = states.groupBy(*SNAPSHOT_KEY, *origin_cols, "rating").count()
        destinations = states.groupBy(*SNAPSHOT_KEY, "rating", "mob", "dpd").agg(
            F.sum("balance").alias("balance")
        )
        transitions = pair_next_period(
            origins.withColumnRenamed("rating", "rating_from"),
            destinations.withColumnRenamed("rating", "rating_to"),
        )
        yield transitions.withColumn("balance", col("balance") * col("count")).drop(
            "count"
        )


def sum_flows(transitions: DataFrame) -> DataFrame:
    """Sum loan-level transition balances into one row per flow."""
    group_cols = [name for name in FLOW_KEY if name in transitions.columns]
    return transitions.groupBy(*group_cols).agg(money_sum("balance").alias("balance"))


def transition_flows(history: DataFrame) -> DataFrame:
    """Compute all flows in a rating history and eagerly materialize them to a scratch table."""
    with loan_moves(history) as transitions:
        return materialize(sum_flows(transitions))
