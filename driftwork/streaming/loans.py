"""Streaming jobs for the loan and calibration tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, explode, lit

from driftwork.functions.clock import utc_day
from driftwork.functions.credit import (
    is_month_end,
    next_period_end,
    outstanding_balance,
    previous_period_end,
)
from driftwork.operators.loads import get_rating_upserts
from driftwork.operators.panel import (
    RATING_SOURCE,
    SNAPSHOT_KEY,
    filter_ratings_by_source,
)
from driftwork.operators.panel_audit import rating_moves
from driftwork.operators.relational import normalize_shares
from driftwork.plans.audits import COMBINATION_KEY
from driftwork.plans.loads import BY_LOAN_AND_DATE, RATINGS_SCHEMA
from driftwork.sources.folders import materialize
from driftwork.sources.tables import SCHEMAS, read_table
from driftwork.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    merge_totals,
)

MOVE_KEY = ["date_to", "rating_from", "rating_to"]

FEED_SCHEMA = (
    SCHEMAS["loan_details"] + ", is_rating boolean, rating int, source_code string"
)
FEED_AGGREGATES_SCHEMA = """
    loan_id bigint, snapshot_dt date, is_rating boolean, rating int, copies bigint,
    amount decimal(38,2)"""
RATED_BALANCES_SCHEMA = (
    "snapshot_dt date, rating int, matches bigint, balance decimal(38,2)"
)
MOVE_COUNTS_SCHEMA = (
    "date_to date, rating_from int, rating_to int, loans bigint, share double"
)
COVERAGE_SCHEMA = """
    month_begin date, day_type string, segment int, report_day_type string, row_count bigint,
    first_loaded_at timestamp, missing boolean"""


def _compute_join_totals(rating_aggs: DataFrame, detail_aggs: DataFrame) -> DataFrame:
    """Compute match counts and balances from pre-aggregated feeds without joining the raw rows."""
    ratings = rating_aggs.filter("is_rating").select(*SNAPSHOT_KEY, "rating", "copies")
    details = detail_aggs.filter(~col("is_rating")).select(
        *SNAPSHOT_KEY, col("copies").alias("details"), "amount"
    )
    return ratings.join(details, SNAPSHOT_KEY).select(
        "snapshot_dt",
        "rating",
        (col("copies") * col("details")).alias("matches"),
        (col("copies") * col("amount")).alias("balance"),
    )


def stream_rated_balances(
    spark: SparkSession,
    tables: str,
    *,
    late_days: int = 45,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally join the rating and balance streams and total balances by date and rating.

    Rows loaded more than `late_days` after their snapshot date are routed to the `too_late` table.
    """
    job = StreamJob(spark, tables, store, "rated_balances", pace)
    late_table = job.table("too_late", FEED_SCHEMA)
    aggregates_table = job.table(
        "tallies", FEED_AGGREGATES_SCHEMA, layout=BY_LOAN_AND_DATE
    )
    balances_table = job.table(
        "balances", RATED_BALANCES_SCHEMA, ["snapshot_dt", "rating"]
    )
    is_late = datediff(utc_day("loaded_at"), "snapshot_dt") > late_days
    is_valid_source = ~col("is_rating") | (col("source_code") == RATING_SOURCE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.write(batch_df.filter(is_late), batch_id)
        new_aggs = aggregates_table.write(
            batch_df.filter(is_valid_source & ~is_late)
            .groupBy(*SNAPSHOT_KEY, "is_rating", "rating")
            .agg(
                count("*").alias("copies"), F.sum(outstanding_balance()).alias("amount")
            ),
            batch_id,
        )
        prior_aggs = aggregates_table.lookup(new_aggs, SNAPSHOT_KEY, batch_id)
        deltas = _compute_join_totals(new_aggs, prior_aggs.unionByName(new_aggs)).union(
            _compute_join_totals(prior_aggs, new_aggs)
        )
        prior_balances = balances_table.lookup(new_aggs, ["snapshot_dt"], batch_id)
        balances_table.write(
            merge_totals(prior_balances, deltas, balances_table.keys), batch_id
        )

    ratings = job.source("risk_snapshots").withColumn("is_rating", lit(True))
    details = job.source("loan_details").withColumn("is_rating", lit(False))
    job.run(ratings.unionByName(details, allowMissingColumns=True), process_batch)
    return balances_table.read()


def stream_rating_transitions(
    spark: SparkSession,
    tables: str,
    *,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly rating transition counts and shares as ratings and corrections arrive.

    For each changed rating, retract the previously counted transitions and add the new ones.
    """
    job = StreamJob(spark, tables, store, "rating_transitions", pace)
    ratings_table = job.table("ratings", RATINGS_SCHEMA, SNAPSHOT_KEY, BY_LOAN_AND_DATE)
    counts_table = job.table("counts", MOVE_COUNTS_SCHEMA, MOVE_KEY)
    date = col("snapshot_dt")
    affected_dates = explode(
        array(previous_period_end(date), date, next_period_end(date))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.select("loan_id", affected_dates.alias("snapshot_dt"))
        prior_ratings = ratings_table.lookup(keys_df, SNAPSHOT_KEY, batch_id)
        upserts = ratings_table.write(
            get_rating_upserts(prior_ratings, batch_df), batch_id
        )
        new_ratings = prior_ratings.join(
            upserts, SNAPSHOT_KEY, "left_anti"
        ).unionByName(upserts)
        additions = rating_moves(new_ratings).select(*MOVE_KEY, lit(1).alias("loans"))
        retractions = rating_moves(prior_ratings).select(
            *MOVE_KEY, lit(-1).alias("loans")
        )
        counts = counts_table.lookup(
            keys_df.select(date.alias("date_to")), ["date_to"], batch_id
        )
        totals = merge_totals(counts, additions.union(retractions), MOVE_KEY)
        shares = normalize_shares(totals, ["date_to", "rating_from"], weight="loans")
        counts_table.write(shares.withColumn("_removed", col("loans") == 0), batch_id)

    ratings_stream = filter_ratings_by_source(job.source("risk_snapshots"))
    job.run(ratings_stream.filter(is_month_end("snapshot_dt")), process_batch)
    return counts_table.read()


def stream_coverage(
    spark: SparkSession,
    tables: str,
    *,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track which expected calendar combinations have calibration rows, with no lateness cutoff.

    Only expected combinations are counted, so the calendar bounds the streaming state size.
    """
    job = StreamJob(spark, tables, store, "coverage", pace)
    coverage_table = job.table("combinations", COVERAGE_SCHEMA, COMBINATION_KEY)
    expected = (
        read_table(spark, tables, "expected_day_types")
        .select(*COMBINATION_KEY)
        .distinct()
    )
    initial_values = {
        "row_count": lit(0),
        "first_loaded_at": lit(None),
        "missing": lit(True),
    }
    # Version 0 marks every combination as missing, so batch IDs are offset by one when writing.
    if coverage_table.versions.next_number() == 0:
        coverage_table.write(expected.withColumns(initial_values), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        coverage_table.write(
            materialize(batch_df).withColumn("missing", lit(False)), batch_id + 1
        )

    observed_counts = (
        job.source("calibration_rows")
        .join(expected, COMBINATION_KEY, "left_semi")
        .groupBy(*COMBINATION_KEY)
        .agg(count("*").alias("row_count"), F.min("loaded_at").alias("first_loaded_at"))
    )
    job.run(observed_counts, process_batch)
    return coverage_table.read()
