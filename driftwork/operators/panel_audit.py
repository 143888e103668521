"""Loan panel data quality checks: unmatched rows, join fan-out and transition sample sizes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    last_day,
    lead,
    least,
    lit,
    months_between,
    when,
)

from driftwork.functions.credit import (
    delinquency_band,
    is_month_end,
    money_sum,
    next_period_end,
    outstanding_balance,
    previous_period_end,
)
from driftwork.functions.numbers import ascending_sequence
from driftwork.operators.panel import SNAPSHOT_KEY, pair_next_period
from driftwork.operators.relational import normalize_shares

# 2^14 HyperLogLog registers give a standard error of 0.8%, and exact counts at low cardinality.
SKETCH_BITS = 14


def count_join_outcomes(
    ratings: DataFrame, details: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count rating rows by date and join outcome: no details, no application, one match or many."""
    application_counts = (
        applications.groupBy("app_id")
        .agg(count("*").alias("copies"))
        .select(col("app_id").cast("string").alias("application_no"), "copies")
    )
    match_stats = (
        details.join(application_counts, "application_no", "left")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum(coalesce("copies", lit(0))).alias("matches"),
            F.sum(outstanding_balance()).alias("detail_balance"),
            F.sum(outstanding_balance() * col("copies")).alias("matched_balance"),
        )
    )
    row_count = col("count")
    match_count = col("matches")
    outcome = (
        when(match_count.isNull(), "no_details")
        .when(match_count == 0, "no_application")
        .when(match_count == 1, "single")
        .otherwise("multiplied")
    )
    return (
        ratings.groupBy(*SNAPSHOT_KEY)
        .count()
        .join(match_stats, SNAPSHOT_KEY, "left")
        .groupBy("snapshot_dt", outcome.alias("outcome"))
        .agg(
            F.sum(row_count).alias("rating_rows"),
            F.sum(row_count * coalesce(match_count, lit(0))).alias("matches"),
            money_sum(row_count * col("detail_balance")).alias("detail_balance"),
            money_sum(row_count * col("matched_balance")).alias("matched_balance"),
        )
    )


def missing_snapshots(ratings: DataFrame, details: DataFrame) -> DataFrame:
    """Find month-ends between a loan's first and last snapshot that lack a rating or details.

    Rows are deduplicated by loan and date first, so the number of dates bounds each window partition.
    """
    snapshot_dates = (
        ratings.select(*SNAPSHOT_KEY, lit(True).alias("is_rating"))
        .unionByName(details.select(*SNAPSHOT_KEY, lit(False).alias("is_rating")))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("is_rating").alias("rated"), (~F.min("is_rating")).alias("detailed"))
    )
    # Expand each snapshot to the month-ends in [snapshot_dt, next_date).
    next_date = lead("snapshot_dt").over(
        Window.partitionBy("loan_id").orderBy("snapshot_dt")
    )
    last_month_end = previous_period_end(
        coalesce(next_date, date_add("snapshot_dt", 1))
    )
    max_month_offset = months_between(last_month_end, last_day("snapshot_dt")).cast(
        "int"
    )
    is_snapshot_date = col("month_end") == col("snapshot_dt")
    return (
        snapshot_dates.withColumn("reach", max_month_offset)
        .withColumn("months", explode(ascending_sequence(lit(0), col("reach"))))
        .withColumn("month_end", last_day(add_months("snapshot_dt", "months")))
        .select(
            "loan_id",
            "month_end",
            (is_snapshot_date & col("rated")).alias("has_rating"),
            (is_snapshot_date & col("detailed")).alias("has_details"),
        )
        .filter(~(col("has_rating") & col("has_details")))
    )


def unpaired_balances(history: DataFrame, end: date) -> DataFrame:
    """Summarize loans and balances missing at the next month-end: `gap` if they reappear, else `exit`.

    Pre-aggregation limits each loan's window partition to one row per date, segment and rating.
    """
    next_month_end = next_period_end("snapshot_dt")
    loan_window = Window.partitionBy("loan_id")
    month_ends = collect_set(
        when(is_month_end("snapshot_dt"), col("snapshot_dt"))
    ).over(loan_window)
    reason = when(col("last_dt") > next_month_end, "gap").otherwise("exit")
    return (
        history.groupBy(*SNAPSHOT_KEY, "segment", "rating")
        .agg(F.sum("balance").alias("balance"))
        .withColumns(
            {
                "month_ends": month_ends,
                "last_dt": F.max("snapshot_dt").over(loan_window),
            }
        )
        .filter(
            (col("snapshot_dt") < end) & ~array_contains("month_ends", next_month_end)
        )
        .groupBy("snapshot_dt", "segment", "rating", reason.alias("reason"))
        .agg(count("*").alias("loans"), money_sum("balance").alias("balance"))
    )


def delinquency_roll_rates(details: DataFrame) -> DataFrame:
    """Compute monthly roll rates between delinquency bands, weighted by the destination balance."""
    max_dpd = coalesce(F.max("days_past_due"), lit(0))
    loan_window = Window.partitionBy("loan_id").orderBy("date_to")
    cells = (
        details.filter(is_month_end("snapshot_dt"))
        .groupBy("loan_id", col("snapshot_dt").alias("date_to"))
        .agg(
            delinquency_band(max_dpd).alias("band_to"),
            F.sum(outstanding_balance()).alias("balance"),
        )
        .withColumn("date_from", lag("date_to").over(loan_window))
        .withColumn("band_from", lag("band_to").over(loan_window))
        .filter(col("date_to") == next_period_end("date_from"))
        .groupBy("date_to", "band_from", "band_to")
        .agg(count("*").alias("loans"), money_sum("balance").alias("balance"))
        .filter(col("balance") > 0)
    )
    return normalize_shares(cells, ["date_to", "band_from"])


def rating_moves(ratings: DataFrame) -> DataFrame:
    """Join non-null ratings to the loan's ratings at the next month-end. Expects distinct rows."""
    non_null_ratings = ratings.filter(col("rating").isNotNull()).select(
        *SNAPSHOT_KEY, "rating"
    )
    return pair_next_period(
        non_null_ratings.withColumnRenamed("rating", "rating_from"),
        non_null_ratings.withColumnRenamed("rating", "rating_to"),
    )


def transition_support(ratings: DataFrame) -> DataFrame:
    """Return the exact pair count and approximate distinct loan count per rating transition."""
    approx_loan_count = hll_sketch_estimate(hll_sketch_agg("loan_id", SKETCH_BITS))
    return (
        rating_moves(ratings.select(*SNAPSHOT_KEY, "rating").distinct())
        .groupBy("rating_from", "rating_to")
        .agg(
            count("*").alias("pairs"),
            least(approx_loan_count, count("*")).alias("loans"),
        )
    )
