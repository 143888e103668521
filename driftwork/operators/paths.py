"""Validate matrix forecast assumptions against each loan's path of month-end ratings.

Forecasts make the Markov assumption that a loan's next transition depends only on its current
rating and capped age. A path has one row per month, which bounds the size of each window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    product,
    trunc,
    try_divide,
    when,
)

from driftwork.functions.credit import (
    DEFAULT_RATING,
    calendar_months,
    is_month_end,
    is_valid_rating,
    previous_period_end,
)
from driftwork.operators.panel import SNAPSHOT_KEY


def rating_paths(ratings: DataFrame) -> DataFrame:
    """Return the worst valid rating per loan and month-end."""
    valid_ratings = ratings.filter(
        is_month_end("snapshot_dt") & is_valid_rating("rating")
    )
    return valid_ratings.groupBy(*SNAPSHOT_KEY).agg(F.max("rating").alias("rating"))


def _with_previous_rating(paths: DataFrame) -> DataFrame:
    """Add `rating_from`, the previous month's rating, or null if that month is missing."""
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_dt")
    is_consecutive = lag("snapshot_dt").over(loan_window) == previous_period_end(
        "snapshot_dt"
    )
    return paths.withColumn(
        "rating_from", when(is_consecutive, lag("rating").over(loan_window))
    )


def rating_momentum(paths: DataFrame, skip_dates: Sequence[date]) -> DataFrame:
    """Summarize transitions of non-defaulted loans by rating and previous transition direction.

    `downgrade_lift` is the group's downgrade rate divided by the rating's overall rate; it is near
    1 if the previous transition has no effect. Transitions ending on `skip_dates` are excluded as
    both current and previous transitions.
    """
    notches = col("notches")
    prev_notches = lag(notches).over(
        Window.partitionBy("loan_id").orderBy("snapshot_dt")
    )
    prev_direction = (
        when(prev_notches < 0, "up")
        .when(prev_notches == 0, "none")
        .when(prev_notches > 0, "down")
    )
    is_eligible_date = ~col("snapshot_dt").isin(*skip_dates)
    rating_window = Window.partitionBy("rating_from")
    overall_rate = F.sum("downgrades").over(rating_window) / F.sum("moves").over(
        rating_window
    )
    return (
        _with_previous_rating(paths)
        .withColumn(
            "notches", when(is_eligible_date, col("rating") - col("rating_from"))
        )
        .withColumn("last_move", prev_direction)
        .filter(col("rating_from") < DEFAULT_RATING)
        .dropna(subset=["notches", "last_move"])
        .groupBy("rating_from", "last_move")
        .agg(
            count("*").alias("moves"),
            count_if(notches < 0).alias("upgrades"),
            count_if(notches > 0).alias("downgrades"),
        )
        .withColumn("downgrade_rate", col("downgrades") / col("moves"))
        .withColumn("downgrade_lift", try_divide("downgrade_rate", overall_rate))
    )


def vintage_default_curves(paths: DataFrame, details: DataFrame) -> DataFrame:
    """Compute first-default rates by issue quarter (`vintage`) and uncapped months on book.

    A loan is `at_risk` in a month if it was rated at both the start and end and has no prior default.
    `cumulative` uses the Kaplan-Meier (1958) estimator, which allows for late entry and right
    censoring. Each loan's earliest issue date is used, and loans without one are excluded.
    """
    in_default = col("rating") == DEFAULT_RATING
    preceding_window = (
        Window.partitionBy("loan_id")
        .orderBy("snapshot_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    issue_dates = details.groupBy("loan_id").agg(F.min("issue_dt").alias("issued"))
    survival = product(1 - col("rate")).over(
        Window.partitionBy("vintage").orderBy("mob")
    )
    return (
        _with_previous_rating(paths)
        .withColumn("defaulted_before", F.max(in_default).over(preceding_window))
        .filter(col("rating_from").isNotNull() & ~col("defaulted_before"))
        .join(issue_dates, "loan_id")
        .withColumn("mob", calendar_months("snapshot_dt", "issued"))
        .filter(col("mob") > 0)
        .groupBy(trunc("issued", "quarter").alias("vintage"), "mob")
        .agg(count("*").alias("at_risk"), count_if(in_default).alias("defaults"))
        .withColumn("rate", col("defaults") / col("at_risk"))
        .withColumn("cumulative", 1 - survival)
    )
