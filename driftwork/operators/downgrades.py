"""Training examples for predicting next-month rating downgrades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lag, lead, lit, log

from driftwork.functions.credit import (
    DEFAULT_RATING,
    delinquency_band,
    months_on_book,
    next_period_end,
)
from driftwork.operators.panel import SNAPSHOT_KEY
from driftwork.operators.paths import rating_paths

DOWNGRADE_FEATURES = (
    "rating",
    "notches_left",
    "just_downgraded",
    "first_rating",
    "past_due",
    "delinquency_band",
    "no_details",
    "youth",
)

# New loans have volatile ratings; this is the effect's assumed decay time, in months on book.
SETTLING_MONTHS = 4
MATURE_MONTHS = 36


def build_downgrade_examples(ratings: DataFrame, details: DataFrame) -> DataFrame:
    """Build one example per loan and month-end where it is not in default and is rated next month.

    `label` is true if the next rating is worse. The worst rating per loan and date is used.
    Features use no data dated after the snapshot, and each loan's window has one row per month.
    """
    window = Window.partitionBy("loan_id").orderBy("snapshot_dt")
    rating = col("rating")
    prev_rating = lag("rating").over(window)
    examples = (
        rating_paths(ratings)
        .withColumns(
            {
                "date_to": lead("snapshot_dt").over(window),
                "label": lead(rating).over(window) > rating,
                "just_downgraded": (rating > prev_rating)
                .eqNullSafe(True)
                .cast("double"),
                "first_rating": prev_rating.isNull().cast("double"),
            }
        )
        .filter(
            (rating < DEFAULT_RATING)
            & (col("date_to") == next_period_end("snapshot_dt"))
        )
    )
    snapshot_details = details.groupBy(*SNAPSHOT_KEY).agg(
        coalesce(F.max("days_past_due"), lit(0)).alias("dpd"),
        F.min("issue_dt").alias("issued"),
    )
    dpd = coalesce("dpd", lit(0))
    age_months = greatest(
        months_on_book("snapshot_dt", "issued", MATURE_MONTHS), lit(0)
    )
    return (
        examples.join(snapshot_details, SNAPSHOT_KEY, "left")
        .withColumns(
            {
                "notches_left": log(DEFAULT_RATING - rating),
                "past_due": (dpd > 0).cast("double"),
                "delinquency_band": delinquency_band(dpd),
                "no_details": col("dpd").isNull().cast("double"),
                "youth": exp(-age_months / SETTLING_MONTHS),
            }
        )
        .select(*SNAPSHOT_KEY, "date_to", "label", *DOWNGRADE_FEATURES)
    )
