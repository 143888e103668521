"""Date, balance and delinquency expressions for the loan book."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    last_day,
    least,
    lit,
    month,
    trunc,
    year,
)

from driftwork.functions.numbers import total

MONEY = "decimal(38,2)"

# Ratings range from 1 (best) to this value, which marks a defaulted loan.
DEFAULT_RATING = 26

# Inclusive upper bounds, in days past due, of delinquency bands 0 to 3; anything higher is band 4.
DELINQUENCY_BAND_ENDS = (0, 30, 60, 92)


def next_period_end(date_col: Column | str) -> Column:
    """Return the first month-end strictly after a date."""
    return last_day(date_add(date_col, 1))


def previous_period_end(date_col: Column | str) -> Column:
    """Return the last month-end strictly before a date."""
    return date_sub(trunc(date_col, "month"), 1)


def is_month_end(date_col: str) -> Column:
    """Check whether a date is the last day of its month."""
    return col(date_col) == last_day(date_col)


def calendar_months(end_col: str, start_col: str) -> Column:
    """Count the calendar months from `start_col` to `end_col`, ignoring the day of the month."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)


def months_on_book(date_col: str, issue_date_col: str, cap: int) -> Column:
    """Count calendar months since issue, up to `cap`. A null issue date gives `cap` (mature)."""
    return least(calendar_months(date_col, issue_date_col), lit(cap))


def capped_dpd(dpd_col: str, cap: int) -> Column:
    """Return days past due capped at `cap`, treating null as 0."""
    return least(coalesce(dpd_col, lit(0)), lit(cap))


def outstanding_balance(
    due_col: str = "due_amt", overdue_col: str = "overdue_amt"
) -> Column:
    """Return current plus overdue debt, treating nulls as 0."""
    return coalesce(due_col, lit(0)) + coalesce(overdue_col, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum an amount exactly over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def is_valid_rating(rating_col: str) -> Column:
    """Check whether a rating is between 1 and `DEFAULT_RATING`, inclusive."""
    return col(rating_col).between(1, DEFAULT_RATING)


def delinquency_band(dpd: Column) -> Column:
    """Map days past due to a delinquency band from 0 to 4."""
    return total(
        (dpd > upper_bound).cast("int") for upper_bound in DELINQUENCY_BAND_ENDS
    )
