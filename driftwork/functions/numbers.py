"""Numeric expressions that stay well defined for nulls, NaN and extreme values."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, exp, lit, rint, sequence, when


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers, staying exact beyond the 53-bit precision of a double."""
    quotient = call_function("div", value, lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return reduce(operator.add, terms)


def squared(value: Column) -> Column:
    """Square a value as a double so that large counts cannot overflow."""
    return F.pow(value, 2)


def logistic(z: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-z))


def ascending_sequence(first: Column, last: Column, step: int = 1) -> Column:
    """Return the integers `first` to `last`, or null (explodes to no rows) for an empty range."""
    return when(first <= last, sequence(first, last, lit(step)))


def split_for_exact_sum(value: Column) -> list[Column]:
    """Split a double into parts that sum to it, each quantized 2^24 times coarser than the next.

    Corresponding parts sum without rounding error, so results do not depend on order or grouping.
    This holds for up to a billion values of at least 1e-13 whose sums stay below 9e15. Beyond those
    limits, accuracy matches an ordinary floating-point sum.
    """
    fraction = value - rint(value)
    quantized = [rint(fraction * 2.0**bits) / 2.0**bits for bits in (24, 48, 72)]
    residuals = (fine - coarse for coarse, fine in pairwise([*quantized, fraction]))
    return [rint(value), quantized[0], *residuals]


def combine_sum_parts(parts: Sequence[Column]) -> Column:
    """Recombine the parts from `split_for_exact_sum`, or their sums, into a single value."""
    return total(parts[:2]) + total(parts[:1:-1])
