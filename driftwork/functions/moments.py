"""Mergeable summary statistics for count, mean and variance.

Merging avoids subtracting large sums (Chan, Golub and LeVeque, 1979), so a constant metric has a
standard deviation of 0 and an outlier leaves no rounding error once it is outside the window.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, avg, count, lit, sqrt, try_divide, var_pop

from driftwork.functions.nesting import struct_of
from driftwork.functions.numbers import squared

MOMENTS_SCHEMA = "struct<n: bigint, mean: double, m2: double>"


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations from the mean."""

    n: Column
    mean: Column
    m2: Column

    @classmethod
    def of(cls, value: Column) -> Self:
        """Build aggregate expressions for the moments of a group's non-null values."""
        return cls(count(value), avg(value), var_pop(value) * count(value))

    @classmethod
    def unpack(cls, struct_col: Column) -> Self:
        """Extract the moments from a `MOMENTS_SCHEMA` struct."""
        return cls(*(struct_col[name] for name in cls._fields))

    def pack(self) -> Column:
        """Return the moments as a `MOMENTS_SCHEMA` struct."""
        return struct_of(**self._asdict())

    def merge(self, other: Self) -> Self:
        """Merge the moments of two disjoint sets of values, one of which may be empty."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between_m2 = squared(delta) * self.n * (other.n / n)
        return type(self)(
            n, self.mean + delta * (other.n / n), self.m2 + other.m2 + between_m2
        )

    def sample_std(self) -> Column:
        """Return the sample standard deviation, or null for a single value."""
        return sqrt(try_divide(self.m2, self.n - 1))


def merge_moments(summaries: Column) -> Column:
    """Merge an array of `MOMENTS_SCHEMA` structs into one. Each must have a nonzero count."""
    initial = Moments(lit(0).cast("long"), lit(0.0), lit(0.0)).pack()
    return aggregate(
        summaries,
        initial,
        lambda acc, x: Moments.unpack(acc).merge(Moments.unpack(x)).pack(),
    )
