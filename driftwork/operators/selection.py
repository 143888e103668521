"""Find the exact threshold with a target number of values below it, without sorting any group.

A per-group histogram locates the bin containing the target rank. That bin, the *zone*, is rebinned
until it is small or has one distinct value, and only then grouped by exact value. Every pass is a
scan with map-side aggregation, so neither large groups nor heavily repeated values cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

BINS = 256
SMALL_ZONE_ROWS = 100_000

# A zone spans `lo` to `hi`. `below` counts the values below it, and `previous` is their maximum;
# `following` is the smallest value above it, and `points` is the row count of the whole group.
ZONE_CONTEXT_COLUMNS = ["below", "previous", "following", "points"]


def _narrow_zone(
    candidates: DataFrame, keys: Sequence[str], target: Column, bin_expr: Column
) -> DataFrame:
    """Select each group's first bin whose cumulative count reaches `target`, or else its last bin."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = col("below")
    bin_count = col("inside")
    histogram = (
        candidates.groupBy(*keys, bin_expr.alias("bin"))
        .agg(
            count("*").alias("inside"),
            F.min("distance").alias("lo"),
            F.max("distance").alias("hi"),
            *(F.max(name).alias(name) for name in ZONE_CONTEXT_COLUMNS),
        )
        .withColumns(
            {
                "below": count_below + F.sum(bin_count).over(bin_window) - bin_count,
                "previous": coalesce(lag("hi").over(bin_window), "previous"),
                "following": coalesce(lead("lo").over(bin_window), "following"),
                "points": coalesce("points", F.sum(bin_count).over(group_window)),
            }
        )
    )
    rank = least(greatest(target, lit(1)), "points")
    return histogram.filter(
        (count_below < rank) & (rank <= count_below + bin_count)
    ).drop("bin")


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the midpoint of two values, or `upper` if no double lies between them."""
    middle = (lower + upper) / 2
    return when(middle <= lower, upper).otherwise(middle)


def find_nearest_count_threshold(
    points: DataFrame,
    keys: Sequence[str],
    target: Column,
    small_zone: int = SMALL_ZONE_ROWS,
) -> DataFrame:
    """Find each group's `alpha` such that the count of `distance < alpha` is closest to `target`.

    Distances must be in [0, 1). `target` may reference the `points` column, the group's size. Ties
    resolve to the smaller count. `alpha` is 0 or the midpoint of two adjacent distances, with 1 as
    the final upper bound. Outputs `points`, `alpha` and `flagged`. The input is scanned at least
    twice, so materialize it if it is expensive to compute.
    """
    distance = col("distance")
    lo = col("lo")
    hi = col("hi")
    equal_width_bin = floor(try_divide(distance - lo, hi - lo) * BINS)
    points = points.select(*keys, "distance")
    candidates = points.withColumns(
        {
            "lo": lit(0.0),
            "hi": lit(1.0),
            "below": lit(0),
            "previous": lit(None).cast("double"),
            "following": lit(1.0),
            "points": lit(None).cast("long"),
        }
    )

    def get_points_in_zones(zones: DataFrame) -> DataFrame:
        return join_hot_keys(points, zones, keys).filter(distance.between(lo, hi))

    # Later passes join only the large zones, which are few regardless of the number of groups.
    is_large = (col("inside") > small_zone) & (lo < hi)
    zones = materialize(_narrow_zone(candidates, keys, target, equal_width_bin))
    final_zones = zones.filter(~is_large)
    while not zones.filter(is_large).isEmpty():
        large_zones = materialize(zones.filter(is_large))
        zones = materialize(
            _narrow_zone(
                get_points_in_zones(large_zones), keys, target, equal_width_bin
            )
        )
        final_zones = final_zones.unionByName(zones.filter(~is_large))

    lower_count = col("below")
    upper_count = col("below") + col("inside")
    use_lower = target - lower_count <= upper_count - target
    lower_threshold = coalesce(midpoint(col("previous"), lo), lit(0.0))
    return _narrow_zone(
        get_points_in_zones(final_zones), keys, target, distance
    ).select(
        *keys,
        "points",
        when(use_lower, lower_threshold)
        .otherwise(midpoint(hi, col("following")))
        .alias("alpha"),
        when(use_lower, lower_count).otherwise(upper_count).alias("flagged"),
    )
