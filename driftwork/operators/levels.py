"""Cumulative sums (levels) and rescaled series computed from stored increments.

A series known to be short is summed in a single window partition. A long series would make that
task a straggler, so it is summed within blocks of positions, and one summary row per block provides
each block's starting offset. Increments are summed exactly, so both paths produce bit-identical
levels and ties do not depend on block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    struct,
    when,
)

from driftwork.functions.numbers import (
    is_finite,
    combine_sum_parts,
    split_for_exact_sum,
)
from driftwork.operators.blocks import (
    split_into_blocks,
    measure_groups,
    filter_skewed_groups,
)
from driftwork.operators.relational import join_hot_keys, drop_null_keys
from driftwork.sources.folders import materialize

SERIES_KEY = ["bundle_id", "series_no"]
BLOCK_KEY = [*SERIES_KEY, "block"]
BLOCK_POINTS = 16_384
SCALE = 10.0

LEVEL_AGGREGATES = {"min_level": F.min, "max_level": F.max, "mean_level": avg}


def filter_valid_steps(steps: DataFrame) -> DataFrame:
    """Keep finite increments, deduplicated by series and position."""
    return steps.filter(is_finite("delta")).dropDuplicates([*SERIES_KEY, "pos"])


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _count_and_sum_aggregates() -> list[Column]:
    """Return aggregates for the point count and each component of the exact sum of `delta`."""
    return [count("*"), *map(F.sum, split_for_exact_sum(col("delta")))]


def _with_levels(valid_steps: DataFrame, running_totals: Sequence[Column]) -> DataFrame:
    ordinal, *sum_parts = running_totals
    return valid_steps.withColumns(
        {"level": combine_sum_parts(sum_parts), "ordinal": ordinal}
    )


def _unblocked_levels(steps: DataFrame) -> DataFrame:
    """Compute levels for short series in one shuffle; each fits in a task, duplicates included."""
    running_totals = [
        agg.over(_cumulative_window(SERIES_KEY)) for agg in _count_and_sum_aggregates()
    ]
    levels = _with_levels(
        filter_valid_steps(steps.repartition(*SERIES_KEY)), running_totals
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    return levels.withColumns(
        {
            name: agg_fn("level").over(series_window)
            for name, agg_fn in LEVEL_AGGREGATES.items()
        }
    )


def _blocked_levels(blocked_steps: DataFrame) -> DataFrame:
    valid_steps = drop_null_keys(filter_valid_steps(blocked_steps), BLOCK_KEY)
    window = Window.partitionBy(*SERIES_KEY).orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggs = {f"tally_{i}": agg for i, agg in enumerate(_count_and_sum_aggregates())}
    offsets = (
        valid_steps.groupBy(*BLOCK_KEY)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in aggs
            }
        )
    )
    running_totals = [
        col(name) + agg.over(_cumulative_window(BLOCK_KEY))
        for name, agg in aggs.items()
    ]
    levels = materialize(
        _with_levels(valid_steps.join(offsets, BLOCK_KEY), running_totals).drop(*aggs)
    )
    level_stats = levels.groupBy(*SERIES_KEY).agg(
        *(agg_fn("level").alias(n) for n, agg_fn in LEVEL_AGGREGATES.items())
    )
    return join_hot_keys(levels, materialize(level_stats), SERIES_KEY)


def compute_series_stats(
    steps: DataFrame, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return one row of statistics per series, valid or not, from a scan of keys and positions."""
    return measure_groups(steps, SERIES_KEY, "pos", block_points)


def running_levels(
    steps: DataFrame,
    block_points: int = BLOCK_POINTS,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Return each valid point with its `level`, its `ordinal` and its series' `LEVEL_AGGREGATES`.

    Series statistics are computed eagerly unless the result of `compute_series_stats` is passed as
    `measured`.
    """
    long_series = filter_skewed_groups(
        measured or compute_series_stats(steps, block_points)
    )
    if long_series.isEmpty():
        return _unblocked_levels(steps)
    short_levels = _unblocked_levels(
        join_hot_keys(steps, long_series, SERIES_KEY, "left_anti")
    )
    long_levels = _blocked_levels(
        split_into_blocks(steps, long_series, SERIES_KEY, "pos", block_points)
    )
    return short_levels.union(long_levels.select(*short_levels.columns))


def centered_level() -> Column:
    """Return the level minus its series mean, without detrending."""
    return col("level") - col("mean_level")


def rescaled_level(scale: float = SCALE) -> Column:
    """Min-max scale the level to [0, `scale`] with exact endpoints; null for a constant series."""
    level = col("level")
    min_level = col("min_level")
    max_level = col("max_level")
    scaled = least(scale * (level - min_level) / (max_level - min_level), lit(scale))
    return when(
        min_level < max_level, when(level == max_level, scale).otherwise(scaled)
    )


def rescale_points(levels: DataFrame, scale: float = SCALE) -> DataFrame:
    """Return the points of non-constant series, with their rescaled level as `x`."""
    non_constant = levels.filter(col("min_level") < col("max_level"))
    return non_constant.select(
        *SERIES_KEY, "pos", "ordinal", rescaled_level(scale).alias("x")
    )


def pivot_series(points: DataFrame, series_numbers: Sequence[int]) -> DataFrame:
    """Pivot to one row per bundle and position, with `x` of series n in column `s<n>`."""
    series_no = col("series_no")
    pivot_cols = (
        F.max(when(series_no == n, col("x"))).alias(f"s{n}") for n in series_numbers
    )
    return (
        points.filter(series_no.isin(*series_numbers))
        .groupBy("bundle_id", "pos")
        .agg(*pivot_cols)
    )


def summarize_blocks(steps: DataFrame) -> DataFrame:
    """Return one summary row per `block`, with levels relative to the start of the block.

    Each block is summed as a separate series, so it may hold any number of points.
    """
    block_series = steps.withColumn("series_no", struct("series_no", "block")).drop(
        "block"
    )
    return (
        running_levels(block_series)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("points"),
            F.max("pos").alias("last_pos"),
            max_by("level", "pos").alias("last_rise"),
            F.min("level").alias("min_rise"),
            F.max("level").alias("max_rise"),
        )
        .withColumns({name: col("series_no")[name] for name in ("series_no", "block")})
    )


def current_levels(summaries: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Roll block summaries up into each series' length, last position and last/min/max levels.

    Each block is treated as one step of a series, so there may be any number of blocks.
    """
    level = col("level")
    block_delta = col("delta")
    steps = summaries.withColumnsRenamed({"block": "pos", "last_rise": "delta"})
    return (
        running_levels(steps, block_points)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.max("last_pos").alias("last_pos"),
            max_by(level, "pos").alias("level"),
            F.min(level + (col("min_rise") - block_delta)).alias("min_level"),
            F.max(level + (col("max_rise") - block_delta)).alias("max_level"),
        )
    )
