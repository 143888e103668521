"""Rolling means and sample standard deviations over a trailing window of ticks.

All operators output the value columns, then every `<value>_mean`, then every `<value>_std`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from driftwork.functions.moments import Moments
from driftwork.functions.numbers import floor_div, squared
from driftwork.operators.gaps import (
    fill_blocks,
    build_blocks_with_halo,
    tick_if_present,
)
from driftwork.operators.relational import computed_once, estimate_task_count

# Each shard covers this many window-sized blocks of a series, plus the preceding block as overlap.
BLOCKS_PER_SHARD = 8


def feature_names(values: Sequence[str]) -> list[str]:
    """Return the feature column names in model input order."""
    return [f"{name}{suffix}" for suffix in ("", "_mean", "_std") for name in values]


def _with_running_moments(
    rows: DataFrame, values: Sequence[str], side: str, frame: WindowSpec
) -> DataFrame:
    """Add `<value>_<side>_mean` and `_variance`. The mean is exact when all values are equal."""
    running_moments, corrected_means = {}, {}
    for name in values:
        mean_col = f"{name}_{side}_mean"
        variance_col = f"{name}_{side}_variance"
        running_moments |= {
            mean_col: avg(name).over(frame),
            variance_col: var_pop(name).over(frame),
        }
        corrected_means[mean_col] = when(col(variance_col) == 0, col(name)).otherwise(
            col(mean_col)
        )
    return rows.withColumns(running_moments).withColumns(corrected_means)


def _partition_by_shard(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition window-sized blocks by `shard`, copying each shard's last block into the next."""
    block = col("block")
    shard_ids = sequence(
        floor_div(block, BLOCKS_PER_SHARD), floor_div(block + 1, BLOCKS_PER_SHARD)
    )
    sharded = blocks.withColumn("shard", explode(shard_ids))
    return sharded.repartition(estimate_task_count(blocks), *keys, "shard")


def _shard_rolling_stats(
    sharded: DataFrame, keys: Sequence[str], values: Sequence[str], width: int
) -> DataFrame:
    """Compute rolling statistics within each shard and drop the overlap rows.

    Spark would recompute a sliding frame for each row. Instead the series is split into panes of
    `width` rows, so every window is the tail of one pane plus the head of the next. Both are
    running aggregates, with constant cost per row.
    """
    pane = col("pane")
    pane_window = Window.partitionBy(*keys, "shard", "pane").rowsBetween(
        Window.unboundedPreceding, 0
    )
    shard_window = Window.partitionBy(*keys, "shard").orderBy("pane", "position")
    tail_cols = [
        f"{name}_tail_{stat}" for name in values for stat in ("mean", "variance")
    ]
    head_rows = (col("position") % width + 1).cast("double")
    pane_stats = (
        sharded.withColumn("pane", floor_div(col("position"), width))
        .transform(
            _with_running_moments, values, "tail", pane_window.orderBy(desc("position"))
        )
        .transform(
            _with_running_moments, values, "head", pane_window.orderBy("position")
        )
        .withColumns(
            {name: lag(name, width - 1, 0.0).over(shard_window) for name in tail_cols}
        )
        .filter(col("shard") == floor_div(col("tick"), BLOCKS_PER_SHARD * width))
    )
    pane_stats = computed_once(
        pane_stats,
        head_rows=head_rows,
        tail_rows=when(pane > 0, width - head_rows).otherwise(0.0),
    )

    def get_moments(name: str, side: str) -> Moments:
        row_count = col(f"{side}_rows")
        return Moments(
            row_count,
            col(f"{name}_{side}_mean"),
            row_count * col(f"{name}_{side}_variance"),
        )

    window_moments = {
        name: get_moments(name, "head").merge(get_moments(name, "tail"))
        for name in values
    }
    return pane_stats.select(
        *(name for name in sharded.columns if name != "shard"),
        *(window_moments[name].mean.alias(f"{name}_mean") for name in values),
        *(window_moments[name].sample_std().alias(f"{name}_std") for name in values),
    )


def rolling_stats(
    grid: DataFrame, keys: Sequence[str], values: Sequence[str], width: int
) -> DataFrame:
    """Add rolling statistics over each row and up to `width - 1` preceding rows.

    `grid` must be gap-filled: it has a row, with its `tick`, for every `position` from 0, and
    within a key each value column is either entirely null or has no nulls.
    """
    blocks = grid.withColumn("block", floor_div(col("tick"), width))
    return _shard_rolling_stats(
        _partition_by_shard(blocks, keys).drop("block"), keys, values, width
    )


def interpolated_rolling_stats(
    points: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    width: int,
    scale: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Fuse `interpolate_gaps` and `rolling_stats` into one stage to avoid shuffling the full grid.

    `scale` transforms each point's values before interpolation and must preserve nulls. It runs
    after the shuffle, because raw values have few digits and compress better than scaled values.
    """
    sharded = scale(
        _partition_by_shard(build_blocks_with_halo(points, keys, values, width), keys)
    )
    return _shard_rolling_stats(
        fill_blocks(sharded, [*keys, "shard"], values, width), keys, values, width
    )


def _interpolated_sums(
    points: DataFrame, keys: Sequence[str], values: Sequence[str], width: int
) -> DataFrame:
    """Compute per-key sums over the window's ticks that lie between two observed values.

    `<value>_offsets` and `_squares` are relative to the latest value to limit floating-point
    cancellation. Descending tick order lets one running frame supply every input a segment needs.
    """
    later_ticks_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("tick"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tick = col("tick")
    segment_start = col("first")
    window_exprs = {
        "first": greatest(tick, F.max(tick).over(later_ticks_window) - (width - 1))
    }
    agg_exprs = [F.min(tick).alias("first_tick"), F.max(tick).alias("tick")]
    for name in values:
        value = col(name)
        observed_tick = tick_if_present(name)
        window_exprs |= {
            f"{name}_newest": first(value, ignorenulls=True).over(later_ticks_window),
            f"{name}_next": last(value, ignorenulls=True).over(later_ticks_window),
            f"{name}_next_tick": F.min(observed_tick).over(later_ticks_window),
        }
        next_value = col(f"{name}_next")
        next_tick = col(f"{name}_next_tick")
        n = next_tick - segment_start
        slope = (next_value - value) / (next_tick - tick)
        mean_offset = next_value - col(f"{name}_newest") - slope * (n + 1) * 0.5
        mean_square = squared(mean_offset) + squared(slope) * (n * n - 1) / 12
        agg_exprs += [
            max_by(value, observed_tick).alias(name),
            min_by(value, observed_tick).alias(f"{name}_oldest"),
            F.min(observed_tick).alias(f"{name}_oldest_tick"),
            F.sum(when(n > 0, n * mean_offset)).alias(f"{name}_offsets"),
            F.sum(when(n > 0, n * mean_square)).alias(f"{name}_squares"),
        ]
    return points.withColumns(window_exprs).groupBy(*keys).agg(*agg_exprs)


def latest_stats(
    points: DataFrame, keys: Sequence[str], values: Sequence[str], width: int
) -> DataFrame:
    """Return each key's latest row of gap-filled `rolling_stats`, with its `grid_points` count.

    Expects points already filtered to a bounded lookback. The grid is never materialized: between
    two points, interpolated values form an arithmetic progression, whose sums have closed forms.
    """
    grid_points = (col("tick") - col("first_tick") + 1).cast("int")
    n = least(grid_points, lit(width))
    zero = lit(0.0)
    window_start = col("tick") - n + 1
    columns = {"grid_points": grid_points}
    for name in values:
        # Leading gaps are backfilled; trailing gaps are forward-filled, so their offset is zero.
        leading_ticks = greatest(col(f"{name}_oldest_tick") - window_start, zero)
        leading_offset = col(f"{name}_oldest") - col(name)
        sum_offsets = coalesce(f"{name}_offsets", zero) + leading_ticks * leading_offset
        sum_squares = (
            coalesce(f"{name}_squares", zero)
            + leading_ticks * leading_offset * leading_offset
        )
        m2 = F.abs(sum_squares - squared(sum_offsets) / n)
        columns[f"{name}_mean"] = col(name) + sum_offsets / n
        columns[f"{name}_std"] = sqrt(try_divide(m2, n - 1))
    return (
        _interpolated_sums(points, keys, values, width)
        .withColumns(columns)
        .select(*keys, "tick", "grid_points", *feature_names(values))
    )
