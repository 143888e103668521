"""Time grids, gap detection and linear interpolation for keyed time series.

Most operators take *points*: at most one row per `keys` and integer `tick`, with a nullable column
for each of `value_cols`. All value columns of a key share one grid, from its first tick to its
last.

No window spans a key's full history. Points are partitioned into blocks of ticks, and boundary
information is propagated between blocks through one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from driftwork.functions.clock import MICROS_PER_MINUTE, epoch_minute
from driftwork.functions.nesting import struct_of
from driftwork.functions.numbers import finite_or_null, floor_div
from driftwork.operators.relational import (
    expand_range,
    join_hot_keys,
    estimate_task_count,
    drop_null_keys,
)
from driftwork.sources.folders import materialize

# Spark buffers a window partition in a plain array only up to 4,096 rows.
BLOCK_TICKS = 4000


def finite_means(value_cols: Sequence[str]) -> list[Column]:
    """Return aggregates that average each column's finite values, aliased to the column name."""
    return [avg(finite_or_null(name)).alias(name) for name in value_cols]


def aggregate_by_minute(
    readings: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Average readings per key and minute of `ts` (as `tick`), also computing any `extra_aggs`."""
    minute = epoch_minute("ts").alias("tick")
    return readings.groupBy(*keys, minute).agg(*finite_means(value_cols), *extra_aggs)


def filter_trailing_window(
    readings: DataFrame, keys: Sequence[str], minutes: int
) -> DataFrame:
    """Keep readings within `minutes` of each key's latest minute, inclusive.

    As long as the cutoff table is small enough to broadcast, older history is never shuffled.
    """
    cutoff = (epoch_minute(F.max("ts")) - minutes).alias("_cutoff")
    cutoffs = materialize(readings.groupBy(*keys).agg(cutoff))
    is_recent = epoch_minute("ts") >= col("_cutoff")
    return join_hot_keys(readings, cutoffs, keys).filter(is_recent).drop("_cutoff")


def regularize_grid(
    readings: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    step: int = MICROS_PER_MINUTE,
) -> DataFrame:
    """Resample to one row every `step` microseconds from each key's first `ts`.

    Off-grid readings are ignored.
    """
    micros = unix_micros("ts")
    bounds = readings.groupBy(*keys).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    num_steps = floor_div(col("last") - col("first"), step)
    grid = expand_range(bounds, keys, lit(0), num_steps, "step").select(
        *keys, timestamp_micros(col("first") + col("step") * step).alias("ts")
    )
    observed = readings.groupBy(*keys, "ts").agg(
        count("*").alias("readings"), *finite_means(value_cols)
    )
    return grid.join(observed, [*keys, "ts"], "left").fillna({"readings": 0})


def tick_if_present(name: str) -> Column:
    """Return `tick` where column `name` is non-null, and null otherwise."""
    return when(col(name).isNotNull(), col("tick"))


def _next_non_null(name: str) -> Column:
    """Return a window expression for the column's next non-null value.

    `lead` with IGNORE NULLS runs in linear time, unlike `first` over a frame of following rows.
    """
    return expr(f"lead(`{name}`) IGNORE NULLS")


def _halo_points(
    blocked_points: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    block_ticks: int,
) -> DataFrame:
    """Build the halo rows that let each block in a key's range be processed independently.

    Every block, even an empty one, gets the nearest non-null points outside it for each value
    column, an all-null placeholder if its first tick has no point, and a header row with a null
    tick. All rows carry the key's `first_tick` and `last_tick`.
    """

    def make_point(tick: Column, **overrides: Column) -> Column:
        return struct_of(
            tick=tick, **dict.fromkeys(value_cols, lit(None).cast("double")) | overrides
        )

    window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_aggs = [
        F.min("tick").alias("opening_tick"),
        F.max("tick").alias("closing_tick"),
    ]
    window_cols = {
        "first_tick": F.min("opening_tick").over(full_window),
        "last_tick": F.max("closing_tick").over(full_window),
        "last_covered": coalesce(lead("block").over(window) - 1, "block"),
    }
    # Each non-empty block also generates the halo rows for the empty blocks that follow it.
    is_empty = col("covered") > col("block")
    block_start = col("covered") * block_ticks
    needs_placeholder = (block_start > col("first_tick")) & (
        block_start != col("opening_tick")
    )
    halo = [make_point(lit(None)), when(needs_placeholder, make_point(block_start))]
    for name in value_cols:
        value_tick = tick_if_present(name)
        opening_col = f"{name}_opening"
        closing_col = f"{name}_closing"
        for alias, tick_agg, value_agg in (
            (opening_col, F.min, min_by),
            (closing_col, F.max, max_by),
        ):
            boundary_point = make_point(
                tick_agg(value_tick), **{name: value_agg(name, value_tick)}
            )
            boundary_aggs.append(when(count(name) > 0, boundary_point).alias(alias))
        window_cols[f"{name}_earlier"] = last(closing_col, ignorenulls=True).over(
            preceding_window
        )
        window_cols[f"{name}_later"] = _next_non_null(opening_col).over(window)
        halo.append(coalesce(when(is_empty, col(closing_col)), f"{name}_earlier"))
        halo.append(col(f"{name}_later"))
    return (
        blocked_points.groupBy(*keys, "block")
        .agg(*boundary_aggs)
        .withColumns(window_cols)
        .withColumn("covered", explode(sequence("block", "last_covered")))
        .select(
            *keys,
            col("covered").alias("block"),
            "first_tick",
            "last_tick",
            inline(array_compact(array(*halo))),
        )
    )


def build_blocks_with_halo(
    points: DataFrame, keys: Sequence[str], value_cols: Sequence[str], block_ticks: int
) -> DataFrame:
    """Assign points to a `block` and add halo rows so blocks can be interpolated independently."""
    block_cols = {"block": floor_div(col("tick"), block_ticks), "observed": lit(True)}
    blocked_points = drop_null_keys(points.withColumns(block_cols), ["block"])
    halo = _halo_points(blocked_points, keys, value_cols, block_ticks)
    return blocked_points.unionByName(halo, allowMissingColumns=True)


def _repartition_blocks(
    points: DataFrame, keys: Sequence[str], value_cols: Sequence[str], block_ticks: int
) -> DataFrame:
    """Build blocks with halo rows and repartition them with an explicit partition count.

    A long outage has few rows here but many once filled, so its partitions must not be coalesced.
    """
    blocks = build_blocks_with_halo(points, keys, value_cols, block_ticks)
    return blocks.repartition(estimate_task_count(points), *keys, "block")


def _with_anchors(
    blocks: DataFrame, keys: Sequence[str], value_cols: Sequence[str], block_ticks: int
) -> DataFrame:
    """Add `next_tick` and interpolation anchors, keeping only rows within each block's tick range.

    `<value>_before` is the nearest non-null value at or before the row and `<value>_after` the
    nearest after it. Their ticks are `<value>_tick_before` and `<value>_tick_after`. Placeholder
    rows, with `observed` false, ensure that `next_tick` is at most one block away. For a key's last
    point, `next_tick` is `tick + 1`.
    """
    window = Window.partitionBy(*keys, "block").orderBy("tick")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    tick_cols = {f"{name}_tick": tick_if_present(name) for name in value_cols}
    window_cols = {
        name: first(name).over(running_window) for name in ("first_tick", "last_tick")
    }
    window_cols["next_tick"] = lead("tick").over(window)
    for name in (*value_cols, *tick_cols):
        window_cols[f"{name}_before"] = last(name, ignorenulls=True).over(
            running_window
        )
        window_cols[f"{name}_after"] = _next_non_null(name).over(window)
    block_start = col("block") * block_ticks
    block_stop = (col("block") + 1) * block_ticks
    return (
        blocks.withColumns(tick_cols)
        .withColumns(window_cols)
        .filter((col("tick") >= block_start) & (col("tick") < block_stop))
        .withColumns(
            {
                "next_tick": least("next_tick", block_stop, col("last_tick") + 1),
                "observed": col("observed").isNotNull(),
            }
        )
    )


def _slope(name: str) -> Column:
    """Return the change per tick between a row's anchors, or 0 if either anchor is missing."""
    value_delta = col(f"{name}_after") - col(f"{name}_before")
    tick_delta = col(f"{name}_tick_after") - col(f"{name}_tick_before")
    return coalesce(value_delta / tick_delta, lit(0.0))


def _value_at(name: str, tick: Column) -> Column:
    """Interpolate linearly between a row's anchors. If only one anchor exists, use its value."""
    interpolated = col(f"{name}_before") + _slope(name) * (
        tick - col(f"{name}_tick_before")
    )
    return coalesce(interpolated, f"{name}_after")


def fill_blocks(
    blocks: DataFrame, keys: Sequence[str], value_cols: Sequence[str], block_ticks: int
) -> DataFrame:
    """Interpolate the output of `build_blocks_with_halo`, as described in `interpolate_gaps`.

    Preserves any existing partitioning that keeps each block in a single partition.
    """
    base_cols = (
        *keys,
        "tick",
        *value_cols,
        "block",
        "observed",
        "first_tick",
        "last_tick",
    )
    passthrough_cols = [name for name in blocks.columns if name not in base_cols]
    filled_tick = col("filled")
    is_source_tick = filled_tick == col("tick")
    return (
        _with_anchors(blocks, keys, value_cols, block_ticks)
        .withColumn("filled", explode(sequence("tick", col("next_tick") - 1)))
        .select(
            *keys,
            filled_tick.alias("tick"),
            (filled_tick - col("first_tick")).alias("position"),
            (is_source_tick & col("observed")).alias("observed"),
            *(_value_at(name, filled_tick).alias(name) for name in value_cols),
            *(when(is_source_tick, col(name)).alias(name) for name in passthrough_cols),
        )
    )


def interpolate_gaps(
    points: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    block_ticks: int = BLOCK_TICKS,
) -> DataFrame:
    """Return one row per tick in each key's range, with missing values linearly interpolated.

    Adds `position` (the offset from the key's first tick) and `observed`. Other input columns are
    passed through on their original ticks and are null on generated rows.
    """
    return fill_blocks(
        _repartition_blocks(points, keys, value_cols, block_ticks),
        keys,
        value_cols,
        block_ticks,
    )


def find_gaps(
    points: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    block_ticks: int = BLOCK_TICKS,
) -> DataFrame:
    """Return each maximal run of missing values as `metric`, `start_tick`, `end_tick`, `kind`."""

    def build_gap_struct(name: str) -> Column:
        has_value = col(name).isNotNull()
        start = col("tick") + has_value.cast("long")
        end = coalesce(col(f"{name}_tick_after") - 1, "last_tick")
        starts_gap = (has_value | (col("tick") == col("first_tick"))) & (start <= end)
        return when(
            starts_gap, struct_of(metric=lit(name), start_tick=start, end_tick=end)
        )

    is_leading = col("start_tick") == col("first_tick")
    is_trailing = col("end_tick") == col("last_tick")
    kind = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        _with_anchors(
            _repartition_blocks(points, keys, value_cols, block_ticks),
            keys,
            value_cols,
            block_ticks,
        )
        .select(
            *keys,
            "first_tick",
            "last_tick",
            inline(array(*map(build_gap_struct, value_cols))),
        )
        .filter(col("metric").isNotNull())
        .select(*keys, "metric", "start_tick", "end_tick", kind.alias("kind"))
    )
