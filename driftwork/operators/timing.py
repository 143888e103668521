"""Estimate waypoint passage times for tracks that specify only a start and end time.

All calculations use elapsed time since the track's start to avoid precision loss on large times.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from driftwork.functions.descent import MIN_IMPROVEMENT, smoother_times
from driftwork.functions.nesting import bind, concat_in_order, pairwise
from driftwork.functions.numbers import ascending_sequence, squared
from driftwork.functions.splines import smoothest_cost, smoothest_positions
from driftwork.operators import curves
from driftwork.operators.curves import (
    gaps_between,
    jerk_cost,
    solve_chunks,
    with_boundary_states,
)
from driftwork.operators.relational import join_hot_keys, estimate_task_count
from driftwork.operators.tracks import (
    CHUNK_SEGMENTS,
    TRACK_KEY,
    clock_time,
    regroup_into_chunks,
    uniform_elapsed_times,
    chunks_to_pieces,
)
from driftwork.sources.folders import materialize

# Candidate schedules allocate time in proportion to distance raised to these powers; 0 is uniform.
DISTANCE_POWERS = (0.0, 0.25, 0.5, 1.0)

# Relative and absolute tolerances for cost ties. The latter absorbs numerical noise near zero.
TIE_TOLERANCE = 1e-6
COST_EPSILON = 1e-20


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _distance(here: Column, there: Column) -> Column:
    return sqrt(_array_sum(zip_with(here, there, lambda a, b: squared(b - a))))


def select_best_timing(
    chunks: DataFrame, powers: Sequence[float] = DISTANCE_POWERS
) -> DataFrame:
    """Select each track's lowest-jerk candidate schedule, with its cost and that of candidate 0.

    Near ties resolve to the lowest index. Candidates with a zero-duration segment are excluded.
    """
    candidate_key = ["track_id", "candidate"]
    weights = transform("distances", lambda distance: F.pow(distance, "power"))
    weighted = (
        chunks.withColumn("distances", pairwise(col("positions"), _distance))
        .select("*", posexplode(lit(list(powers))).alias("candidate", "power"))
        .withColumn("weights", weights)
    )
    candidate_window = Window.partitionBy(*candidate_key)
    weight_stats = weighted.select(
        *candidate_key,
        "chunk",
        F.sum(_array_sum(col("weights"))).over(candidate_window).alias("total"),
        F.min(array_min("weights")).over(candidate_window).alias("lightest"),
    )
    valid_candidates = weighted.join(
        weight_stats.filter(col("lightest") > 0), [*candidate_key, "chunk"]
    )
    durations = transform("weights", lambda w: col("track.duration") * w / col("total"))
    costs = (
        jerk_cost(
            solve_chunks(valid_candidates, durations, candidate_key), by=["candidate"]
        )
        .groupBy("track_id")
        .agg(
            F.min("cost").alias("least"),
            sort_array(collect_list(struct("candidate", "cost"))).alias("tried"),
        )
    )
    tie_threshold = col("least") * (1 + TIE_TOLERANCE) + COST_EPSILON
    best_candidates = F.filter(
        "tried", lambda candidate: candidate["cost"] <= tie_threshold
    )
    return costs.withColumn("best", get(best_candidates, 0)).select(
        "track_id", "best.*", col("tried")[0]["cost"].alias("even_cost")
    )


def _durations() -> Column:
    return gaps_between(col("elapsed"))


def _optimize_inner_times(
    chunks: DataFrame, boundary_states: Column, other_chunks_cost: Column
) -> DataFrame:
    """Optimize the interior waypoint times of each chunk."""
    mean_duration = col("track.duration") / (col("track.points") - 1)
    elapsed = smoother_times(
        "elapsed",
        flatten("positions"),
        boundary_states,
        other_chunks_cost,
        mean_duration,
    )
    # Chunks of the same shape are optimized as one array, so minimize the shapes per partition.
    partition_cols = size("elapsed"), "track.dims", "track_id", "chunk"
    partitioned = chunks.repartitionByRange(
        estimate_task_count(chunks), *partition_cols
    )
    return materialize(partitioned.withColumn("elapsed", elapsed))


def _run_optimization_pass(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the optimized chunks and the keys of tracks that improved by over `MIN_IMPROVEMENT`.

    Times and states at chunk boundaries are held fixed, which makes the chunks independent.
    """
    cost = smoothest_cost(_durations(), flatten("positions"), "ends")
    chunks_with_cost = materialize(
        with_boundary_states(chunks, _durations()).withColumn("cost", cost)
    )
    track_costs = chunks_with_cost.groupBy(*TRACK_KEY).agg(F.sum("cost").alias("total"))
    other_chunks_cost = col("total") - col("cost")
    optimized = _optimize_inner_times(
        join_hot_keys(chunks_with_cost, track_costs, TRACK_KEY),
        col("ends"),
        other_chunks_cost,
    )
    has_improved = F.sum("after") < F.sum("cost") * (1 - MIN_IMPROVEMENT)
    improvement_flags = (
        optimized.withColumn("after", cost)
        .groupBy(*TRACK_KEY)
        .agg(has_improved.alias("gains"))
    )
    return optimized, materialize(improvement_flags.filter("gains").select(*TRACK_KEY))


def optimize_timing(
    chunks: DataFrame, chunk_segments: int = CHUNK_SEGMENTS
) -> DataFrame:
    """Return the chunks with interior times optimized to a local minimum of each track's jerk.

    Single-chunk tracks converge in one pass. Longer tracks are optimized iteratively, shifting the
    chunk boundaries by half a chunk each pass, until neither chunking yields a relative cost
    reduction above `MIN_IMPROVEMENT`. Converged tracks are excluded from later passes.
    """
    converged = [
        _optimize_inner_times(
            chunks.filter("NOT cut"), col("track.end_states"), lit(0.0)
        )
    ]
    active_chunks = chunks.filter("cut")
    prev_improved_tracks = active_chunks.select(*TRACK_KEY)
    for iteration in count(1):
        if active_chunks.isEmpty():
            return reduce(
                DataFrame.union, (df.select(*chunks.columns) for df in converged)
            )
        optimized, improved_tracks = _run_optimization_pass(active_chunks)
        active_tracks = improved_tracks.union(prev_improved_tracks).distinct()
        prev_improved_tracks = improved_tracks
        converged.append(
            join_hot_keys(optimized, active_tracks, TRACK_KEY, "left_anti")
        )
        pieces = chunks_to_pieces(
            join_hot_keys(optimized, active_tracks, TRACK_KEY, "left_semi")
        )
        active_chunks = regroup_into_chunks(
            pieces, chunk_segments, iteration % 2 * chunk_segments // 2
        )


def fit_curves(chunks: DataFrame) -> DataFrame:
    """Fit curves through the chunks at their elapsed times, for use by the `curves` operators."""
    return solve_chunks(chunks, _durations())


def _clock_times() -> Column:
    return zip_with("times", "elapsed", clock_time)


def passage_times(chunks: DataFrame) -> DataFrame:
    """Return one row per waypoint with its `seq`, time `t` and `pos`."""
    waypoints = inline(arrays_zip("seqs", _clock_times(), "positions")).alias(
        "seq", "t", "pos"
    )
    return chunks_to_pieces(chunks).select("track_id", waypoints)


def smoothing_report(optimized: DataFrame) -> DataFrame:
    """Return one row per track with its initial and optimized cost and arrays of times and samples.

    Partial results are computed per chunk and merged in one aggregation. This format suits tracks
    that fit in a row; `passage_times` and `resample_tracks` return the same data in long format.
    """
    uniform_durations = bind(uniform_elapsed_times(), gaps_between)
    positions = flatten("positions")
    final_sample = curves.final_sample()
    first, last = curves.sample_range(lit(0), size("seqs") - 1, final_sample)
    sample_indices = coalesce(ascending_sequence(first, last), array())
    sample_times = transform(
        sample_indices, lambda index: col("track.duration") * (index / final_sample)
    )
    # Skip a chunk's first time when it duplicates the previous chunk's last.
    times = F.slice(_clock_times(), 1 + (col("chunk") > 0).cast("int"), size("times"))
    chunk_results = with_boundary_states(
        with_boundary_states(optimized, _durations()),
        uniform_durations,
        name="even_ends",
    ).select(
        "track_id",
        "chunk",
        smoothest_cost(uniform_durations, positions, "even_ends").alias("even_cost"),
        smoothest_cost(_durations(), positions, "ends").alias("cost"),
        times.alias("times"),
        smoothest_positions("elapsed", positions, "ends", sample_times).alias(
            "samples"
        ),
    )
    return chunk_results.groupBy("track_id").agg(
        *(F.sum(name).alias(name) for name in ("even_cost", "cost")),
        *(concat_in_order("chunk", name).alias(name) for name in ("times", "samples")),
    )
