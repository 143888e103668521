"""Minimum-jerk splines for timed tracks: waypoint states, polynomials, cost and resampling.

Only the linear solve for each chunk runs in Python; the rest uses Spark expressions. A long track's
chunks are first condensed to reduced systems (links), solved together for exact boundary states.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    when,
)

from driftwork.functions import quintic, splines
from driftwork.functions.nesting import concat_in_order, pairwise
from driftwork.functions.numbers import ascending_sequence, floor_div
from driftwork.operators.moves import segment_peaks
from driftwork.operators.relational import expand_range
from driftwork.operators.tracks import (
    TIMED,
    TRACK_KEY,
    Tracks,
    clock_time,
    owned_point_count,
    track_chunks,
)
from driftwork.sources.folders import materialize


def gaps_between(times: Column) -> Column:
    """Return the durations between consecutive times."""
    return pairwise(times, lambda t, next_t: next_t - t)


def _link_ends(
    links: DataFrame, keys: Sequence[str], max_chunk: int, links_per_chain: int
) -> DataFrame:
    """Solve each link's boundary states (`ends`) from its track's, for chunks 0 to `max_chunk`.

    Links are grouped into chains. If a track has several, each is condensed and solved recursively.
    """
    chains = links.groupBy(
        *keys, floor_div(col("chunk"), links_per_chain).alias("chunk")
    ).agg(
        concat_in_order("chunk", "link").alias("links"),
        F.count("*").cast("int").alias("size"),
        any_value("ends").alias("ends"),
    )
    if max_chunk >= links_per_chain:
        chains = materialize(chains)
        parent_links = chains.withColumn("link", splines.chain_link("links", "ends"))
        parent_ends = _link_ends(
            parent_links, keys, max_chunk // links_per_chain, links_per_chain
        )
        chains = chains.drop("ends").join(parent_ends, [*keys, "chunk"])
    link_index, width = col("place"), size("ends")
    return (
        chains.withColumn("states", splines.chain_states("links", "ends"))
        .withColumn("place", explode(sequence(lit(0), col("size") - 1)))
        .select(
            *keys,
            (col("chunk") * links_per_chain + link_index).alias("chunk"),
            F.slice("states", link_index * shiftright(width, 1) + 1, width).alias(
                "ends"
            ),
        )
    )


def with_boundary_states(
    chunks: DataFrame,
    durations: Column,
    keys: Sequence[str] = TRACK_KEY,
    name: str = "ends",
) -> DataFrame:
    """Add the full spline's velocity and acceleration at each chunk's first and last point."""
    end_states = col("track.end_states")
    split_chunks = chunks.filter("cut")
    if split_chunks.isEmpty():
        return chunks.withColumn(name, end_states)
    link = splines.chunk_link(durations, flatten("positions"), end_states).alias("link")
    num_points = size("seqs").alias("points")
    links = materialize(
        split_chunks.select(*keys, "chunk", num_points, link, end_states.alias("ends"))
    )
    boundary_states = _link_ends(
        links, keys, *links.agg(F.max("chunk"), F.max("points")).first()
    )
    constrained = split_chunks.join(
        boundary_states.withColumnRenamed("ends", name), [*keys, "chunk"]
    )
    return (
        chunks.filter("NOT cut").withColumn(name, end_states).unionByName(constrained)
    )


def solve_chunks(
    chunks: DataFrame, durations: Column, keys: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Add segment `durations` and the corresponding minimum-jerk `states` to each chunk."""
    constrained = with_boundary_states(
        chunks.withColumn("durations", durations), col("durations"), keys
    )
    states = splines.smoothest_states("durations", flatten("positions"), "ends")
    return constrained.withColumn("states", states)


def fit_curves(tracks: Tracks) -> DataFrame:
    """Fit splines to timed tracks, returning the solved chunks other operators take as `curves`."""
    return solve_chunks(track_chunks(tracks, TIMED), gaps_between(col("times")))


def _explode_coordinates(curves: DataFrame, stop: Column) -> DataFrame:
    """Explode each chunk into one row per `index` below `stop` and coordinate `dim`."""
    indexes = explode(ascending_sequence(lit(0), stop - 1))
    dims = explode(sequence(lit(0), col("track.dims") - 1))
    t = clock_time(get("times", "index"), get("elapsed", "index"))
    exploded = curves.withColumn("index", indexes).withColumn("dim", dims)
    return exploded.withColumns({"seq": get("seqs", "index"), "t": t})


def _state_at(index: Column) -> list[Column]:
    """Return position, velocity and acceleration for the row's coordinate at `index` in its chunk."""
    dims = col("track.dims")
    velocity_index = 2 * index * dims + col("dim")
    position = get(get("positions", index), "dim")
    return [
        position,
        get("states", velocity_index),
        get("states", velocity_index + dims),
    ]


def waypoint_states(curves: DataFrame) -> DataFrame:
    """Return position, velocity and acceleration by track, waypoint and coordinate."""
    state_cols = "position", "velocity", "acceleration"
    return (
        _explode_coordinates(curves, owned_point_count())
        .withColumns(dict(zip(state_cols, _state_at(col("index")), strict=True)))
        .select("track_id", "seq", "dim", "t", *state_cols)
    )


def _explode_segments(curves: DataFrame) -> DataFrame:
    """Explode each chunk into one row per segment and coordinate, with both endpoint states."""
    index = col("index")
    end_states = dict(
        zip(quintic.END_STATES, _state_at(index) + _state_at(index + 1), strict=True)
    )
    return _explode_coordinates(curves, size("durations")).withColumns(
        {**end_states, "duration": get("durations", index)}
    )


def track_segments(curves: DataFrame) -> DataFrame:
    """Return the polynomial for each segment and coordinate, as a function of time since `t`."""
    segments = _explode_segments(curves).withColumns(quintic.coefficients())
    return segments.select(
        "track_id", "seq", "dim", "t", "duration", *quintic.COEFFICIENTS
    )


def jerk_cost(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each track's squared jerk, integrated over time and summed over coordinates."""
    track_attrs = (
        F.max(f"track.{name}").alias(name)
        for name in ("device_id", "points", "duration")
    )
    cost = F.sum(quintic.integrated_squared_jerk()).alias("cost")
    return _explode_segments(curves).groupBy("track_id", *by).agg(*track_attrs, cost)


def track_peaks(curves: DataFrame) -> DataFrame:
    """Compute the peak absolute velocity, acceleration and jerk per track and coordinate."""
    keys = ["track_id", "device_id", "dim"]
    segments = _explode_segments(curves).withColumns(
        {**quintic.coefficients(), "device_id": col("track.device_id")}
    )
    peaks = segment_peaks(
        segments.select(*keys, "duration", *quintic.COEFFICIENTS), keys
    )
    return peaks.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in peaks.columns if c not in keys)
    )


def roughest_tracks(costs: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` tracks per device by root mean square jerk.

    Spark applies the rank limit in each task before the shuffle, so a hot device causes no skew.
    """
    window = Window.partitionBy("device_id").orderBy(desc("rms_jerk"), "track_id")
    return (
        costs.withColumn("rms_jerk", sqrt(col("cost") / col("duration")))
        .select(
            "device_id",
            row_number().over(window).alias("place"),
            "track_id",
            "rms_jerk",
        )
        .filter(col("place") <= top_k)
    )


def final_sample(samples: int | None = None) -> Column:
    """Return the index of a track's last sample. `samples` defaults to one per time step."""
    count = floor("track.duration") if samples is None else lit(samples).cast("long")
    return greatest(count, lit(2)) - 1


def sample_range(
    start_index: Column, end_index: Column, max_sample: Column
) -> tuple[Column, Column]:
    """Return the first and last sample numbers between two waypoint indexes of a chunk."""

    def first_sample_from(index: Column) -> Column:
        return least(
            ceil(get("elapsed", index) / col("track.duration") * max_sample), max_sample
        )

    is_track_end = col("start") + end_index == col("track.points") - 1
    return first_sample_from(start_index), when(is_track_end, max_sample).otherwise(
        first_sample_from(end_index) - 1
    )


def resample_tracks(curves: DataFrame, samples: int | None = None) -> DataFrame:
    """Resample tracks at `samples` evenly spaced times (default: one per time step), ends included.

    Each segment computes its own range of sample numbers, which avoids a range join.
    """
    first_t = col("first_t")
    last_t = col("last_t")
    index = col("index")
    max_sample = col("final")
    sample_no = col("sample_no")
    first_sample, last_sample = sample_range(index, index + 1, max_sample)
    segments = (
        _explode_segments(curves)
        .withColumns({**quintic.coefficients(), "final": final_sample(samples)})
        .withColumns(
            {"first": first_sample, "last": last_sample, "since": get("elapsed", index)}
        )
        .select("*", "track.first_t", "track.last_t")
    )
    elapsed = (last_t - first_t) * (sample_no / max_sample)
    position = quintic.evaluate_polynomial(quintic.derivative(), elapsed - col("since"))
    expanded = expand_range(
        segments, ["track_id", "seq"], col("first"), col("last"), "sample_no"
    )
    return expanded.select(
        "track_id",
        "sample_no",
        "dim",
        when(sample_no == max_sample, last_t).otherwise(first_t + elapsed).alias("t"),
        position.alias("position"),
    )
