"""Validate waypoint tracks and split them into chunks of bounded size.

A *piece* holds consecutive points of one track in the arrays `seqs`, `times`, `elapsed` and
`positions`, with `start`, its offset in the track, and `track`, a struct of track-level metadata.
`elapsed` is relative to the track's first timestamp, and is evenly spaced for untimed tracks. A
*chunk* is a piece that overlaps the next by one point. Long tracks are never collected in one row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_repeat,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from driftwork.functions.nesting import pairwise, struct_of
from driftwork.functions.numbers import floor_div, is_finite
from driftwork.operators.blocks import (
    BLOCK_SIZE_FACTOR,
    find_skewed_groups,
    split_into_blocks,
)
from driftwork.operators.relational import join_hot_keys, drop_null_keys
from driftwork.sources.folders import materialize

TIMED, UNTIMED = "timed", "untimed"
TRACK_KEY = ["track_id"]
BLOCK_KEY = [*TRACK_KEY, "block"]
ARRAY_COLUMNS = ("seqs", "times", "elapsed", "positions")

# Maximum number of segments (intervals between waypoints) per chunk.
CHUNK_SEGMENTS = 8192


@dataclass(frozen=True)
class Tracks:
    """Blocks of `waypoints` with their `start` offset and `track` metadata.

    `short` holds single-block tracks. `long` holds the blocks of the remaining tracks, if any.
    """

    short: DataFrame
    long: DataFrame | None
    chunk_stretches: int

    def materialized(self) -> "Tracks":
        """Return the tracks materialized in scratch tables for reuse."""
        return Tracks(materialize(self.short), self.long, self.chunk_stretches)


def _collect_block_waypoints(points: DataFrame) -> DataFrame:
    """Collect each block's waypoints into a sorted, deduplicated array."""
    waypoint = struct("seq", "t", "pos", "vel", "acc", "device_id")
    collected = col("found")
    # collect_set may not remove duplicates that contain NaN.
    deduplicated = F.filter(
        collected,
        lambda point, i: ~point["seq"].eqNullSafe(get(collected, i - 1)["seq"]),
    )
    return (
        drop_null_keys(points, BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(sort_array(collect_set(waypoint)).alias("found"))
        .select(*BLOCK_KEY, deduplicated.alias("waypoints"))
    )


def _is_vector(values: Column, dims: Column) -> Column:
    return ((array_size(values) == dims) & forall(values, is_finite)).eqNullSafe(True)


def _compute_block_metadata(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute each block's `start` offset and `track` metadata with a window over block summaries."""
    waypoints = col("waypoints")
    times = col("waypoints.t")
    block_dims = array_size(waypoints[0]["pos"])
    times_increasing = forall(
        pairwise(times, lambda t, next_t: t < next_t), lambda increased: increased
    )
    summaries = blocks.select(
        *BLOCK_KEY,
        *passthrough_cols,
        size(waypoints).alias("size"),
        size(array_compact(times)).alias("with_time"),
        waypoints[0].alias("opening"),
        element_at(waypoints, -1).alias("closing"),
        forall("waypoints.pos", lambda pos: _is_vector(pos, block_dims)).alias(
            "placed"
        ),
        (forall(times, is_finite) & times_increasing).alias("rising"),
    )

    ordered_window = Window.partitionBy("track_id").orderBy("block")
    track_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_after_previous = coalesce(
        lag("closing.t").over(ordered_window) < col("opening.t"), lit(True)
    )
    windowed = summaries.withColumns(
        {
            "start": F.sum("size").over(ordered_window) - col("size"),
            "points": F.sum("size").over(track_window),
            "first": F.first("opening").over(track_window),
            "last": F.last("closing").over(track_window),
            "rising": col("rising") & starts_after_previous,
        }
    )

    first = col("first")
    last = col("last")
    point_count = col("points")
    dims = array_size(first["pos"])
    end_states = [
        endpoint[state] for endpoint in (first, last) for state in ("vel", "acc")
    ]
    has_valid_positions = col("placed") & _is_vector(
        col("opening.pos"), greatest(dims, lit(1))
    )
    has_bad_end_state = exists(
        array(*end_states), lambda state: state.isNotNull() & ~_is_vector(state, dims)
    )
    has_valid_duration = (
        is_finite(first["t"]) & is_finite(last["t"]) & (first["t"] < last["t"])
    )
    status = (
        when(point_count < 2, "too_short")
        .when(~bool_and(has_valid_positions).over(track_window), "bad_position")
        .when(has_bad_end_state, "bad_end_state")
        .when(bool_and("rising").over(track_window), TIMED)
        .when(
            has_valid_duration & (F.sum("with_time").over(track_window) == 2), UNTIMED
        )
        .otherwise("bad_time")
    )
    zero_vector = array_repeat(lit(0.0), dims)
    track = struct_of(
        status=status,
        points=point_count,
        dims=dims,
        device_id=first["device_id"],
        first_t=first["t"],
        last_t=last["t"],
        duration=last["t"] - first["t"],
        end_states=concat(*(coalesce(state, zero_vector) for state in end_states)),
    )
    return windowed.select(*BLOCK_KEY, *passthrough_cols, "start", track.alias("track"))


def assemble_tracks(points: DataFrame, chunk_segments: int = CHUNK_SEGMENTS) -> Tracks:
    """Sort and validate the waypoints. Runs an eager counting pass to detect long tracks.

    Short tracks need one shuffle. Long tracks are split into blocks based on the spacing of `seq`,
    and only the block summaries pass through a window.
    """
    block_rows = max(chunk_segments // BLOCK_SIZE_FACTOR, 1)
    skewed_tracks = find_skewed_groups(points, TRACK_KEY, "seq", block_rows)
    long_blocks = None
    if not skewed_tracks.isEmpty():
        blocks = _collect_block_waypoints(
            split_into_blocks(points, skewed_tracks, TRACK_KEY, "seq", block_rows)
        )
        long_blocks = materialize(
            blocks.join(_compute_block_metadata(blocks), BLOCK_KEY)
        )
        points = join_hot_keys(points, skewed_tracks, TRACK_KEY, "left_anti")
    short_blocks = _collect_block_waypoints(
        points.repartition(*TRACK_KEY).withColumn("block", lit(0).cast("long"))
    )
    return Tracks(
        _compute_block_metadata(short_blocks, "waypoints"), long_blocks, chunk_segments
    )


def validate_tracks(tracks: Tracks) -> DataFrame:
    """Return each track's `points` and `status`, plus `dims` and `duration` for valid tracks.

    The status is the first match among 'too_short', 'bad_position', 'bad_end_state', 'timed',
    'untimed' (only the endpoints have timestamps) and 'bad_time'.
    """
    is_valid = col("track.status").isin(TIMED, UNTIMED)
    metadata_cols = (
        when(is_valid, col("track")[name]).alias(name) for name in ("dims", "duration")
    )
    blocks = (
        tracks.short if tracks.long is None else tracks.short.unionByName(tracks.long)
    )
    first_blocks = blocks.filter(col("start") == 0)
    return first_blocks.select(
        "track_id", "track.points", "track.status", *metadata_cols
    )


def get_invalid_points(points: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the raw rows of tracks that are neither timed nor untimed, with their status."""
    invalid_tracks = validation_results.filter(~col("status").isin(TIMED, UNTIMED))
    return points.join(invalid_tracks.select("track_id", "status"), "track_id")


def uniform_elapsed_times() -> Column:
    """Return a piece's elapsed times, assuming all segments of its track have equal duration."""
    track = col("track")

    def elapsed_at(_: Column, index: Column) -> Column:
        return track["duration"] * ((col("start") + index) / (track["points"] - 1))

    return transform("seqs", elapsed_at)


def clock_time(given: Column, elapsed: Column) -> Column:
    """Return a point's `given` timestamp, falling back to the track's start time plus `elapsed`."""
    return coalesce(given, col("track.first_t") + elapsed)


def _pieces(blocks: DataFrame, status: str) -> DataFrame:
    observed_elapsed = transform("times", lambda t: t - col("track.first_t"))
    arrays = (
        "waypoints.seq AS seqs",
        "waypoints.t AS times",
        "waypoints.pos AS positions",
    )
    return (
        blocks.filter(col("track.status") == status)
        .selectExpr("track_id", "track", "start", *arrays)
        .withColumn(
            "elapsed", observed_elapsed if status == TIMED else uniform_elapsed_times()
        )
    )


def track_chunks(tracks: Tracks, status: str) -> DataFrame:
    """Return the numbered chunks of tracks with the given status. `cut` flags multi-chunk tracks."""
    single_chunk_cols = {"chunk": lit(0).cast("long"), "cut": lit(False)}
    short_chunks = _pieces(tracks.short, status).withColumns(single_chunk_cols)
    if tracks.long is None:
        return short_chunks
    return short_chunks.unionByName(
        regroup_into_chunks(_pieces(tracks.long, status), tracks.chunk_stretches)
    )


def regroup_into_chunks(
    pieces: DataFrame, chunk_segments: int, shift: int = 0
) -> DataFrame:
    """Regroup pieces into chunks and materialize the result. `shift` shortens the first chunk."""
    start = col("start")
    chunk_start = col("chunk") * chunk_segments - shift
    stop = start + size("seqs")
    last_segment = col("track.points") - 2
    overlapping_chunks = sequence(
        floor_div(greatest(start - 1, lit(0)) + shift, chunk_segments),
        floor_div(least(stop - 1, last_segment) + shift, chunk_segments),
    )
    slice_start = greatest(start, chunk_start)
    offset = slice_start - start + 1
    length = least(stop, chunk_start + chunk_segments + 1) - slice_start
    part = struct_of(
        start=slice_start,
        **{
            name: F.slice(name, offset.cast("int"), length.cast("int"))
            for name in ARRAY_COLUMNS
        },
    )
    return materialize(
        pieces.withColumn("chunk", explode(overlapping_chunks))
        .groupBy("track_id", "chunk")
        .agg(
            any_value("track").alias("track"),
            F.min(slice_start).alias("start"),
            sort_array(collect_list(part)).alias("parts"),
        )
        .withColumns({name: flatten(f"parts.{name}") for name in ARRAY_COLUMNS})
        .withColumn("cut", last_segment + shift >= chunk_segments)
        .drop("parts")
    )


def owned_point_count() -> Column:
    """Count a chunk's points, excluding the one shared with the next chunk."""
    has_next_chunk = col("start") + size("seqs") < col("track.points")
    return size("seqs") - has_next_chunk.cast("int")


def chunks_to_pieces(chunks: DataFrame) -> DataFrame:
    """Convert chunks back into non-overlapping pieces."""
    arrays = (
        F.slice(name, 1, owned_point_count()).alias(name) for name in ARRAY_COLUMNS
    )
    return chunks.select("track_id", "track", "start", *arrays)
