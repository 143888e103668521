"""Streaming jobs for series and tracks, whose points may be duplicated or arrive out of order.

A late point can belong at any position, so all points are kept in a stored table. Each micro-batch
recomputes only the affected data, reusing the operators of the batch jobs.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, when

from driftwork.operators import curves, levels, tracks
from driftwork.operators.bands import Band
from driftwork.operators.levels import BLOCK_KEY, SERIES_KEY
from driftwork.operators.relational import join_hot_keys
from driftwork.operators.tracks import TRACK_KEY
from driftwork.sources.folders import materialize
from driftwork.sources.stored import Layout
from driftwork.sources.tables import SCHEMAS
from driftwork.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamJob

# Target number of points per block. A single new point causes its whole block to be recomputed.
STREAM_BLOCK_POINTS = 4096

# Rebuild a series' blocks when the ideal width for its point spacing differs from the current
# width by at least this factor.
REFIT_FACTOR = 16

BLOCKS_SCHEMA = """
    bundle_id bigint, series_no int, block bigint, points bigint, last_pos bigint, last_rise double,
    min_rise double, max_rise double"""
LEVELS_SCHEMA = """
    bundle_id bigint, series_no int, points bigint, last_pos bigint, level double, min_level double,
    max_level double, flagged boolean, first_pos bigint, width bigint"""
TRACK_COSTS_SCHEMA = "track_id bigint, points bigint, status string, cost double"

SERIES_LAYOUT = Layout(bucket_by=SERIES_KEY, sort_by=SERIES_KEY)
BLOCK_LAYOUT = Layout(bucket_by=SERIES_KEY, sort_by=BLOCK_KEY)
POSITION_LAYOUT = Layout(bucket_by=SERIES_KEY, sort_by=[*SERIES_KEY, "pos"])
TRACK_LAYOUT = Layout(bucket_by=TRACK_KEY, sort_by=TRACK_KEY)


def _compute_block_widths(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return `first_pos` and block `width` per affected series, marking new widths as `refitted`."""
    pos = col("pos")
    incoming_stats_df = incoming_df.withColumns(
        {"points": lit(1), "first_pos": pos, "last_pos": pos}
    )
    spacing = (F.max("last_pos").cast("double") - F.min("first_pos")) / F.sum("points")
    width_bits = least(
        floor(log2(greatest(spacing, lit(1)) * STREAM_BLOCK_POINTS)), lit(62)
    )
    within_tolerance = (
        F.abs(width_bits - log2(F.max("width"))) < math.log2(REFIT_FACTOR)
    ).eqNullSafe(True)
    return (
        incoming_stats_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("first_pos").alias("first_pos"),
            when(within_tolerance, F.max("width"))
            .otherwise(F.pow(2.0, width_bits).cast("long"))
            .alias("width"),
            (~within_tolerance).alias("refitted"),
        )
    )


def _get_affected_points(
    incoming_df: DataFrame, existing_df: DataFrame, widths_df: DataFrame
) -> DataFrame:
    """Return all points in blocks that received new points, and all points of refitted series."""

    def assign_blocks(points_df: DataFrame) -> DataFrame:
        block = col("pos").bitwiseAND(-col("width"))
        return join_hot_keys(points_df, widths_df, SERIES_KEY).withColumn(
            "block", block
        )

    start_pos = when(col("refitted"), col("first_pos")).otherwise(col("block"))
    affected_blocks_df = materialize(
        assign_blocks(incoming_df)
        .select(*BLOCK_KEY, start_pos.alias("since"))
        .distinct()
    )
    recent_df = existing_df.filter(
        col("pos") >= affected_blocks_df.agg(F.min("since")).first()[0]
    )
    joined_df = join_hot_keys(
        assign_blocks(recent_df.unionByName(incoming_df)),
        affected_blocks_df,
        BLOCK_KEY,
        "left",
    )
    return joined_df.filter("refitted OR since IS NOT NULL").select(
        *BLOCK_KEY, "pos", "delta"
    )


def stream_series_levels(
    spark: SparkSession,
    tables: str,
    *,
    low: float = 0.05,
    high: float = 0.95,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each series' level as increments arrive, and flag series currently outside the band."""
    job = StreamJob(spark, tables, store, "series_levels", pace)
    steps_table = job.table("steps", SCHEMAS["series_steps"], layout=POSITION_LAYOUT)
    blocks_table = job.table("blocks", BLOCKS_SCHEMA, BLOCK_KEY, BLOCK_LAYOUT)
    series_table = job.table("series", LEVELS_SCHEMA, SERIES_KEY, SERIES_LAYOUT)
    is_outside_band = Band(low, high).is_outside(levels.rescaled_level())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = steps_table.write(levels.filter_valid_steps(batch_df), batch_id)
        widths_df = materialize(
            _compute_block_widths(
                incoming_df, series_table.lookup(incoming_df, SERIES_KEY, batch_id)
            )
        )
        affected_df = _get_affected_points(
            incoming_df, steps_table.lookup(widths_df, SERIES_KEY, batch_id), widths_df
        )
        updated_blocks_df = materialize(
            levels.summarize_blocks(affected_df)
        ).withColumn("_removed", lit(False))
        other_blocks_df = blocks_table.lookup(widths_df, SERIES_KEY, batch_id).join(
            updated_blocks_df, BLOCK_KEY, "left_anti"
        )
        other_blocks_df = join_hot_keys(
            other_blocks_df,
            widths_df.selectExpr(*SERIES_KEY, "refitted AS _removed"),
            SERIES_KEY,
        )
        blocks_table.write(
            updated_blocks_df.unionByName(other_blocks_df.filter("_removed")), batch_id
        )
        levels_df = levels.current_levels(
            updated_blocks_df.unionByName(other_blocks_df.filter("NOT _removed"))
        )
        series_table.write(
            levels_df.join(widths_df, SERIES_KEY).withColumn(
                "flagged", is_outside_band
            ),
            batch_id,
        )

    job.run(job.source("series_steps"), process_batch)
    return series_table.read().drop("first_pos", "width")


def stream_track_costs(
    spark: SparkSession,
    tables: str,
    *,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each track's status and jerk cost. A late point can make a track valid or invalid."""
    job = StreamJob(spark, tables, store, "track_costs", pace)
    points_table = job.table("points", SCHEMAS["track_points"], layout=TRACK_LAYOUT)
    costs_table = job.table("costs", TRACK_COSTS_SCHEMA, TRACK_KEY, TRACK_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = points_table.write(batch_df, batch_id)
        existing_df = points_table.lookup(incoming_df, TRACK_KEY, batch_id)
        affected_tracks = tracks.assemble_tracks(
            existing_df.unionByName(incoming_df)
        ).materialized()
        costs_df = curves.jerk_cost(curves.fit_curves(affected_tracks)).select(
            "track_id", "cost"
        )
        costs_table.write(
            tracks.validate_tracks(affected_tracks).join(costs_df, "track_id", "left"),
            batch_id,
        )

    job.run(job.source("track_points"), process_batch)
    return costs_table.read()
