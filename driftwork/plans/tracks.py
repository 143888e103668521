"""Jobs that fit minimum-jerk curves to move commands and waypoint tracks.

A track's *curve* passes through each waypoint at its specified time, matches the velocity and
acceleration at both endpoints, and minimizes integrated squared jerk. Invalid tracks and moves are
skipped without failing the job; `validate_tracks` reports why a track is invalid.
"""

from pyspark.sql import DataFrame, SparkSession

from driftwork.functions.quintic import COEFFICIENTS
from driftwork.operators import curves, moves, timing, tracks
from driftwork.sources.folders import materialize
from driftwork.sources.stored import publish
from driftwork.sources.tables import read_table


def _segments(spark: SparkSession, tables: str) -> DataFrame:
    return moves.fit_segments(read_table(spark, tables, "axis_moves"))


def _load_tracks(spark: SparkSession, tables: str) -> tracks.Tracks:
    return tracks.assemble_tracks(read_table(spark, tables, "track_points"))


def _fit_track_curves(spark: SparkSession, tables: str) -> DataFrame:
    return curves.fit_curves(_load_tracks(spark, tables))


def _load_untimed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(tracks.track_chunks(_load_tracks(spark, tables), tracks.UNTIMED))


def fit_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum-jerk polynomial coefficients and jerk cost for each segment command."""
    return _segments(spark, tables).select("move_id", *COEFFICIENTS, "cost")


def sample_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each segment command into position, velocity, acceleration and jerk samples."""
    return moves.sample_segments(_segments(spark, tables))


def segment_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each segment command's peak speed, acceleration and jerk, to check against limits."""
    return moves.segment_peaks(_segments(spark, tables))


def ease_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each set-point command into smooth rest-to-rest position and velocity samples."""
    return moves.ease_moves(read_table(spark, tables, "axis_moves"))


def validate_tracks(
    spark: SparkSession, tables: str, *, store: str | None = None
) -> DataFrame:
    """Classify tracks as timed, untimed or invalid, and quarantine the points of invalid tracks."""
    points = read_table(spark, tables, "track_points")
    statuses = materialize(tracks.validate_tracks(tracks.assemble_tracks(points)))
    publish(tracks.get_invalid_points(points, statuses), store, "unusable_track_points")
    return statuses


def waypoint_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fitted velocity and acceleration at each waypoint of every timed track."""
    return curves.waypoint_states(_fit_track_curves(spark, tables))


def track_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Split each timed track's curve into one polynomial per pair of consecutive waypoints."""
    return curves.track_segments(_fit_track_curves(spark, tables))


def jerk_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the minimum integrated squared jerk of each timed track."""
    return curves.jerk_cost(_fit_track_curves(spark, tables)).drop("device_id")


def track_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each timed track's peak speed, acceleration and jerk per axis, for limit checks."""
    return curves.track_peaks(_fit_track_curves(spark, tables))


def roughest_tracks(
    spark: SparkSession, tables: str, *, per_device: int = 5
) -> DataFrame:
    """Return the timed tracks with the highest root mean square jerk for each device."""
    return curves.roughest_tracks(
        curves.jerk_cost(_fit_track_curves(spark, tables)), per_device
    )


def resample_tracks(
    spark: SparkSession, tables: str, *, samples: int | None = None
) -> DataFrame:
    """Sample each timed track's curve uniformly: once per time step, or `samples` times."""
    return curves.resample_tracks(_fit_track_curves(spark, tables), samples)


def best_timing(spark: SparkSession, tables: str) -> DataFrame:
    """Select the lowest-jerk waypoint timing from four candidates for each untimed track."""
    return timing.select_best_timing(_load_untimed_chunks(spark, tables))


def time_waypoints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute minimum-jerk arrival times for the untimed tracks, one row per waypoint."""
    return timing.passage_times(
        timing.optimize_timing(_load_untimed_chunks(spark, tables))
    )


def resample_untimed_tracks(
    spark: SparkSession, tables: str, *, samples: int | None = None
) -> DataFrame:
    """Optimize each untimed track's timing and sample its curve in the `resample_tracks` format."""
    fitted_curves = timing.fit_curves(
        timing.optimize_timing(_load_untimed_chunks(spark, tables))
    )
    return curves.resample_tracks(fitted_curves, samples)


def smooth_untimed_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Optimize each untimed track's timing and sample its curve, returning one row per track."""
    return timing.smoothing_report(
        timing.optimize_timing(_load_untimed_chunks(spark, tables))
    )
