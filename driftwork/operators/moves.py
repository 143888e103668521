"""Fit, sample and find the peaks of minimum-jerk trajectories for single-axis move commands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from driftwork.functions import quintic
from driftwork.functions.numbers import is_finite, squared
from driftwork.operators.relational import computed_once, expand_range

# The slope is zero at a peak, so 24 bisection steps in time give its value to about 14 digits.
BISECTION_ITERATIONS = 24


def _get_valid_commands(
    moves: DataFrame, required_cols: Sequence[str], condition: Column
) -> DataFrame:
    for name in required_cols:
        condition &= is_finite(name)
    return moves.filter(condition).dropDuplicates(["move_id"])


def fit_segments(moves: DataFrame) -> DataFrame:
    """Deduplicate valid segment commands and add the coefficients `c0` to `c5` and `cost`."""
    segments = _get_valid_commands(
        moves, [*quintic.END_STATES, "duration"], col("duration") > 0
    )
    return segments.withColumns(
        {**quintic.coefficients(), "cost": quintic.integrated_squared_jerk()}
    )


def _expand_interior_samples(moves: DataFrame, steps: Column) -> DataFrame:
    """Expand each move to one row per `sample_no` strictly between 0 and `steps`."""
    moves_with_steps = moves.withColumn("steps", greatest(steps, lit(0)))
    return expand_range(
        moves_with_steps, ["move_id"], lit(1), col("steps") - 1, "sample_no"
    )


def sample_segments(segments: DataFrame) -> DataFrame:
    """Sample position, velocity, acceleration and jerk at each fitted segment's frequency."""
    valid_segments = segments.filter(is_finite("frequency") & (col("frequency") > 0))
    kinematic_cols = (
        quintic.evaluate_polynomial(quintic.derivative(order), col("t")).alias(name)
        for order, name in enumerate(("position", "velocity", "acceleration", "jerk"))
    )
    return (
        _expand_interior_samples(
            valid_segments, floor(col("duration") * col("frequency")) + 1
        )
        .withColumn("t", col("duration") * col("sample_no") / col("steps"))
        .select("move_id", "sample_no", "t", *kinematic_cols)
    )


def move_duration(start: Column, target: Column, mean_velocity: Column) -> Column:
    """Return the seconds to reach `target`: negative if moving away, null at zero velocity."""
    return try_divide(target - start, mean_velocity)


def ease_moves(moves: DataFrame) -> DataFrame:
    """Sample position and velocity along each set-point command's rest-to-rest trajectory."""
    start = col("x0")
    target = col("x1")
    frequency = col("frequency")
    commands = _get_valid_commands(
        moves, ["x0", "x1", "mean_velocity", "frequency"], frequency > 0
    )
    steps = floor(move_duration(start, target, col("mean_velocity")) * frequency)

    progress = col("sample_no") / col("steps")
    position = start + (target - start) * progress * squared(progress) * (
        10 + progress * (6 * progress - 15)
    )
    clamped_position = greatest(
        least(position, greatest(start, target)), least(start, target)
    )
    velocity = (
        30
        * (target - start)
        * squared(progress * (1 - progress))
        * frequency
        / col("steps")
    )
    return _expand_interior_samples(commands, steps).select(
        "move_id",
        "sample_no",
        (col("sample_no") / frequency).alias("t"),
        clamped_position.alias("position"),
        velocity.alias("velocity"),
    )


def _clamp_to_duration(t: Column) -> Column:
    return least(greatest(t, lit(0.0)), "duration")


def _find_sign_change(
    polynomial: quintic.Polynomial, lower: Column, upper: Column
) -> Column:
    """Bisect for the sign change, if any, of a polynomial that is monotonic on [lower, upper]."""

    def bisect_step(t: Column, iteration: Column) -> Column:
        midpoint = t + (upper - lower) * F.pow(0.5, iteration)
        same_sign = (
            quintic.evaluate_polynomial(polynomial, midpoint)
            * quintic.evaluate_polynomial(polynomial, lower)
            > 0
        )
        return when(same_sign, midpoint).otherwise(t)

    return aggregate(sequence(lit(1), lit(BISECTION_ITERATIONS)), lower, bisect_step)


def segment_peaks(
    segments: DataFrame, keep_cols: Sequence[str] = ("move_id", "device_id")
) -> DataFrame:
    """Compute the peak absolute speed, acceleration and jerk of fitted segments without sampling.

    Each peak lies at an endpoint or a root of the next derivative. Jerk is quadratic, and its two
    roots split the move into three intervals, each with at most one root of the acceleration.
    """
    constant, linear, quadratic = quintic.derivative(3)
    sqrt_discriminant = sqrt(
        greatest(squared(linear) - 4 * quadratic * constant, lit(0.0))
    )
    # This form of the quadratic formula is numerically stable when the quadratic term is near zero.
    q = (
        -(linear + when(linear < 0, -sqrt_discriminant).otherwise(sqrt_discriminant))
        / 2
    )
    jerk_roots = [
        _clamp_to_duration(try_divide(a, b))
        for a, b in pairwise([constant, q, quadratic])
    ]
    with_critical_points = computed_once(
        segments,
        early=least(*jerk_roots),
        late=greatest(*jerk_roots),
        vertex=_clamp_to_duration(try_divide(-linear, 2 * quadratic)),
    )

    bounds = [lit(0.0), col("early"), col("late"), col("duration")]
    acceleration_roots = [
        _find_sign_change(quintic.derivative(2), *interval)
        for interval in pairwise(bounds)
    ]

    def compute_peak(order: int, times: Sequence[Column]) -> Column:
        return greatest(
            *(
                F.abs(quintic.evaluate_polynomial(quintic.derivative(order), t))
                for t in times
            )
        )

    with_critical_points = computed_once(
        with_critical_points, coasting=array(*acceleration_roots)
    )
    return with_critical_points.select(
        *keep_cols,
        compute_peak(
            1, [*bounds, *(col("coasting")[i] for i in range(len(acceleration_roots)))]
        ).alias("peak_speed"),
        compute_peak(2, bounds).alias("peak_acceleration"),
        compute_peak(3, [bounds[0], bounds[-1], col("vertex")]).alias("peak_jerk"),
    )
