"""Local optimization of a chunk's waypoint times to minimize jerk.

The optimizer takes damped Gauss-Newton steps (Marquardt, 1963) jointly in the times and states,
which, like the spline fit, gives a block-tridiagonal system. There is no iteration limit: it stops
when the gradient is within `TOLERANCE`. It stops on a stalled cost only when the curve is so smooth
that rounding error dominates the gradient.
"""

from collections import deque
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from driftwork.functions.splines import (
    DURATION_POWERS,
    best_boundaries,
    solve_knots_least_squares,
    solve_inner_knots,
    jerk_modes,
    stack_rows,
    iter_stack_indices,
)

# The times have converged once lengthening any segment by 1%, at the expense of the others, changes
# the track's cost by at most this many percent.
TOLERANCE = 1e-3

# The cost has stalled if this many consecutive steps together reduce it by less than this fraction.
# The window is long enough to try every step size that double precision can resolve.
MAX_ITERATIONS = 32
MIN_IMPROVEMENT = 1e-4

# When consecutive waypoints share a position, the cost keeps falling as the segment between them
# shrinks to zero, which makes the curve ill-conditioned. Below this fraction of the mean duration,
# a segment therefore shrinks only while each 1% saves at least this many percent of the cost.
SHORT_SEGMENT_THRESHOLD = 0.05
SHORT_SEGMENT_PENALTY = 0.007

# Normal equations keep a few correct digits up to about this condition number.
MAX_CONDITION_NUMBER = 1e13


class Chunks(NamedTuple):
    """Stacked chunks, each with its track's remaining cost (`rest`) and mean segment duration."""

    positions: np.ndarray
    ends: np.ndarray
    rest: np.ndarray
    mean_gap: np.ndarray

    def pick(self, indices: np.ndarray) -> "Chunks":
        """Select the chunks at `indices`."""
        return Chunks(*(field[:, indices] for field in self))


class _Trial(NamedTuple):
    """Candidate times and their curve. `value` is the objective: log(track cost) + penalty."""

    times: np.ndarray
    jerks: np.ndarray
    easing: np.ndarray
    squeeze: np.ndarray
    cost: np.ndarray
    value: np.ndarray
    gradient: np.ndarray


def _evaluate_trial(times: np.ndarray, chunks: Chunks) -> _Trial:
    """Evaluate candidate times. `easing` and `gradient` are derivatives w.r.t. the log durations.

    The states are optimal, so their dependence on the times adds nothing to the gradient.
    """
    durations = np.diff(times, axis=0)
    modes = jerk_modes(durations)
    boundaries = best_boundaries(durations, chunks.positions, chunks.ends)
    jerks = modes @ boundaries
    jerk_derivs = (modes * -(DURATION_POWERS + 0.5)) @ boundaries
    cost = chunks.rest + (jerks * jerks).sum(axis=(0, 2, 3))
    log_shortfall = np.log(
        np.maximum(SHORT_SEGMENT_THRESHOLD * chunks.mean_gap / durations, 1)
    )
    objective = np.log(cost) + SHORT_SEGMENT_PENALTY * np.log(
        np.cosh(log_shortfall)
    ).sum(axis=0)
    raw_gradient = 2 * (jerks * jerk_derivs).sum(
        axis=(2, 3)
    ) / cost - SHORT_SEGMENT_PENALTY * np.tanh(log_shortfall)
    gradient = raw_gradient - durations * raw_gradient.sum(axis=0) / durations.sum(
        axis=0
    )
    return _Trial(times, jerks, jerk_derivs, log_shortfall, cost, objective, gradient)


def _residuals(trial: _Trial, damping: np.ndarray) -> np.ndarray:
    """Linearize each segment's jerk and regularization residuals in its knot times and states."""
    durations = np.diff(trial.times, axis=0)
    dims = trial.jerks.shape[-1]
    state_jac = np.kron(jerk_modes(durations)[..., :4], np.eye(dims))
    time_jac = (trial.easing / durations[..., None, None]).reshape(
        *durations.shape, -1, 1
    )
    start_jac, end_jac = np.split(state_jac, 2, axis=-1)
    jerks = trial.jerks.reshape(time_jac.shape)
    model = np.concatenate([-time_jac, start_jac, time_jac, end_jac, jerks], axis=-1)
    model *= np.sqrt(2 / trial.cost[..., None, None])

    weight = np.sqrt(
        damping
        + SHORT_SEGMENT_PENALTY * (trial.squeeze > 0) / np.cosh(trial.squeeze) ** 2
    )
    regularizer = np.zeros_like(model[..., 0, :])
    regularizer[..., 0], regularizer[..., 1 + 2 * dims] = (
        -weight / durations,
        weight / durations,
    )
    regularizer[..., -1] = -SHORT_SEGMENT_PENALTY * np.tanh(trial.squeeze) / weight
    return np.concatenate([model, regularizer[..., None, :]], axis=-2)


def _compute_damped_step(trial: _Trial, damping: np.ndarray) -> np.ndarray:
    """Compute the damped Gauss-Newton step as a relative change in each duration.

    Long, smooth chunks are solved by QR, as rounding error would dominate their normal equations.
    """
    durations = np.diff(trial.times, axis=0)
    residuals = _residuals(trial, damping)
    max_curvature = (trial.easing**2).sum(axis=(2, 3)).max(axis=0) / trial.cost[0]
    ill_conditioned = (
        len(durations) ** 2 * max_curvature / damping > MAX_CONDITION_NUMBER
    )
    shifts = np.empty_like(durations[1:])
    if ill_conditioned.any():
        shifts[:, ill_conditioned] = solve_knots_least_squares(
            residuals[:, ill_conditioned]
        )[..., 0, 0]
        residuals = residuals[:, ~ill_conditioned]
    shifts[:, ~ill_conditioned] = solve_inner_knots(residuals[..., :-1].mT @ residuals)[
        ..., 0, 0
    ]
    step = np.diff(shifts, axis=0, prepend=0, append=0) / durations
    return step / np.maximum(np.abs(step).max(axis=0), 1)


def _rescale_durations(times: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Scale durations by `exp(step)` so they stay positive, then refit to the same time span."""
    elapsed = (np.diff(times, axis=0) * np.exp(step)).cumsum(axis=0)
    inner_times = times[0] + (times[-1] - times[0]) * (elapsed[:-1] / elapsed[-1])
    return np.concatenate([times[:1], inner_times, times[-1:]])


def optimize_chunk_times(times: np.ndarray, chunks: Chunks) -> np.ndarray:
    """Optimize each chunk's inner times separately, taking only steps that lower its objective."""
    best = _evaluate_trial(times.copy(), chunks)
    damping = np.full(times.shape[1], 10 / len(times))
    history = deque([np.inf], MAX_ITERATIONS)
    while True:
        improving = history[0] - best.value[0] > MIN_IMPROVEMENT
        active = np.flatnonzero(
            improving & (np.abs(best.gradient).max(axis=0) > TOLERANCE)
        )
        if not active.size:
            return best.times
        history.append(best.value[0].copy())
        current = _Trial(*(field[:, active] for field in best))
        step = _compute_damped_step(current, damping[active])
        trial = _evaluate_trial(
            _rescale_durations(current.times, step), chunks.pick(active)
        )
        gain = (current.value - trial.value)[0]
        gain_ratio = gain / np.abs((current.gradient * step).sum(axis=0) / 2)
        damping[active] *= np.where(
            gain > 0, np.maximum(1 - (2 * gain_ratio - 1) ** 3, 0.2), 4
        )
        for best_field, trial_field in zip(best, trial, strict=True):
            best_field[:, active[gain > 0]] = trial_field[:, gain > 0]


@pandas_udf(ArrayType(DoubleType()))
def smoother_times(
    times: pd.Series,
    positions: pd.Series,
    ends: pd.Series,
    rest: pd.Series,
    mean_gap: pd.Series,
) -> pd.Series:
    """Apply `optimize_chunk_times` to each row. Already converged times are returned unchanged."""
    result = times.to_numpy(copy=True)
    for rows in iter_stack_indices(positions, times.map(len)):
        initial_times = stack_rows(times, rows, -1)
        chunks = Chunks(
            stack_rows(positions, rows, len(initial_times), -1),
            stack_rows(ends, rows, 2, 2, -1),
            rest.to_numpy()[None, rows],
            mean_gap.to_numpy()[None, rows],
        )
        with np.errstate(all="ignore"):
            optimized_times = optimize_chunk_times(initial_times, chunks)
        for row, row_times in zip(rows, optimized_times.T.copy(), strict=True):
            result[row] = row_times
    return pd.Series(result)
