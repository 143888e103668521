"""Linear algebra for minimum-jerk splines through waypoints, which Spark has no expressions for.

The cost of a segment is the sum of three squared terms, each linear in the velocities and
accelerations at its endpoints. The optimal inner states therefore solve a least-squares problem
whose normal equations are block tridiagonal (Todorov and Jordan, 1998).

A *link* is the cost of consecutive segments as a quadratic function of the two endpoint states: a
4-by-4 matrix of quadratic terms augmented with one column of linear terms per coordinate. A chain
of links condenses exactly into one link, which allows a long track to be solved in chunks.

Chunks of equal shape are solved together. Arrays are indexed [point or segment, chunk, ...].
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# A segment of duration T costs |JERK_MODE_MATRIX @ w|^2 / T, where
# w = (v0, a0, v1, a1, x1 - x0) / T^DURATION_POWERS.
JERK_MODE_MATRIX = np.sqrt([[1], [3], [5]]) * [
    [0, -1, 0, 1, 0],
    [2, 1, -2, 1, 0],
    [-6, -1, -6, 1, 12],
]
DURATION_POWERS = np.array([1, 0, 1, 0, 2])

# Contribution of each component of w * T^2 to the position: a polynomial in t / T, powers 1 to 5.
HERMITE_BASIS = np.array(
    [
        [1, 0, -6, 8, -3],
        [0, 0.5, -1.5, 1.5, -0.5],
        [0, 0, -4, 7, -3],
        [0, 0, 0.5, -1, 0.5],
        [0, 0, 10, -15, 6],
    ]
)

# Limit stacks to about this many coordinates so that temporary arrays fit in the CPU cache.
STACK_COORDINATES = 50_000


def iter_stack_indices(positions: pd.Series, *shape: pd.Series) -> Iterator[np.ndarray]:
    """Yield row indices in bounded groups that share the same coordinate count and `shape`."""
    sizes = positions.map(len)
    for rows in sizes.groupby([sizes, *shape]).indices.values():
        rows_per_stack = max(STACK_COORDINATES // sizes.iloc[rows[0]], 1)
        yield from np.split(rows, range(rows_per_stack, len(rows), rows_per_stack))


def stack_rows(column: pd.Series, rows: np.ndarray, *shape: int) -> np.ndarray:
    """Reshape the selected rows' flat arrays to `shape` and stack them along axis 1."""
    return (
        np.concatenate(column.to_numpy()[rows])
        .reshape(len(rows), *shape)
        .swapaxes(0, 1)
    )


def _invert(blocks: np.ndarray) -> np.ndarray:
    """Invert each block. A singular block yields non-finite values without affecting the others."""
    if blocks.shape[-1] == 2:
        adjugate = blocks[..., ::-1, ::-1].mT * [[1, -1], [-1, 1]]
        return adjugate / (blocks[..., :1, :] @ adjugate[..., :1])
    try:
        return np.linalg.inv(blocks)
    except np.linalg.LinAlgError:
        singular = np.linalg.slogdet(blocks).sign == 0
        return np.linalg.inv(np.where(singular[..., None, None], np.nan, blocks))


def _solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve symmetric block-tridiagonal systems by cyclic reduction."""
    if len(diagonal) <= 1:
        return _invert(diagonal) @ rhs
    inverse = _invert(diagonal[1::2])
    left, right = upper[0::2], upper[1::2]
    num_odd, num_inner = len(left), len(right)
    uncoupled = inverse @ rhs[1::2]
    left_factor = inverse @ left.mT
    right_factor = inverse[:num_inner] @ right

    even_diagonal = diagonal[0::2].copy()
    even_rhs = rhs[0::2].copy()
    even_diagonal[:num_odd] -= left @ left_factor
    even_diagonal[1:] -= right.mT @ right_factor
    even_rhs[:num_odd] -= left @ uncoupled
    even_rhs[1:] -= right.mT @ uncoupled[:num_inner]

    solution = np.empty_like(rhs)
    solution[0::2] = even = _solve_block_tridiagonal(
        even_diagonal, -left[:num_inner] @ right_factor, even_rhs
    )
    solution[1::2] = uncoupled - left_factor @ even[:num_odd]
    solution[1:-1:2] -= right_factor @ even[1:]
    return solution


def solve_inner_knots(links: np.ndarray) -> np.ndarray:
    """Solve for the optimal inner knot values for links of any width, with both endpoints zero."""
    half = links.shape[-2] // 2
    start_rows = links[..., :half, :]
    end_rows = links[..., half:, :]
    return _solve_block_tridiagonal(
        end_rows[:-1, ..., half : 2 * half] + start_rows[1:, ..., :half],
        start_rows[1:-1, ..., half : 2 * half],
        -end_rows[:-1, ..., 2 * half :] - start_rows[1:, ..., 2 * half :],
    )


def solve_knots_least_squares(residuals: np.ndarray) -> np.ndarray:
    """Solve the same problem as `solve_inner_knots` from residuals instead of normal equations.

    Each row holds the coefficients of its segment's two knots, followed by a constant. Adjacent
    segments are merged by QR factorization (Wright, 1992), which takes twice as long but loses half
    as many digits. Each segment must have between one and two times as many rows as a knot has
    unknowns.
    """
    (num_segments, num_chunks, height, _), width = (
        residuals.shape,
        residuals.shape[-1] // 2,
    )
    num_pairs = num_segments // 2
    if not num_pairs:
        return np.zeros((0, num_chunks, width, 1))
    left = residuals[0:-1:2]
    right = residuals[1::2]
    zeros = np.zeros((num_pairs, num_chunks, height, width))
    pair_blocks = [
        [left[..., width:-1], left[..., :width], zeros, left[..., -1:]],
        [right[..., :width], zeros, right[..., width:]],
    ]
    r_factor = np.linalg.qr(np.block(pair_blocks), mode="r")
    pivot_rows = r_factor[..., :width, :]
    merged = r_factor[..., width : 3 * width, width:]
    unpaired = np.pad(
        residuals[2 * num_pairs :],
        [(0, 0), (0, 0), (0, merged.shape[-2] - height), (0, 0)],
    )

    reduced_knots = solve_knots_least_squares(np.concatenate([merged, unpaired]))
    padded = np.pad(reduced_knots, [(1, 1), (0, 0), (0, 0), (0, 0)])
    known = np.block(
        [
            [padded[:num_pairs]],
            [padded[1 : num_pairs + 1]],
            [np.ones((num_pairs, num_chunks, 1, 1))],
        ]
    )
    eliminated_knots = -_invert(pivot_rows[..., :width]) @ (
        pivot_rows[..., width:] @ known
    )
    return np.insert(reduced_knots, np.arange(num_pairs), eliminated_knots, axis=0)


def solve_knot_states(links: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return velocity and acceleration at inner and end knots, as [knot, chunk, 2, coordinate]."""
    constrained = links.copy()
    constrained[0, ..., 4:] += links[0, ..., :2] @ ends[0]
    constrained[-1, ..., 4:] += links[-1, ..., 2:4] @ ends[1]
    return np.concatenate([ends[:1], solve_inner_knots(constrained), ends[1:]])


def condense_links(links: np.ndarray) -> np.ndarray:
    """Condense a chain into one equivalent link by minimizing over its inner knot states."""
    rhs = np.concatenate([np.zeros_like(links[..., :4]), links[..., 4:]], axis=-1)
    rhs[0, ..., :2], rhs[-1, ..., 2:4] = links[0, ..., :2], links[-1, ..., 2:4]
    condensed = np.concatenate([rhs[0, :, :2], rhs[-1, :, 2:]], axis=1)
    if len(links) > 1:
        inner_solution = solve_inner_knots(
            np.concatenate([links[..., :4], rhs], axis=-1)
        )
        condensed[:, :2] += links[0, :, :2, 2:4] @ inner_solution[0]
        condensed[:, 2:] += links[-1, :, 2:, :2] @ inner_solution[-1]
    return condensed[None]


def jerk_modes(durations: np.ndarray) -> np.ndarray:
    """Build matrices that map each segment's (v0, a0, v1, a1, x1 - x0) to its three jerk modes."""
    return JERK_MODE_MATRIX / durations[..., None, None] ** (DURATION_POWERS + 0.5)


def build_segment_links(durations: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build the link (quadratic cost matrix) for each segment."""
    modes = jerk_modes(durations)
    gram = modes[..., :4].mT @ modes
    return np.concatenate(
        [gram[..., :4], gram[..., 4:] * _position_deltas(positions)], axis=-1
    )


def _position_deltas(positions: np.ndarray) -> np.ndarray:
    return np.diff(positions, axis=0)[:, :, None]


def best_states(
    durations: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each point's optimal velocity and acceleration, as [point, chunk, 2, coordinate]."""
    return solve_knot_states(build_segment_links(durations, positions), ends)


def best_boundaries(
    durations: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each segment's (v0, a0, v1, a1, x1 - x0) on the minimum-jerk curve."""
    states = best_states(durations, positions, ends)
    return np.concatenate(
        [states[:-1], states[1:], _position_deltas(positions)], axis=2
    )


def compute_min_costs(
    durations: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the cost of each chunk's minimum-jerk curve."""
    jerks = jerk_modes(durations) @ best_boundaries(durations, positions, ends)
    return (jerks * jerks).sum(axis=(0, 2, 3))


def _apply_per_chunk(
    func: Callable[..., np.ndarray],
    durations: pd.Series,
    positions: pd.Series,
    ends: pd.Series,
) -> pd.Series:
    """Stack rows of flattened arrays, apply `func`, and return one flattened result per row."""
    result = np.empty(len(durations), dtype=object)
    for rows in iter_stack_indices(positions, durations.map(len)):
        duration_stack = stack_rows(durations, rows, -1)
        position_stack = stack_rows(positions, rows, len(duration_stack) + 1, -1)
        with np.errstate(all="ignore"):
            output = func(
                duration_stack, position_stack, stack_rows(ends, rows, 2, 2, -1)
            )
        for row, values in zip(
            rows, output.swapaxes(0, 1).reshape(len(rows), -1), strict=True
        ):
            result[row] = values
    return pd.Series(result)


@pandas_udf(ArrayType(DoubleType()))
def smoothest_states(
    durations: pd.Series, positions: pd.Series, ends: pd.Series
) -> pd.Series:
    """Apply `best_states` to each row. Positions, end states and results are flattened arrays."""
    return _apply_per_chunk(best_states, durations, positions, ends)


@pandas_udf(DoubleType())
def smoothest_cost(
    durations: pd.Series, positions: pd.Series, ends: pd.Series
) -> pd.Series:
    """Apply `compute_min_costs` to each row."""
    costs = _apply_per_chunk(
        lambda *stack: compute_min_costs(*stack)[None], durations, positions, ends
    )
    return costs.map(np.ndarray.item)


@pandas_udf(ArrayType(DoubleType()))
def chunk_link(
    durations: pd.Series, positions: pd.Series, ends: pd.Series
) -> pd.Series:
    """Condense each row's segments into a single link."""
    return _apply_per_chunk(
        lambda t, x, _: condense_links(build_segment_links(t, x)),
        durations,
        positions,
        ends,
    )


def _reshape_chain(links: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return links.reshape(-1, 1, 4, 4 + len(ends) // 4)


@pandas_udf(ArrayType(DoubleType()))
def chain_link(links: pd.Series, ends: pd.Series) -> pd.Series:
    """Condense each row's chain of links into a single link."""
    return pd.Series(
        [condense_links(chain).ravel() for chain in map(_reshape_chain, links, ends)]
    )


@pandas_udf(ArrayType(DoubleType()))
def chain_states(links: pd.Series, ends: pd.Series) -> pd.Series:
    """Apply `solve_knot_states` to each row."""
    chains = zip(map(_reshape_chain, links, ends), ends, strict=True)
    return pd.Series(
        [
            solve_knot_states(chain, row_ends.reshape(2, 1, 2, -1)).ravel()
            for chain, row_ends in chains
        ]
    )


@pandas_udf(ArrayType(ArrayType(DoubleType())))
def smoothest_positions(
    times: pd.Series, positions: pd.Series, ends: pd.Series, wanted: pd.Series
) -> pd.Series:
    """Evaluate each row's minimum-jerk curve at the sample times in `wanted`."""

    def interpolate(
        knot_times: np.ndarray,
        points: np.ndarray,
        boundaries: np.ndarray,
        t: np.ndarray,
    ) -> list:
        segment = np.searchsorted(knot_times[1:-1], t, side="right")
        duration = np.diff(knot_times)[segment, None]
        fraction = (t - knot_times[segment])[:, None] / duration
        weights = (
            fraction ** np.arange(1, 6)
            @ HERMITE_BASIS.T
            * duration ** (2 - DURATION_POWERS)
        )
        displacement = (
            weights[:, None] @ boundaries.reshape(len(knot_times) - 1, 5, -1)[segment]
        )
        return (
            points.reshape(len(knot_times), -1)[segment] + displacement[:, 0]
        ).tolist()

    segment_boundaries = _apply_per_chunk(
        best_boundaries, times.map(np.diff), positions, ends
    )
    return pd.Series(
        list(map(interpolate, times, positions, segment_boundaries, wanted))
    )
