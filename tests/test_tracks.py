"""Test track curves against an independent reference: a dense solve of a clamped quintic spline."""

import math
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwork.functions import splines
from driftwork.operators import curves, timing
from driftwork.operators import tracks as track_operators
from driftwork.operators.tracks import UNTIMED, assemble_tracks, track_chunks
from driftwork.plans import tracks, tracks_sql
from driftwork.sources.stored import published_path
from driftwork.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def monomial_derivatives(t, order):
    """Evaluate the derivatives of 1, t, ..., t^5 of the given order at t."""
    return np.array([math.perm(n, order) * t ** max(n - order, 0) for n in range(6)])


class QuinticSpline:
    """Piecewise quintic interpolant that is continuous up to its fourth derivative."""

    def __init__(self, times, positions, boundary_states):
        self.times = np.asarray(times)
        self.gaps = np.diff(times)
        num_segments = len(self.gaps)
        zeros = np.zeros(positions.shape[1])

        def build_row(segment, t, order):
            return np.pad(
                monomial_derivatives(t, order),
                (6 * segment, 6 * (num_segments - segment - 1)),
            )

        equations = []
        for order in (1, 2):
            equations.append((build_row(0, 0.0, order), boundary_states[0][order - 1]))
            equations.append(
                (
                    build_row(num_segments - 1, self.gaps[-1], order),
                    boundary_states[1][order - 1],
                )
            )
        for i, dt in enumerate(self.gaps):
            equations += [
                (build_row(i, 0.0, 0), positions[i]),
                (build_row(i, dt, 0), positions[i + 1]),
            ]
            if i + 1 < num_segments:
                equations += [
                    (build_row(i, dt, n) - build_row(i + 1, 0.0, n), zeros)
                    for n in (1, 2, 3, 4)
                ]
        matrix, rhs = map(np.array, zip(*equations, strict=True))
        self.pieces = np.linalg.solve(matrix, rhs).reshape(num_segments, 6, -1)

    def __call__(self, t, order=0):
        segment = min(self.times.searchsorted(t, "right"), len(self.gaps)) - 1
        return (
            monomial_derivatives(t - self.times[segment], order) @ self.pieces[segment]
        )

    def cost(self):
        nodes, weights = np.polynomial.legendre.leggauss(3)
        return sum(
            float(
                dt
                / 2
                * weights
                @ (
                    (monomial_derivatives(dt * (nodes + 1) / 2, 3).T @ segment) ** 2
                ).sum(1)
            )
            for dt, segment in zip(self.gaps, self.pieces, strict=True)
        )

    def sample_times(self):
        start, end = self.times[[0, -1]]
        return np.linspace(start, end, max(int(end - start), 2)).tolist()


def read_valid_tracks(tables, status):
    """Yield the ID, deduplicated points, positions and boundary states of tracks with `status`."""
    sql = (
        f"SELECT track_id FROM ({tracks_sql.TRACK_STATUSES}) WHERE status = '{status}'"
    )
    matching_ids = {row[0] for row in run_sql(tables, sql)[1]}
    points_by_key = {
        (row["track_id"], row["seq"]): row for row in read_rows(tables, "track_points")
    }
    for track_id, keys in groupby(sorted(points_by_key), key=lambda key: key[0]):
        if track_id in matching_ids:
            points = [points_by_key[key] for key in keys]
            zeros = [0.0] * len(points[0]["pos"])
            boundary_states = [
                [points[i][state] or zeros for state in ("vel", "acc")] for i in (0, -1)
            ]
            yield track_id, points, np.array(
                [point["pos"] for point in points]
            ), np.array(boundary_states)


def make_track(track_id, times, positions, vel=None, acc=None):
    return [
        (track_id, 3 * i - 4, 1, t, pos, vel, acc)
        for i, (t, pos) in enumerate(zip(times, positions, strict=True))
    ]


EDGE_CASE_TRACKS = [
    *make_track(1, [0, 1, 2], [[0], [1], [2]]) * 2,
    *make_track(2, [5, 5.5], [[0, 1], [3, 1]], vel=[1, 2], acc=[0, -1]),
    *make_track(3, [0, None, None, 100], [[0], [1], [2], [8]]),
    *make_track(
        4,
        [-3, None, None, None, 9.5],
        [[0, 0], [1, 1], [1, 1], [4, 0], [0, 0]],
        vel=[1, 0],
    ),
    *make_track(5, [0, None, 4], [[2], [2], [2]]),
    *make_track(6, [0], [[1]]),
    *make_track(7, [0, 1, 2], [[0], [NAN], [2]]) * 2,
    *make_track(8, [0, 1, 2], [[0], [1], [2, 2]]),
    *make_track(9, [0, 1], [[], []]),
    *make_track(10, [0, 1], [None, [None]]),
    *make_track(11, [0, 1], [[0], [1]], vel=[0, 0]),
    *make_track(12, [0, 1], [[0], [1]], acc=[INF]),
    *make_track(13, [0, 1, 1], [[0], [1], [2]]),
    *make_track(14, [0, 1, None, 3], [[0], [1], [2], [3]]),
    *make_track(15, [0, NAN, 2], [[0], [1], [2]]),
    *make_track(16, [4, None, 4], [[0], [1], [2]]),
    *make_track(17, [0, None, INF], [[0], [1], [2]]),
    *make_track(18, [0, 1, 2], [[0], [1], [2]]),
]


@pytest.fixture(scope="module")
def tables(spark, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tracks")
    write_table(data_dir, "track_points", EDGE_CASE_TRACKS)
    sample_rows = [tuple(row.values()) for row in read_rows(sample, "track_points")]
    write_table(data_dir, "track_points", sample_rows + EDGE_CASE_TRACKS, part=1)
    return str(data_dir)


@pytest.fixture(scope="module")
def timed(tables):
    return [
        (
            track_id,
            points,
            QuinticSpline([point["t"] for point in points], positions, boundary_states),
        )
        for track_id, points, positions, boundary_states in read_valid_tracks(
            tables, "timed"
        )
    ]


def load_grouped_tracks(spark, data_dir, segments_per_chunk):
    return assemble_tracks(
        read_table(spark, str(data_dir), "track_points"), segments_per_chunk
    )


def test_validation_assigns_statuses_and_quarantines_invalid_tracks(
    spark, tables, tmp_path
):
    result_df = tracks.validate_tracks(spark, tables, store=str(tmp_path))
    statuses = dict(collect_sorted_rows(result_df, "track_id", "status"))
    assert [statuses[track_id] for track_id in range(1, 18)] == [
        *["timed"] * 2,
        *["untimed"] * 3,
        "too_short",
        *["bad_position"] * 4,
        *["bad_end_state"] * 2,
        *["bad_time"] * 5,
    ]
    quarantine_df = spark.read.parquet(
        published_path(spark, f"{tmp_path}/unusable_track_points")
    )
    track_ids = (row["track_id"] for row in read_rows(tables, "track_points"))
    point_statuses = ((track_id, statuses[track_id]) for track_id in track_ids)
    invalid_rows = [row for row in point_statuses if row[1] not in ("timed", "untimed")]
    assert_rows(quarantine_df.select("track_id", "status"), invalid_rows)


@pytest.mark.parametrize("points", [1, 5, 1024])
def test_validation_is_independent_of_block_size(spark, tables, points):
    points_df = read_table(spark, tables, "track_points")
    result_df = track_operators.validate_tracks(assemble_tracks(points_df, points))
    assert_matches_sql(result_df, tables, tracks_sql.TRACK_STATUSES)


def test_waypoint_states_match_reference_spline(spark, tables, timed):
    expected = [
        (track_id, point["seq"], dim, point["t"], *map(float, state))
        for track_id, points, spline in timed
        for point in points
        for dim, state in enumerate(
            np.transpose([spline(point["t"], n) for n in range(3)])
        )
    ]
    result_df = tracks.waypoint_states(spark, tables)
    assert_rows(result_df, expected, tolerance=1e-8)
    assert_rows(
        result_df.filter("track_id = 1 AND t = 1"), [(1, -1, 0, 1.0, 1.0, 1.875, 0.0)]
    )


def test_segment_coefficients_match_reference_spline(spark, tables, timed):
    expected = [
        (track_id, point["seq"], dim, point["t"], float(dt), *coefficients)
        for track_id, points, spline in timed
        for point, dt, segment in zip(points, spline.gaps, spline.pieces, strict=False)
        for dim, coefficients in enumerate(segment.T.tolist())
    ]
    assert_rows(tracks.track_segments(spark, tables), expected)


def test_jerk_costs_and_roughness_ranking(spark, tables, timed):
    costs = [
        (track_id, len(points), float(np.ptp(s.times)), s.cost())
        for track_id, points, s in timed
    ]
    assert costs[0] == (1, 3, 2, pytest.approx(90))
    assert_rows(tracks.jerk_cost(spark, tables), costs)

    device_by_track = {
        track_id: points[0]["device_id"] for track_id, points, _ in timed
    }
    ranked = sorted(
        (device_by_track[i], -math.sqrt(cost / duration), i)
        for i, _, duration, cost in costs
    )
    expected = [
        (device_id, rank, track_id, -neg_rms)
        for device_id, rows in groupby(ranked, key=lambda row: row[0])
        for rank, (_, neg_rms, track_id) in enumerate(list(rows)[:5], start=1)
    ]
    assert_rows(tracks.roughest_tracks(spark, tables), expected)


def test_peaks_match_dense_sampling(spark, tables, timed):
    def estimate_peaks(spline, order):
        grids = (
            monomial_derivatives(np.linspace(0, dt, 2001), order).T
            for dt in spline.gaps
        )
        sampled = [
            grid @ segment for grid, segment in zip(grids, spline.pieces, strict=True)
        ]
        return np.abs(sampled).max(axis=(0, 1))

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(tracks.track_peaks(spark, tables))
    }
    for track_id, points, spline in timed:
        for dim, sampled in enumerate(
            np.transpose([estimate_peaks(spline, order) for order in (1, 2, 3)])
        ):
            key = track_id, points[0]["device_id"], dim
            assert actual.pop(key) == pytest.approx(sampled, rel=1e-5, abs=1e-9)
    assert not actual


def test_resampled_tracks_match_reference_spline(spark, tables, timed):
    expected = [
        (track_id, sample_no, dim, t, position)
        for track_id, _, spline in timed
        for sample_no, t in enumerate(spline.sample_times())
        for dim, position in enumerate(spline(t).tolist())
    ]
    assert_rows(tracks.resample_tracks(spark, tables), expected, tolerance=1e-8)
    five_samples_df = tracks.resample_tracks(spark, tables, samples=5).filter(
        "track_id = 1"
    )
    assert collect_sorted_rows(five_samples_df, "t") == [
        (0,),
        (0.5,),
        (1,),
        (1.5,),
        (2,),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.floats(0.2, 20), st.floats(-100, 100)), min_size=1, max_size=12
    )
)
def test_solver_matches_reference_spline(steps):
    times, positions = np.cumsum([(0, 0), *steps], axis=0).T
    boundary_states = np.array([[[1.0], [-2.0]], [[0.5], [0.0]]])
    spline = QuinticSpline(times, positions[:, None], boundary_states)
    states = splines.best_states(
        np.diff(times)[:, None], positions[:, None, None], boundary_states[:, None]
    )
    expected = [[spline(t, 1), spline(t, 2)] for t in times]
    np.testing.assert_allclose(states[:, 0], expected, rtol=1e-6, atol=1e-6)


def test_chunked_solve_matches_full_solve_for_long_nonuniform_track(spark, tmp_path):
    rng = np.random.default_rng(3)
    graded_durations = 1.05 ** np.abs(np.arange(2500) % 400 - 200)
    times = np.cumsum([*10 ** rng.uniform(-2, 2, 2500), *graded_durations])
    positions = rng.normal(size=(5000, 1)).cumsum(axis=0)
    write_table(
        tmp_path,
        "track_points",
        make_track(1, times.tolist(), positions.tolist(), vel=[50]),
    )
    boundary_states = np.array([[[[50.0], [0.0]]]] * 2)
    expected = splines.best_states(
        np.diff(times)[:, None], positions[:, None], boundary_states
    )
    fitted_curves = curves.fit_curves(load_grouped_tracks(spark, tmp_path, 1024))
    states = [
        row[-2:]
        for row in sorted(collect_sorted_rows(curves.waypoint_states(fitted_curves)))
    ]
    np.testing.assert_allclose(states, expected[:, 0, :, 0], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("chunk_stretches", [7, 1024])
def test_steep_grading_across_chunk_boundary_matches_full_solve(
    spark, tmp_path, chunk_stretches
):
    positions = np.random.default_rng(4).normal(size=(1200, 2)).cumsum(axis=0)
    rows, expected = [], []
    for track_id, factor in enumerate((1.5, 2.0)):
        durations = factor ** -np.clip(np.arange(1200) - 1020, 0, 140)
        times = -np.cumsum(durations[::-1])[::-1]
        rows += make_track(track_id, times.tolist(), positions.tolist(), acc=[1, 2])
        boundary_states = np.array([[[[0.0, 0.0], [1.0, 2.0]]]] * 2)
        expected.append(
            splines.best_states(
                np.diff(times)[:, None], positions[:, None], boundary_states
            ).mT
        )
    write_table(tmp_path, "track_points", rows)
    fitted_curves = curves.fit_curves(
        load_grouped_tracks(spark, tmp_path, chunk_stretches)
    )
    states = [
        row[-2:]
        for row in sorted(collect_sorted_rows(curves.waypoint_states(fitted_curves)))
    ]
    np.testing.assert_allclose(states, np.reshape(expected, (-1, 2)), rtol=1e-8)


def test_sparse_sequence_numbers_produce_few_blocks(spark, tmp_path):
    rows = [
        (1, 50_000 * i, 1, float(i), [0.0], None, None) for i in range(-20_000, 20_000)
    ]
    write_table(tmp_path, "track_points", rows)
    block_sizes = collect_sorted_rows(
        load_grouped_tracks(spark, tmp_path, 2048).long.selectExpr("size(waypoints)")
    )
    assert len(block_sizes) < 200 and max(block_sizes) <= (2048,)


def test_best_timing_selects_lowest_cost_candidate(spark, tables):
    expected = []
    for track_id, points, positions, boundary_states in read_valid_tracks(
        tables, "untimed"
    ):
        distances = np.linalg.norm(np.diff(positions, axis=0), axis=1)
        duration, costs = points[-1]["t"] - points[0]["t"], []
        for power in (0, 0.25, 0.5, 1) if distances.all() else (0,):
            cumulative_weights = np.cumsum([0, *distances**power])
            costs.append(
                QuinticSpline(
                    duration * cumulative_weights / cumulative_weights[-1],
                    positions,
                    boundary_states,
                ).cost()
            )
        best_index = next(
            i for i, cost in enumerate(costs) if cost <= min(costs) * (1 + 1e-6)
        )
        expected.append((track_id, best_index, costs[best_index], costs[0]))
    assert_rows(tracks.best_timing(spark, tables), expected)


def assert_locally_optimal(times, cost_fn):
    durations, cost = np.diff(times), cost_fn(times)
    assert (durations > 0).all()
    for i in range(1, len(times) - 1):
        for sign in (-1, 1):
            perturbed_times = np.array(times)
            perturbed_times[i] += sign * 0.01 * min(durations[i - 1], durations[i])
            assert cost_fn(perturbed_times) >= cost * (1 - 1e-4) - 1e-20


def test_optimized_times_are_local_optima(spark, tables):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(tracks.smooth_untimed_tracks(spark, tables))
    }
    expected_waypoints = []
    for track_id, points, positions, boundary_states in read_valid_tracks(
        tables, "untimed"
    ):
        uniform_cost, cost, times, samples = actual.pop(track_id)
        assert (times[0], times[-1]) == (points[0]["t"], points[-1]["t"])
        uniform_spline = QuinticSpline(
            np.linspace(times[0], times[-1], len(points)), positions, boundary_states
        )
        spline = QuinticSpline(times, positions, boundary_states)
        assert (uniform_cost, cost) == pytest.approx(
            (uniform_spline.cost(), spline.cost()), rel=1e-8
        )
        assert cost <= uniform_cost
        np.testing.assert_allclose(
            samples, list(map(spline, spline.sample_times())), atol=1e-7
        )
        assert_locally_optimal(
            times,
            lambda t, pos=positions, states=boundary_states: QuinticSpline(
                t, pos, states
            ).cost(),
        )
        expected_waypoints += [
            (track_id, p["seq"], t, p["pos"])
            for p, t in zip(points, times, strict=True)
        ]
    assert not actual
    assert_rows(tracks.time_waypoints(spark, tables), expected_waypoints)


def test_long_track_timing_is_optimized_in_chunks(spark, tmp_path):
    positions = np.random.default_rng(5).standard_t(3, size=(257, 2)).cumsum(axis=0)
    write_table(
        tmp_path,
        "track_points",
        make_track(1, [0, *[None] * 255, 500], positions.tolist()),
    )
    optimized_chunks = timing.optimize_timing(
        track_chunks(load_grouped_tracks(spark, tmp_path, 64), UNTIMED), 64
    )
    times = [
        t
        for _, t in sorted(
            collect_sorted_rows(timing.passage_times(optimized_chunks), "seq", "t")
        )
    ]

    def compute_cost(times):
        boundary_states = np.zeros((2, 1, 2, 2))
        return splines.compute_min_costs(
            np.diff(times)[:, None], positions[:, None], boundary_states
        )[0]

    assert (len(times), times[0], times[-1]) == (257, 0, 500)
    assert compute_cost(times) < compute_cost(np.linspace(0, 500, 257)) / 2
    assert_locally_optimal(times, compute_cost)
    assert_rows(
        curves.jerk_cost(timing.fit_curves(optimized_chunks)).select("cost"),
        [(compute_cost(times),)],
    )

    [(_, uniform_cost, cost, reported_times, samples)] = collect_sorted_rows(
        timing.smoothing_report(optimized_chunks)
    )
    spline = QuinticSpline(times, positions, np.zeros((2, 2, 2)))
    assert (uniform_cost, cost) == pytest.approx(
        (compute_cost(np.linspace(0, 500, 257)), spline.cost())
    )
    assert reported_times == times
    np.testing.assert_allclose(
        samples, list(map(spline, spline.sample_times())), atol=1e-7
    )


@pytest.mark.parametrize("stretches", [1, 2, 3, 7, 12])
@pytest.mark.parametrize(("height", "width"), [(4, 3), (10, 7)])
def test_least_squares_knots_match_normal_equations(stretches, height, width):
    rows = np.random.default_rng(stretches).normal(
        size=(stretches, 3, height, 2 * width + 1)
    )
    expected = splines.solve_inner_knots(rows[..., :-1].mT @ rows)
    np.testing.assert_allclose(
        splines.solve_knots_least_squares(rows), expected, atol=1e-9, strict=True
    )


@pytest.mark.parametrize("points", [1000, 8192])
def test_collinear_points_converge_to_single_segment_cost(spark, tmp_path, points):
    collinear_track = make_track(
        1, [0, *[None] * (points - 2), points], [[float(x)] for x in range(points)]
    )
    write_table(tmp_path, "track_points", collinear_track)
    [(cost,)] = collect_sorted_rows(
        tracks.smooth_untimed_tracks(spark, str(tmp_path)), "cost"
    )
    assert cost == pytest.approx(720 * (points - 1) ** 2 / points**5, rel=1e-3)


def test_costs_are_independent_of_start_time(spark, tmp_path):
    positions = [[0], [1], [5], [2], [8], [9], [3]]
    start_times = enumerate((0, 1.7e12))
    rows = [
        row
        for i, t in start_times
        for row in make_track(i, [t, *[None] * 5, t + 10], positions)
    ]
    write_table(tmp_path, "track_points", rows)
    report_df = tracks.smooth_untimed_tracks(spark, str(tmp_path))
    baseline, shifted = collect_sorted_rows(report_df, "even_cost", "cost", "samples")
    assert baseline == shifted
    assert_rows(
        tracks.best_timing(spark, str(tmp_path)).select("even_cost"), [baseline[:1]] * 2
    )


def test_converged_tracks_are_preserved_while_long_track_iterates(spark, tmp_path):
    positions = np.random.default_rng(6).normal(size=(40, 2)).cumsum(axis=0).tolist()
    short_track = make_track(1, [0, None, None, None, 30], positions[:5])
    write_table(tmp_path / "alone", "track_points", short_track)
    write_table(
        tmp_path,
        "track_points",
        short_track + make_track(2, [0, *[None] * 38, 90], positions),
    )
    uniform_chunks = track_chunks(load_grouped_tracks(spark, tmp_path, 16), UNTIMED)
    result_df = timing.passage_times(timing.optimize_timing(uniform_chunks, 16))

    expected_short_track = collect_sorted_rows(
        tracks.time_waypoints(spark, str(tmp_path / "alone"))
    )
    assert_rows(result_df.filter("track_id = 1"), expected_short_track)
    long_track = sorted(
        collect_sorted_rows(result_df.filter("track_id = 2"), "seq", "t", "pos")
    )
    assert [pos for *_, pos in long_track] == positions
    assert (np.diff([t for _, t, _ in long_track]) > 0).all()


def test_untimed_sample_rows_match_sample_arrays(spark, tables):
    expected = [
        (track_id, sample_no, dim, position)
        for track_id, samples in collect_sorted_rows(
            tracks.smooth_untimed_tracks(spark, tables), "track_id", "samples"
        )
        for sample_no, sample in enumerate(samples)
        for dim, position in enumerate(sample)
    ]
    assert_rows(tracks.resample_untimed_tracks(spark, tables).drop("t"), expected)
