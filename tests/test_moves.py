"""Test move commands against known trajectories."""

import numpy as np
import pytest
from numpy.polynomial import Polynomial

from driftwork.plans import tracks, tracks_sql
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def make_segment(move_id, boundary_states, duration, frequency):
    return (move_id, 1, *boundary_states, duration, None, frequency)


def make_set_point(move_id, start, target, velocity, frequency):
    return (
        move_id,
        1,
        start,
        None,
        None,
        target,
        None,
        None,
        None,
        velocity,
        frequency,
    )


@pytest.fixture
def moves(spark, tmp_path):
    rows = [
        *[make_segment(1, (0, 0, 0, 10, 2, 2), 1, 100)] * 2,
        make_segment(2, (5, 0, 0, 4, 0, 0), 2, 20_000),
        make_segment(3, (0, -10, 0, 0, 0, 0), 0.5, 0.01),
        make_segment(4, (0, 3, 0, 6, 3, 0), 2, None),
        make_segment(5, (0, 0, 0, 1, 3, 6), 1, INF),
        make_segment(6, (0, 0, 0, 1, 4, 12), 1, -1),
        make_segment(7, (0, 0, 0, 1, 0, 0), 0, 10),
        make_segment(8, (0, NAN, 0, 1, 0, 0), 1, 10),
        *[make_set_point(11, 50, 10, -5, 1000)] * 2,
        make_set_point(12, 50, 10, 5, 1000),
        make_set_point(13, 50, 10, 0, 1000),
        make_set_point(14, 50, 50, 5, 1000),
        make_set_point(15, 0, 1e300, -1e-300, 1),
    ]
    write_table(tmp_path, "axis_moves", rows)
    return str(tmp_path)


def test_fit_segments_returns_expected_coefficients_and_costs(spark, moves):
    fitted = {
        row[0]: row[1:]
        for row in collect_sorted_rows(tracks.fit_segments(spark, moves))
    }
    assert list(fitted) == [1, 2, 3, 4, 5, 6]
    assert fitted[1] == pytest.approx((0, 0, 0, 93, -138, 55, 60_516))
    assert fitted[2][-1] == pytest.approx(22.5)
    assert fitted[4] == (0, 3, 0, 0, 0, 0, 0)


def test_samples_span_several_chunks_without_gaps(spark, moves):
    result = tracks.sample_segments(spark, moves)
    assert collect_sorted_rows(result.groupBy("move_id").count()) == [
        (1, 100),
        (2, 40_000),
    ]
    assert_matches_sql(result, moves, tracks_sql.SEGMENT_SAMPLES)


def test_only_moves_towards_their_target_are_eased(spark, moves):
    result = tracks.ease_moves(spark, moves)
    assert collect_sorted_rows(result.groupBy("move_id").count()) == [(11, 7999)]
    assert_rows(result.filter("sample_no = 4000"), [(11, 4000, 4.0, 30.0, -9.375)])


def test_peaks_match_dense_sampling(spark, sample, moves):
    for tables in (sample, moves):
        _, curves = run_sql(
            tables,
            f"""SELECT DISTINCT move_id, device_id, duration, [c0, c1, c2, c3, c4, c5]
            FROM ({tracks_sql.FITTED_SEGMENTS}) JOIN axis_moves USING (move_id) ORDER BY ALL""",
        )
        actual = sorted(collect_sorted_rows(tracks.segment_peaks(spark, tables)))
        for row, (move_id, device_id, duration, coefficients) in zip(
            actual, curves, strict=True
        ):
            times = np.linspace(0, duration, 20_001)
            peaks = [
                np.abs(Polynomial(coefficients).deriv(n)(times)).max()
                for n in (1, 2, 3)
            ]
            assert row[:2] == (move_id, device_id)
            assert row[2:] == pytest.approx(peaks, rel=1e-6, abs=1e-9)
