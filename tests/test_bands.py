"""Test levels and alert bands against hand-computed results and brute-force references."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftwork.operators import levels
from driftwork.operators.selection import find_nearest_count_threshold
from driftwork.plans import bands, bands_sql
from driftwork.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    write_table,
)


@pytest.fixture
def five_points(spark, tmp_path):
    steps = [
        (1, 1, pos, delta) for pos, delta in enumerate([1.0, 2.0, -1.0, 3.0, -1.0])
    ]
    write_table(tmp_path, "series_steps", steps)
    return str(tmp_path)


@pytest.fixture
def awkward(spark, tmp_path):
    rng = random.Random(4)
    random_walks = [
        (1, series, pos, rng.randint(-(2**20), 2**20) / 2**20)
        for series in (1, 2, 11)
        for pos in rng.sample(range(-300, 300), 150)
    ]
    alternating = [(2, 1, pos, (-1.0) ** pos) for pos in range(250)]
    flat = [(3, 1, pos, 0.0) for pos in range(4)]
    invalid = [(4, 1, 0, NAN), (4, 1, 1, INF), (4, 1, 2, None)]
    sparse = [
        (5, 1, pos, delta) for pos, delta in ((0, 1.0), (2**62, 3.0), (2**62 + 1, -2.0))
    ]
    write_table(
        tmp_path,
        "series_steps",
        random_walks * 2 + alternating + flat + invalid + sparse,
    )
    return str(tmp_path)


def test_levels_are_centered_and_rescaled(spark, five_points):
    result = bands.normalize_series(spark, five_points).select(
        "pos", "centered", "scaled"
    )
    assert collect_sorted_rows(result) == [
        (0, -2, 0),
        (1, 0, 5),
        (2, -1, 2.5),
        (3, 2, 10),
        (4, 1, 7.5),
    ]


def test_flags_counts_excursions_and_pivot_match_expected_values(spark, tmp_path):
    rescaled = [0, 0.25, 1, 10, 9.75, 9.5, 0.75]
    steps = [
        (1, 2, 10 * n, delta) for n, delta in enumerate(np.diff(rescaled, prepend=-3))
    ]
    write_table(tmp_path, "series_steps", [*steps, (1, 2, 5, NAN), (7, 1, 0, 1.0)])
    tables = str(tmp_path)
    flags = [(0, "low"), (10, "low"), (30, "high"), (40, "high")]
    assert (
        collect_sorted_rows(bands.flag_out_of_band(spark, tables), "pos", "side")
        == flags
    )
    assert collect_sorted_rows(bands.count_out_of_band(spark, tables)) == [
        (1, 7, 3, 2, 5),
        (7, 0, 0, 0, 0),
    ]
    excursions = [(1, 2, 0, 10, 2, "low", 0.5), (1, 2, 30, 40, 2, "high", 0.5)]
    assert collect_sorted_rows(bands.band_excursions(spark, tables)) == excursions
    pivoted = [(10 * n, None, x) for n, x in enumerate(rescaled)]
    assert (
        collect_sorted_rows(bands.pivot_series(spark, tables), "pos", "s1", "s2")
        == pivoted
    )


def test_band_bounds_are_inclusive(spark, five_points):
    curve = dict(
        collect_sorted_rows(
            bands.band_loss_curve(spark, five_points), "alpha_pct", "flagged"
        )
    )
    assert [curve[pct] for pct in (0, 1, 25, 26, 50, 51, 100)] == [0, 2, 2, 4, 4, 5, 5]


@pytest.mark.parametrize(
    ("target", "alpha", "flagged"),
    [(4, 0.375, 4), (3, 0.125, 2), (1, 0, 0), (0, 0, 0), (9, 0.75, 5)],
)
def test_calibration_prefers_smaller_count_on_tied_loss(
    spark, five_points, target, alpha, flagged
):
    result = bands.calibrate_band(spark, five_points, target=target, scale=4.0)
    expected = (1, 5, alpha, 4 * alpha, 4 - 4 * alpha, flagged, (flagged - target) ** 2)
    assert collect_sorted_rows(result) == [expected]


def test_rescaled_min_and_max_are_exact_despite_float_rounding(spark, tmp_path):
    rng = random.Random(1)
    steps = [(1, series, pos, rng.gauss()) for series in range(60) for pos in range(20)]
    write_table(tmp_path, "series_steps", steps)
    levels_df = levels.running_levels(
        read_table(spark, str(tmp_path), "series_steps"), 3
    )
    min_max_df = (
        levels.rescale_points(levels_df)
        .groupBy("series_no")
        .agg(F.min("x"), F.max("x"))
    )
    assert {row[1:] for row in collect_sorted_rows(min_max_df)} == {(0.0, 10.0)}


@pytest.mark.parametrize("block_positions", [1, 16])
def test_levels_are_independent_of_block_size(spark, awkward, block_positions):
    levels_df = levels.running_levels(
        read_table(spark, awkward, "series_steps"), block_positions
    )
    columns = (
        levels.centered_level().alias("centered"),
        levels.rescaled_level().alias("scaled"),
        "ordinal",
    )
    assert_matches_sql(
        levels_df.select(*levels.SERIES_KEY, "pos", *columns),
        awkward,
        f"""SELECT *, row_number() OVER (PARTITION BY bundle_id, series_no ORDER BY pos) AS ordinal
        FROM ({bands_sql.NORMALIZED_SERIES})""",
    )


@pytest.mark.parametrize(("copies", "block_points"), [(1, 1000), (2, 1000), (1, 7)])
def test_levels_equal_rounded_exact_sums_for_any_block_size(
    spark, tmp_path, copies, block_points
):
    rng = random.Random(7)
    deltas = [rng.randint(-15, 15) / 10 for _ in range(3000)]
    write_table(
        tmp_path, "series_steps", [(1, 1, *step) for step in enumerate(deltas)] * copies
    )
    levels_df = levels.running_levels(
        read_table(spark, str(tmp_path), "series_steps"), block_points
    )
    expected = map(float, accumulate(map(Fraction, deltas)))
    assert sorted(collect_sorted_rows(levels_df, "pos", "level")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (bands.pivot_series, bands_sql.PIVOTED_SERIES),
        (bands.count_out_of_band, bands_sql.OUT_OF_BAND_COUNTS),
        (bands.band_excursions, bands_sql.EXCURSIONS),
        (bands.calibrate_band, bands_sql.BUNDLE_BANDS),
        (bands.calibrate_shared_band, bands_sql.SHARED_BAND),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_cases(spark, awkward, job, sql):
    assert_matches_sql(job(spark, awkward), awkward, sql)


def test_threshold_is_exact_for_clustered_and_tied_values(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.random() / 2 for _ in range(300)],
        "crowded": [0.0, 0.5] + [0.25 + rng.random() ** 8 * 1e-9 for _ in range(300)],
        "tied": [0.1] * 200 + [0.0, 0.3],
        "adjacent": [0.1] * 3 + [float(np.nextafter(0.1, 1))] * 7,
        "single": [0.2],
    }
    rows = [
        (name, distance) for name, distances in groups.items() for distance in distances
    ]
    points_df = spark.createDataFrame(rows, "name string, distance double")
    thresholds = collect_sorted_rows(
        find_nearest_count_threshold(
            points_df, ["name"], col("points") * 0.3, small_zone=4
        )
    )
    assert len(thresholds) == len(groups)
    for name, size, alpha, flagged in thresholds:
        distances = np.array(groups[name])
        counts = {0} | {int((distances <= distance).sum()) for distance in distances}
        assert flagged == min(
            counts, key=lambda count: (abs(count - size * 0.3), count)
        )
        assert (size, flagged) == (len(distances), (distances < alpha).sum())


def levels_by_bundle(tables):
    sql = f"SELECT bundle_id, list(x ORDER BY x) FROM ({bands_sql.RESCALED_POINTS}) GROUP BY ALL"
    return {bundle: np.array(values) for bundle, values in run_sql(tables, sql)[1]}


def test_search_finds_minimum_loss_in_bounded_trials(spark, sample, awkward):
    for tables in (sample, awkward):
        values = levels_by_bundle(tables)
        min_losses = dict(
            run_sql(tables, f"SELECT bundle_id, loss FROM ({bands_sql.BUNDLE_BANDS})")[
                1
            ]
        )
        actual = collect_sorted_rows(bands.search_band(spark, tables))
        assert {row[0]: row[4] for row in actual} == min_losses
        for bundle, point_count, alpha, flagged, loss, trials in actual:
            x = values[bundle]
            assert (point_count, flagged) == (
                len(x),
                ((x < 10 * alpha) | (x > 10 * (1 - alpha))).sum(),
            )
            assert 1 <= trials <= 8


def test_search_stops_at_first_zero_loss_trial(spark, five_points):
    assert collect_sorted_rows(bands.search_band(spark, five_points, target=4)) == [
        (1, 5, 0.375, 4, 0, 1)
    ]
    assert collect_sorted_rows(bands.search_band(spark, five_points, target=2)) == [
        (1, 5, 0.125, 2, 0, 2)
    ]


@pytest.mark.parametrize("target", [100, 1500])
def test_search_reaches_target_when_outlier_dominates_range(spark, tmp_path, target):
    deltas = [1.0] * 3000 + [1e15]
    write_table(tmp_path, "series_steps", [(1, 1, *step) for step in enumerate(deltas)])
    result = bands.search_band(spark, str(tmp_path), target=target)
    [(alpha, flagged, loss)] = collect_sorted_rows(result, "alpha", "flagged", "loss")
    x = levels_by_bundle(tmp_path)[1]
    assert (flagged, loss) == (((x < 10 * alpha) | (x > 10 * (1 - alpha))).sum(), 0)


def test_quantile_bands_are_within_rank_error_bound(spark, sample, awkward):
    for tables in (sample, awkward):
        values = levels_by_bundle(tables)
        actual = collect_sorted_rows(bands.approx_band_levels(spark, tables))
        assert {row[0]: row[1] for row in actual} == {
            bundle: len(x) for bundle, x in values.items()
        }
        for bundle, point_count, *bounds in actual:
            ranks = np.array([0.05, 0.95]) * point_count
            tolerance = 0.005 * point_count + 1
            assert (
                values[bundle].searchsorted(bounds, "left") <= ranks + tolerance
            ).all()
            assert (
                values[bundle].searchsorted(bounds, "right") >= ranks - tolerance
            ).all()
