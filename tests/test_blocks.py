"""Test that block count and size stay bounded for long series with any position spacing."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from driftwork.functions.numbers import floor_div
from driftwork.operators import blocks, levels
from driftwork.operators.levels import SERIES_KEY
from driftwork.plans import bands_sql
from driftwork.sources.tables import read_table
from driftwork.streaming import results_sql
from tests.support import (
    NAN,
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    write_table,
)

BLOCK_ROWS = 16
LENGTH = 2000

SPACINGS = {
    "dense": range(LENGTH),
    "timestamps": range(10**15, 10**15 + LENGTH * 60_000_000, 60_000_000),
    "one straggler": [*range(LENGTH - 1), 2**62],
    "both extremes": [-(2**63), *range(-999, 999), 2**63 - 1],
    "bursts": [
        10 ** (4 * burst + 2) + 3 * i for burst in range(4) for i in range(LENGTH // 4)
    ],
}
COPIED, SHORT = len(SPACINGS), len(SPACINGS) + 1


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(7)
    tables_dir = tmp_path_factory.mktemp("series")
    steps = [
        (1, series, pos, rng.randint(-99, 99) / 4 if rng.random() < 0.98 else NAN)
        for series, positions in enumerate(SPACINGS.values())
        for pos in positions
    ]
    steps += [(1, COPIED, 0, 1.0)] * 500 + [(1, COPIED, 2**40, 2.0)]
    steps += [
        (1, SHORT, 5, 1.0),
        (1, SHORT, 5, 1.0),
        (1, SHORT, 9, -3.0),
        (1, SHORT, 7, None),
    ]
    write_table(tables_dir, "series_steps", steps)
    return str(tables_dir)


def test_blocks_are_ordered_and_bounded_in_count_and_size(spark, tables):
    steps_df = read_table(spark, tables, "series_steps")
    skewed_groups = blocks.find_skewed_groups(steps_df, SERIES_KEY, "pos", BLOCK_ROWS)
    blocked_df = blocks.split_into_blocks(
        steps_df, skewed_groups, SERIES_KEY, "pos", BLOCK_ROWS
    )
    agg_exprs = F.min("pos"), F.max("pos"), count_distinct("pos"), count("*")
    block_stats = sorted(
        collect_sorted_rows(blocked_df.groupBy("series_no", "block").agg(*agg_exprs))
    )

    assert sum(row[-1] for row in block_stats) == len(SPACINGS) * LENGTH + 501
    assert max(row[-2] for row in block_stats) <= blocks.BLOCK_SIZE_FACTOR * BLOCK_ROWS
    for series in range(len(SPACINGS)):
        series_blocks = [row for row in block_stats if row[0] == series]
        assert len(series_blocks) <= 4 * LENGTH / BLOCK_ROWS
        boundaries = [boundary for row in series_blocks for boundary in row[1:4]]
        assert boundaries == sorted(boundaries)


def test_long_and_short_series_levels_match_single_window_sql(spark, tables):
    levels_df = levels.running_levels(
        read_table(spark, tables, "series_steps"), BLOCK_ROWS
    )
    columns = levels.centered_level().alias("centered"), levels.rescaled_level().alias(
        "scaled"
    )
    result = levels_df.select(*SERIES_KEY, "pos", *columns)
    assert_matches_sql(result, tables, bands_sql.NORMALIZED_SERIES)
    # Short series need one source scan; long series are read from their materialized levels table.
    assert get_executed_plan(result).count("delta:double>") == 1


def test_current_levels_handle_any_number_of_blocks(spark, tables):
    valid_df = levels.filter_valid_steps(read_table(spark, tables, "series_steps"))
    summaries_df = levels.summarize_blocks(
        valid_df.withColumn("block", floor_div(col("pos"), 8))
    )
    sql = f"SELECT * EXCLUDE (flagged) FROM ({results_sql.CURRENT_LEVELS})"
    assert_matches_sql(levels.current_levels(summaries_df, BLOCK_ROWS), tables, sql)
