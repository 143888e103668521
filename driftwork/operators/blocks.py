"""Split long keyed sequences into blocks of bounded size, regardless of position spacing.

Fixed-width ranges would produce one block per row for sparse positions such as timestamps, giving
as many block summaries as rows. The width is therefore estimated per sequence, and re-estimated
within any block that is still oversized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    try_subtract,
)

from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# A group is split only when its row count exceeds this multiple of the target block size.
BLOCK_SIZE_FACTOR = 4

# Each split narrows a range by at least this factor, which bounds the number of passes.
MIN_SPLITS = 64

MAX_SPAN = 2**63 - 1


def measure_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, block_rows: int
) -> DataFrame:
    """Return one row per group, with `crowded` flagging groups too large for a single task.

    `width` is a power of two, chosen so an `order_col` range that wide has about `block_rows` rows.
    """
    row_count = count("*")
    span = coalesce(
        try_subtract(F.max(order_col).cast("long"), F.min(order_col)), lit(MAX_SPAN)
    )
    uniform_width = span / greatest(row_count / block_rows, lit(MIN_SPLITS))
    width = F.pow(2.0, floor(log2(greatest(uniform_width, lit(block_rows))))).cast(
        "long"
    )
    is_skewed = row_count > BLOCK_SIZE_FACTOR * block_rows
    return df.groupBy(*keys).agg(is_skewed.alias("crowded"), width.alias("width"))


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, block_rows: int
) -> DataFrame:
    """Return the skewed groups and their `width`, materialized as a scratch table."""
    return filter_skewed_groups(measure_groups(df, keys, order_col, block_rows))


def filter_skewed_groups(group_stats: DataFrame) -> DataFrame:
    """Filter the output of `measure_groups` to the skewed groups and materialize them."""
    return materialize(group_stats.filter("crowded").drop("crowded"))


def split_into_blocks(
    df: DataFrame,
    skewed_groups: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_rows: int,
) -> DataFrame:
    """Return the rows in `skewed_groups`, each with `block`, the start of its `order_col` range.

    Blocks have at most `BLOCK_SIZE_FACTOR * block_rows` distinct positions. Duplicates share a block.
    """
    block_keys = [*keys, "block"]
    block_start = col(order_col).bitwiseAND(-col("width"))
    with_blocks = (
        join_hot_keys(df, skewed_groups, keys)
        .withColumn("block", block_start)
        .drop("width")
    )
    while not skewed_groups.filter(
        col("width") > BLOCK_SIZE_FACTOR * block_rows
    ).isEmpty():
        skewed_groups = find_skewed_groups(
            with_blocks, block_keys, order_col, block_rows
        )
        with_blocks = (
            join_hot_keys(with_blocks, skewed_groups, block_keys, "left")
            .withColumn("block", coalesce(block_start, "block"))
            .drop("width")
        )
    return with_blocks
