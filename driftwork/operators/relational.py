"""Relational DataFrame helpers shared across operator modules."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    sequence,
    try_divide,
)

from driftwork.functions.nesting import struct_of
from driftwork.functions.numbers import ascending_sequence

# Maximum number of rows generated per chunk when expanding an input row.
EXPANSION_CHUNK_SIZE = 16_384

# Row count at which a key causes a straggler task, and the expected sample size for such a key.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SAMPLE_ROWS = 50


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a materialized lookup table with one row per key.

    Spark broadcasts `lookup_df` if its files are small. Otherwise it splits a hot key across tasks,
    but only if no downstream step reuses the join's partitioning. A null-safe join prevents that
    reuse, so a subsequent `groupBy` partially aggregates and shuffles by its own columns.
    """
    return join_null_safe(rows, lookup_df, keys, how)


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], row_threshold: int = HOT_KEY_ROWS
) -> bool:
    """Estimate from a sample of the key columns whether any key has at least `row_threshold` rows."""
    fraction = min(HOT_KEY_SAMPLE_ROWS / row_threshold, 1.0)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not sample_counts.filter(col("count") >= fraction * row_threshold).isEmpty()


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Use before joining a DataFrame to its own aggregate.

    Spark would infer this filter for only one branch. Applying it to both lets them reuse a shuffle.
    """
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame with its current partitioning and unpersist it when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def normalize_shares(
    cells: DataFrame, group_cols: Sequence[str], weight: str = "balance"
) -> DataFrame:
    """Add `share`, each cell's fraction of its group's total weight. Expects aggregated cells."""
    group_weight = F.sum(weight).over(Window.partitionBy(*group_cols))
    share = try_divide(col(weight).cast("double"), group_weight.cast("double"))
    return cells.withColumn("share", share)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected column's expression into every filter that references it. A generator
    acts as an optimization barrier, and this one yields exactly one row per input row.
    """
    return rows.select("*", inline(array(struct_of(**columns))))


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count for work that is much more expensive than its input size suggests."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def expand_range(
    rows: DataFrame, keys: Sequence[str], start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, stored in `output_col`.

    Ranges are split into chunks and repartitioned by `keys` and chunk before being exploded, so a
    very long range is distributed across many tasks.
    """
    chunks = rows.withColumn("_last", end.cast("long")).withColumn(
        "_first",
        explode(
            ascending_sequence(start.cast("long"), col("_last"), EXPANSION_CHUNK_SIZE)
        ),
    )
    chunk_end = least(col("_first") + (EXPANSION_CHUNK_SIZE - 1), "_last")
    return (
        chunks.repartition(estimate_task_count(rows), *keys, "_first")
        .withColumn(output_col, explode(sequence("_first", chunk_end)))
        .drop("_first", "_last")
    )
