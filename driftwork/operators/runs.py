"""Merge consecutive rows into runs (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from driftwork.functions.numbers import floor_div

BLOCK_ROWS = 16_384


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per maximal run of consecutive `index_col` values, which must be unique per key.

    Outputs `first`, `last`, `length` and each column in `aggregations`, whose functions must be
    associative, like `min`, `max` or `sum`. Runs are first found within blocks of the index. Only
    partial runs that touch a block boundary, at most two per block, are merged in a per-key window.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    length = col("last") - col("first") + 1
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "block").orderBy(index_col)
    )
    partial_runs = (
        df.withColumn("block", floor_div(col(index_col), block_rows))
        .withColumn("piece", col(index_col) - row_number)
        .groupBy(*keys, "block", "piece")
        .agg(
            F.min(index_col).alias("first"), F.max(index_col).alias("last"), *agg_exprs
        )
    )
    is_interior = (col("first") % block_rows != 0) & (
        (col("last") + 1) % block_rows != 0
    )
    cumulative_length = F.sum(length).over(
        Window.partitionBy(*keys, "block").orderBy("first")
    )
    return (
        partial_runs.withColumn("block", when(is_interior, col("block")))
        .withColumn("run", col("last") - cumulative_length)
        .groupBy(*keys, "block", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *agg_exprs)
        .select(*keys, "first", "last", length.alias("length"), *aggregations)
    )
