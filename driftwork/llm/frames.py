"""DataFrame helpers shared by the corpus operators. All use only built-in Spark functions."""

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    from_json,
    inline,
    lit,
    log2,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's index in its partition.
ROW_POSITION_BITS = 33

# Above this many ids, use a shuffle join instead of a broadcast.
MAX_BROADCAST_IDS = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric terms in order. Null text yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed rows such as settings or model weights in the plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest `order_col` for each `key`, dropping rows with a null key.

    Keys are counted first, so full rows are not shuffled when there are no duplicates.
    """
    df = df.dropna(subset=key)
    if (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .isEmpty()
    ):
        return df
    max_row = max_by(struct("*"), struct(order_col))
    return df.groupBy(key).agg(max_row.alias("_row")).select("_row.*")


def select_texts_by_id(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select the given columns as `doc_id` and `text`, deduplicated by id."""
    selected = docs.select(
        col(key).cast("bigint").alias("doc_id"), col(text).alias("text")
    )
    return deduplicate_by_key(selected, "doc_id", "text")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this spreads a hot key across tasks."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return join_hot_keys(df, materialize(df.groupBy(*keys).agg(*agg_exprs)), keys)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize a table of 8-byte values and add a broadcast hint if its row count is small."""
    ids = materialize(ids)
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows deterministically, using a hash of `key`."""
    key_hash = pmod(xxhash64(key), lit(2**62))
    candidates = df.filter(key_hash / 2**62 * df.count() < 2 * max_rows)
    return candidates.distinct().orderBy(key_hash, *df.columns).limit(max_rows)


def keep_most_frequent(
    counts: DataFrame, max_rows: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep up to `max_rows` rows with the highest `count` in each group.

    The cutoff comes from a log-scale histogram (eight bins per doubling, at most 512 per group),
    so the input is never sorted. Rows in the same bin are kept or dropped together.
    """
    binned = counts.withColumn("_bin", floor(log2("count") * 8))
    bin_window = Window.partitionBy(*by).orderBy(desc("_bin"))
    histogram = binned.groupBy(*by, "_bin").agg(count("*").alias("rows"))
    top_bins = histogram.withColumn("rows", F.sum("rows").over(bin_window)).filter(
        col("rows") <= max_rows
    )
    return binned.join(broadcast(top_bins), [*by, "_bin"], "semi").drop("_bin")


def with_rank(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add `rank`, a zero-based global row number, without a single-partition sort."""
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = materialize(ordered.withColumn("rank", monotonically_increasing_id()))
    indexed = indexed.withColumn("_part", shiftright("rank", ROW_POSITION_BITS))
    offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    partition_offsets = (
        indexed.groupBy("_part").count().select("_part", offset.alias("_earlier"))
    )
    rank = col("_earlier") + col("rank") % 2**ROW_POSITION_BITS
    ranked = indexed.join(broadcast(partition_offsets), "_part").withColumn(
        "rank", rank
    )
    return ranked.drop("_part", "_earlier")
