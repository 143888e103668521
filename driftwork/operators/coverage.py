"""Check a table's coverage of expected key combinations.

Null keys group together within a table but never match in joins, so an expected combination
containing a null is always reported as missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when


def coverage_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key combination, including duplicates."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def missing_combinations(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct key combinations in `expected` that are missing from `actual`."""
    actual_keys = actual.select(*keys).distinct()
    return expected.select(*keys).distinct().join(actual_keys, list(keys), "left_anti")


def reconcile(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Count covered, missing and unexpected combinations for each value of the key `by`."""
    expected_keys = expected.select(*keys).distinct().withColumn("wanted", lit(True))
    is_expected = col("wanted").isNotNull()
    is_present = col("row_count").isNotNull()
    return (
        expected_keys.join(coverage_counts(actual, keys), list(keys), "full")
        .groupBy(by)
        .agg(
            count_if(is_expected).alias("expected"),
            count_if(is_expected & is_present).alias("covered"),
            count_if(~is_present).alias("missing"),
            count_if(~is_expected).alias("unexpected"),
            F.sum(when(is_expected, 0).otherwise(col("row_count"))).alias(
                "unexpected_rows"
            ),
        )
        .withColumn("coverage", try_divide("covered", "expected"))
    )
