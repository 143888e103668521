"""Generate prefix-filter signatures from single rare tokens and combinations of frequent tokens.

Each set's tokens are sorted by ascending frequency. A similar set lacks only a few of them, so the
two sets must overlap within a short prefix. Frequent tokens produce too many false positives, so
tokens in high-frequency classes are indexed only in combinations of k, and the prefix is extended
until any similar set is guaranteed to share one (Wang et al. 2016, "Local similarity search for
unstructured text"). Each frequency class is hash-partitioned into buckets (lanes), and only tokens
in the same bucket are combined, which keeps the index size linear.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from driftwork.llm import arrays
from driftwork.llm.shingles import meets_threshold
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# Approximate number of tokens per slice when generating signatures.
SLICE_TOKENS = 200_000


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a given Jaccard threshold.

    Tokens that occur in at most `class_limits[0]` sets are indexed individually, those in at most
    `class_limits[1]` sets are indexed in pairs, and so on.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def _lanes(self, size: int) -> int:
        """Return the bucket count for a set of this size, or 0 for a very small set.

        The count is a power of two small enough that any similar set must share a full token
        combination in at least one bucket.
        """
        max_uncombined = max(1, sum(range(len(self.class_limits) + 1)))
        max_buckets = (math.ceil(self.threshold * size) - 1) // (2 * max_uncombined)
        return (1 << max_buckets.bit_length()) >> 1

    def _layouts(self, size: int) -> Iterator[int]:
        """Yield every bucket count a set needs, since a pair matches on its smaller set's count."""
        num_buckets = self._lanes(size)
        min_buckets = self._lanes(math.ceil(self.threshold * size))
        while num_buckets > min_buckets:
            yield num_buckets
            num_buckets //= 2
        yield min_buckets

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each signature to the number of tokens a candidate lacks if it first matches there.

        `tokens` holds only the tokens that also occur in other sets, rarest first. The remaining
        `size - len(tokens)` tokens are unique to this set and sort before them.
        """
        max_misses = size - math.ceil(self.threshold * size)
        misses_by_signature = {}
        for num_buckets in self._layouts(size):
            buckets = defaultdict(list)
            misses = size - len(tokens)
            for token, frequency in zip(tokens, frequencies, strict=True):
                if misses > max_misses:
                    break
                frequency_class = (
                    bisect_left(self.class_limits, frequency) if num_buckets else 0
                )
                bucket = (
                    buckets[frequency_class, token % num_buckets]
                    if frequency_class
                    else []
                )
                for other_tokens in combinations(bucket, frequency_class):
                    signature = reduce(xor, other_tokens, token)
                    misses_by_signature[signature] = min(
                        misses, misses_by_signature.get(signature, misses)
                    )
                misses += len(bucket) >= frequency_class
                bucket.append(token)
        return misses_by_signature


def order_tokens(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `size`, shared `tokens` (rarest first) and their `frequencies` for each `doc_id`.

    Sets that share too few tokens to meet the similarity threshold are dropped.
    """
    tokens_df = sets_df.selectExpr(
        "doc_id", "size(shingles) AS size", "explode(shingles) AS token"
    )
    counts_df = tokens_df.groupBy("token").agg(count("*").alias("frequency"))
    shared_df = join_hot_keys(
        tokens_df, materialize(counts_df.filter(col("frequency") > 1)), ["token"]
    )
    ranked_tokens = sort_array(collect_list(struct("frequency", "token")))
    return (
        shared_df.groupBy("doc_id", "size")
        .agg(ranked_tokens.alias("ranked"))
        .filter(meets_threshold(F.size("ranked"), col("size"), threshold))
        .selectExpr(
            "doc_id",
            "size",
            "ranked.token AS tokens",
            "ranked.frequency AS frequencies",
        )
    )


def index_prefixes(ordered_df: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build an inverted index with columns `signature`, `doc_id`, `size`, `misses` and `reach`.

    `reach` is the size of the largest set that could still be similar while lacking `misses`
    tokens. Any two similar sets share a signature at which neither set's size exceeds the other's
    `reach`.
    """

    def build_entries(sets: pa.RecordBatch) -> pa.RecordBatch:
        columns = (sets[name].to_pylist() for name in ("size", "tokens", "frequencies"))
        signature_maps = list(map(scheme.signatures, *columns))
        pairs = np.array(
            [pair for mapping in signature_maps for pair in mapping.items()], np.int64
        ).reshape(-1, 2)
        metadata = sets.select(["doc_id", "size"]).take(
            arrays.parent_indices(list(map(len, signature_maps)))
        )
        return metadata.append_column("signature", pairs[:, 0]).append_column(
            "misses", pairs[:, 1]
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(
                arrays.list_lengths(batch["tokens"]), SLICE_TOKENS
            ):
                yield build_entries(batch[row_slice])

    numerator, denominator = scheme.threshold.as_integer_ratio()
    index_df = ordered_df.mapInArrow(
        index_batches, "doc_id bigint, size int, signature bigint, misses bigint"
    )
    max_match_size = expr(
        f"(size - misses) * {numerator + denominator} div {numerator} - size"
    )
    return index_df.withColumn("reach", max_match_size)
