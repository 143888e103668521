"""Convert texts to sets of hashed word shingles and find near-duplicate candidates.

Most shingles in a corpus occur in only one text. A text with too many unique shingles cannot be
similar to any other, so it can be pruned before the similarity join. Pruning shuffles four bytes
per shingle, batched into per-bucket records.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftwork.llm import arrays
from driftwork.llm.arrays import Words
from driftwork.llm.frames import broadcast_if_small
from driftwork.operators.relational import estimate_task_count

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Target bucket size and minimum number of buckets for counting shingles.
SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 128

# Each record holds a 32-bit key for every shingle that a slice of texts sends to one bucket.
# Owners are run-length encoded: the first `runs[0]` keys belong to the set `owners[0]`, and so on.
BUCKET_RECORD_SCHEMA = (
    "bucket bigint, keys array<int>, owners array<bigint>, runs array<int>"
)

# Sentinel owner for shingles already known to be shared. Real owner IDs are always odd.
NO_OWNER = 0


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's sorted, distinct 64-bit hashes of `width` consecutive words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    lengths = np.diff(words.bounds)
    positions = arrays.positions_in_runs(lengths)
    remaining = np.repeat(lengths, lengths) - positions
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> 32
        shingles[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
    shingles = shingles[(remaining >= width) | (positions == 0)].view(np.int64)

    offsets = arrays.lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][lengths > 0]] = True
    return arrays.filter_list_elements(
        arrays.to_list_array(offsets, shingles), is_first_occurrence
    )


def _digests(sets: pa.ListArray) -> np.ndarray:
    """Hash each set into two 64-bit halves. The first is forced odd and used as its `owner` ID."""
    offsets = arrays.lengths_to_offsets(arrays.list_lengths(sets))
    set_bytes = arrays.to_binary_array(arrays.list_values(sets), offsets).to_pylist()
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, set_bytes)), np.int64)
    return halves.reshape(-1, 2) | np.array([1, 0])


def extract_shingles(text_col: str, width: int) -> Column:
    """Return each text's shingle set as an array column."""
    return arrays.map_text_batches(
        partial(shingle_sets, width=width), text_col, "array<bigint>"
    )


def describe_sets(docs_df: DataFrame, width: int) -> DataFrame:
    """Return the shingle set's `size` and fingerprint (`owner`, `check`) for each `doc_id`."""

    def describe(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        owner, checksum = _digests(sets).T
        size = arrays.list_lengths(sets).astype(np.int64)
        return arrays.to_struct_array(size=size, owner=owner, check=checksum)

    schema = "size bigint, owner bigint, check bigint"
    summary = arrays.map_text_batches(describe, "text", schema)
    return docs_df.select("doc_id", summary.alias("facts")).select("doc_id", "facts.*")


def _bucket_shingles(sets: pa.ListArray, num_buckets: int) -> Iterator[pa.RecordBatch]:
    """Partition a slice's shingles into buckets, emitting each only once to avoid hot keys.

    Shingles shared within the slice are counted map-side, and the per-set counts are emitted in a
    record with null `keys`.
    """
    owners, first_indices = np.unique(_digests(sets)[:, 0], return_index=True)
    sets = sets.take(first_indices)
    shingles = arrays.list_values(sets)
    set_indices = arrays.parent_indices(arrays.list_lengths(sets))
    sorted_shingles = np.sort(shingles)
    duplicates = np.unique(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    )
    is_shared = pc.is_in(shingles, pa.array(duplicates)).to_numpy(zero_copy_only=False)
    overlapping_sets, shared_counts = np.unique(
        set_indices[is_shared], return_counts=True
    )

    hashes = np.concatenate([shingles[~is_shared], duplicates])
    owner_ids = np.concatenate(
        [owners[set_indices[~is_shared]], np.full(len(duplicates), NO_OWNER)]
    )
    bucket_ids = (hashes >> 32) % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    hashes = hashes[order]
    owner_ids = owner_ids[order]
    bucket_ids = bucket_ids[order]
    is_bucket_boundary = np.diff(bucket_ids, prepend=-1, append=-1) != 0
    bucket_offsets = np.flatnonzero(is_bucket_boundary)
    run_offsets = np.flatnonzero(
        is_bucket_boundary | (np.diff(owner_ids, prepend=0, append=0) != 0)
    )
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    column_names = ["bucket", "keys", "owners", "runs"]
    if len(hashes):
        keys = arrays.to_list_array(bucket_offsets, hashes.astype(np.int32))
        run_owners = arrays.to_list_array(
            bucket_run_offsets, owner_ids[run_offsets[:-1]]
        )
        run_lengths = arrays.to_list_array(
            bucket_run_offsets, np.diff(run_offsets).astype(np.int32)
        )
        batch = pa.record_batch(
            [bucket_ids[bucket_offsets[:-1]], keys, run_owners, run_lengths],
            column_names,
        )
        yield batch
        partial_counts = [
            [owners[0] % num_buckets],
            [None],
            [owners[overlapping_sets]],
            [shared_counts],
        ]
        yield pa.record_batch(partial_counts, schema=batch.schema)


def _count_shared(parcels: pa.Table) -> pa.Table:
    """Count each owner's shingles that also occur in another set, given one bucket's records."""
    key_records = parcels.filter(parcels["keys"].is_valid())
    keys = arrays.list_values(key_records["keys"]).astype(np.int64)
    owner_ids = np.repeat(
        arrays.list_values(key_records["owners"]),
        arrays.list_values(key_records["runs"]),
    )
    packed_keys = np.sort(keys << 32 | np.arange(len(keys)))
    keys = packed_keys >> 32
    owner_ids = owner_ids[packed_keys & 0xFFFFFFFF]
    is_same_key = keys[1:] == keys[:-1]
    group_ids = arrays.lengths_to_offsets(~is_same_key)[: len(keys)]
    is_shared = np.zeros(len(keys), bool)
    is_shared[group_ids[1:][is_same_key & (owner_ids[1:] != owner_ids[:-1])]] = True
    owners, counts = np.unique(
        owner_ids[is_shared[group_ids] & (owner_ids != NO_OWNER)], return_counts=True
    )

    partial_counts = parcels.filter(parcels["keys"].is_null())
    return pa.table(
        {
            "owner": np.concatenate(
                [owners, arrays.list_values(partial_counts["owners"])]
            ),
            "shared": np.concatenate(
                [counts, arrays.list_values(partial_counts["runs"])]
            ),
        }
    )


def meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check whether `count / total >= threshold` using exact integer arithmetic."""
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def find_candidate_sets(
    docs_df: DataFrame, distinct_sets_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return `doc_id` and `shingles` for distinct sets that share enough shingles with other sets.

    `distinct_sets_df` holds the `representative`, `owner` and `size` of each distinct set. Hash
    collisions and duplicates can only increase a set's shared shingle count, so no set with a near
    duplicate is dropped.
    """
    total_shingles = distinct_sets_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        estimate_task_count(docs_df),
        MIN_BUCKETS,
    )

    def emit_bucket_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(arrays.byte_lengths(batch["text"])):
                yield from _bucket_shingles(
                    shingle_sets(batch["text"][row_slice], width), num_buckets
                )

    # Sort so that a retried task produces the same slices, since its records depend on each other.
    texts_df = docs_df.sortWithinPartitions("doc_id").select(
        arrays.sanitize_text("text").alias("text")
    )
    shared_counts_df = (
        texts_df.mapInArrow(emit_bucket_records, BUCKET_RECORD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_shared, "owner bigint, shared bigint")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )
    is_candidate = meets_threshold(col("shared"), col("size"), threshold)
    candidates_df = distinct_sets_df.join(shared_counts_df, "owner").filter(
        is_candidate
    )
    candidates_df = broadcast_if_small(
        candidates_df.select(col("representative").alias("doc_id"))
    )
    return docs_df.join(candidates_df, "doc_id", "semi").select(
        "doc_id", extract_shingles("text", width).alias("shingles")
    )
