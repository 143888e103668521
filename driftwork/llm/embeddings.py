"""Near-duplicate detection for embeddings using multi-pass random-projection LSH.

Each pass hashes the vectors with its own random hyperplanes and sorts them by their sign bits, so
similar vectors tend to sort close together (Charikar 2002). Each vector is compared with a window
of its neighbours. If more vectors share a hash prefix than fit in the window, it expands to cover
the whole bucket, so a large cluster of near duplicates neither loses pairs nor masks other pairs.

The sorted vectors are split into blocks, and each task compares one tile (a pair of blocks) at a
time. Every vector carries its windows for all passes, so a pair is emitted only by the first pass
that compares it, and no shuffle is needed to deduplicate pairs across passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from driftwork.functions.nesting import struct_of
from driftwork.llm import arrays
from driftwork.llm.components import connected_components, to_star_edges, with_root
from driftwork.llm.frames import deduplicate_by_key, with_rank, with_group_aggregates
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

SIGN_BITS = 63

# Number of rows in a block that are compared with their windows per matrix multiplication.
STRIP_ROWS = 256


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the cosine search.

    The number of passes is chosen so that a pair at exactly `threshold` is found with probability
    `recall`, regardless of the data. Recall is higher for more similar pairs.
    """

    threshold: float = 0.9
    recall: float = 0.999
    window: int = 512
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def leading_bits(self, num_vectors: int) -> int:
        """Return the hash prefix length that gives about `window` vectors per bucket."""
        return max(1, round(math.log2(max(num_vectors, 1) / self.window)))

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed for `num_vectors` distinct vectors."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.leading_bits(
            num_vectors
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    matrix = arrays.list_values(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _lsh_sort_keys(vector_col: str, num_passes: int, seed: int) -> Column:
    """Return one sort key per pass, packing the signs of a vector's projections into an integer."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = arrays.list_lengths(vectors)
        keys = np.zeros((len(vectors), num_passes), np.int64)
        for dim in np.unique(dims).tolist():
            matrix = _to_scaled_matrix(vectors.filter(dims == dim))
            for pass_idx in range(num_passes):
                rng = np.random.default_rng([seed, pass_idx, dim])
                sign_bits = matrix @ rng.standard_normal((dim, SIGN_BITS)) > 0
                keys[dims == dim, pass_idx] = sign_bits @ (1 << np.arange(SIGN_BITS))
        return arrays.to_list_array(
            np.arange(len(vectors) + 1) * num_passes, keys.ravel()
        )

    return arrow_udf(hash_vectors, "array<bigint>")(vector_col)


def _deduplicate_vectors(
    vectors: DataFrame, key: str, vector_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors with their `copies`, and each id's `representative`."""
    selected = vectors.select(
        col(key).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    cleaned = deduplicate_by_key(selected, "id", "vector").withColumn(
        "vector", when(is_valid, col("vector"))
    )
    distinct = materialize(
        cleaned.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("representative"), count("*").alias("copies"))
    )
    members = join_hot_keys(cleaned, distinct, ["vector"], "left").select(
        "id",
        coalesce("representative", "id").alias("representative"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    return distinct.withColumnRenamed("representative", "id"), members


def _assign_rank_windows(distinct: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Compute each vector's sort `rank` and its window bounds (`first`, `last`) for every pass."""
    num_vectors = distinct.count()
    keys = posexplode(_lsh_sort_keys("vector", search.passes(num_vectors), search.seed))
    hashed = distinct.select(
        "id", size("vector").alias("length"), keys.alias("pass", "key")
    )
    ranked = with_rank(materialize(hashed), ["pass", "length", "key", "id"])
    ranked = ranked.withColumn(
        "key", shiftright("key", SIGN_BITS - search.leading_bits(num_vectors))
    )
    ranked = with_group_aggregates(
        ranked, ["pass", "length", "key"], low=F.min("rank"), high=F.max("rank")
    )
    rank = col("rank")
    window = struct_of(
        number=col("pass"),
        rank=rank,
        first=least("low", greatest(rank - search.window, lit(0))),
        last=greatest("high", rank + search.window),
    )
    return ranked.groupBy("id").agg(sort_array(collect_list(window)).alias("windows"))


def _group_into_tiles(distinct: DataFrame, search: CosineSearchConfig) -> GroupedData:
    """Group vectors by pass and by the block pairs that their windows span."""
    own_block, first_block, last_block = (
        floor(col("window")[field] / search.block_rows)
        for field in ("rank", "first", "last")
    )
    return (
        distinct.join(_assign_rank_windows(distinct, search), "id")
        .select("*", posexplode("windows").alias("pass", "window"))
        .withColumn("other", explode(sequence(first_block, last_block)))
        .select(
            *("id", "vector", "copies", "pass", "windows.rank", "windows.first"),
            size("vector").alias("length"),
            least(own_block, "other").alias("low"),
            greatest(own_block, "other").alias("high"),
        )
        .groupBy("pass", "length", "low", "high")
    )


def _find_tile_pairs(
    tile: pa.Table, search: CosineSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of row indices and cosines for matching pairs not found by an earlier pass."""
    pass_idx, low_block, high_block = (
        tile[name][0].as_py() for name in ("pass", "low", "high")
    )
    ranks, window_starts = (
        arrays.list_values(tile[name]).reshape(len(tile), -1)
        for name in ("rank", "first")
    )
    rank = ranks[:, pass_idx]
    window_start = window_starts[:, pass_idx]
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(rank)
    low_rows, high_rows = (
        order[rank[order] // search.block_rows == block]
        for block in (low_block, high_block)
    )
    for start in range(0, len(high_rows), STRIP_ROWS):
        batch = high_rows[start : start + STRIP_ROWS]
        begin, end = np.searchsorted(
            rank[low_rows], [window_start[batch].min(), rank[batch[-1]]]
        )
        candidates = low_rows[begin:end]
        cosines = (
            vectors[batch]
            @ vectors[candidates].T
            / np.outer(norms[batch], norms[candidates])
        )
        row, column = np.nonzero(cosines >= search.threshold)
        left = batch[row]
        right = candidates[column]
        cosine = cosines[row, column]
        is_new = (window_start[left] <= rank[right]) & (rank[right] < rank[left])
        for prev_pass in range(pass_idx):
            left = left[is_new]
            right = right[is_new]
            cosine = cosine[is_new]
            is_new = ranks[left, prev_pass] < window_starts[right, prev_pass]
            is_new |= ranks[right, prev_pass] < window_starts[left, prev_pass]
        if is_new.any():
            yield left[is_new], right[is_new], cosine[is_new]


def find_cosine_pairs(
    vectors: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    *,
    search: CosineSearchConfig = CosineSearchConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs (`low_id`, `high_id`, `cosine`) of distinct vectors and an id mapping.

    The mapping gives each `id` its `representative`, the smallest id with the same vector.
    """
    distinct, members = _deduplicate_vectors(vectors, key, vector_col)

    def collect_pairs(tile: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        column_chunks = zip(
            (empty, empty, empty / 1), *_find_tile_pairs(tile, search), strict=True
        )
        left, right, cosine = map(np.concatenate, column_chunks)
        low_ids, high_ids = np.sort(
            tile["id"].to_numpy()[np.stack([left, right])], axis=0
        )
        return pa.table({"low_id": low_ids, "high_id": high_ids, "cosine": cosine})

    schema = "low_id bigint, high_id bigint, cosine double"
    return _group_into_tiles(distinct, search).applyInArrow(
        collect_pairs, schema
    ), members.drop("copies")


def find_near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    *,
    search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return each id's `n_links`, `component_id` and `kept`, true for a component's smallest id.

    Pairs are verified by cosine similarity in double precision, and tasks emit only match counts
    and a spanning forest. Identical vectors always match. Vectors that are null, empty or zero, or
    that contain null or non-finite values, never match; nor do vectors of different dimensions.
    Rows are deduplicated with `deduplicate_by_key`, and all other columns are ignored.
    """
    distinct, members = _deduplicate_vectors(vectors, key, vector_col)

    def summarise_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        for left, right, _ in _find_tile_pairs(tile, search):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots_differ = root[left] != root[right]
            old_roots, new_roots = to_star_edges(
                root[left[roots_differ]], root[right[roots_differ]]
            )
            root[old_roots] = new_roots
            root = root[root]
        return pa.table({"node": ids, "root": ids[root], "links": degrees}).filter(
            degrees > 0
        )

    schema = "node bigint, root bigint, links bigint"
    summaries = materialize(
        _group_into_tiles(distinct, search).applyInArrow(summarise_tile, schema)
    )
    roots = connected_components(summaries.select("node", "root"))
    total_degrees = summaries.groupBy(col("node").alias("representative")).agg(
        F.sum("links").alias("links")
    )
    members = join_hot_keys(
        members, materialize(total_degrees), ["representative"], "left"
    )
    return with_root(members, roots, "representative", "component_id").select(
        col("id").alias(key),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )
