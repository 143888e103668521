"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Identical sets are deduplicated, sets with too little overlap with the corpus are pruned, and
candidates are generated from prefix signatures (see `prefixes`). Candidate pairs are never listed.
Sets are grouped into bounded blocks, and each task verifies a tile (a pair of blocks) with a
matrix multiplication.

When only groups are needed, each set is first verified against the centers of its signature
buckets, and then against growing samples of its other candidates. This connects a cluster of near
duplicates in linear work. The last pass verifies every candidate that is still in another group.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from driftwork.llm import arrays, prefixes, shingles
from driftwork.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    to_star_edges,
    with_root,
)
from driftwork.llm.frames import (
    broadcast_if_small,
    select_texts_by_id,
    deduplicate_by_key,
    with_group_aggregates,
)
from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

# Number of bucket centers each set is compared with before the remaining candidates are verified.
INITIAL_CANDIDATES = 2

# Factor by which the number of candidate blocks grows with each pass.
PARTNER_GROWTH = 8

# Minimum weight of a set in tokens when sizing blocks, which also bounds the sets per block.
MIN_SET_WEIGHT = 128

# Number of token columns per matrix multiplication when verifying two blocks.
MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching texts with `width`-word shingle similarity of at least `threshold`.

    The other fields affect performance but not the result: the `PrefixScheme` class limits, the
    block size, and the number of blocks per signature a set is compared with in the first pass.
    """

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)
    block_tokens: int = 65_536
    first_partners: int = 32

    def __post_init__(self):
        if (
            min(self.width, self.block_tokens, self.first_partners) < 1
            or not 0 < self.ratio <= 1
        ):
            raise ValueError(
                "sizes must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class _SignatureIndex:
    """The document-to-representative mapping, the candidate sets and their signature entries."""

    members: DataFrame
    sets: DataFrame
    entries: DataFrame


def _passes_size_filter(left: str, right: str) -> Column:
    return expr(f"{left}.size <= {right}.reach AND {right}.size <= {left}.reach")


def _build_index(docs: DataFrame, similarity: JaccardConfig) -> _SignatureIndex:
    width = similarity.width
    threshold = similarity.ratio
    summaries = materialize(shingles.describe_sets(docs, width))
    dedup_keys = ["owner", "check", "size"]
    non_empty = summaries.filter(col("size") > 0)
    representatives = materialize(
        non_empty.groupBy(dedup_keys).agg(F.min("doc_id").alias("representative"))
    )
    members = join_hot_keys(summaries, representatives, dedup_keys, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("representative", "doc_id").alias("representative"),
    )

    sets = materialize(
        shingles.find_candidate_sets(docs, representatives, width, threshold)
    )
    sets = materialize(prefixes.order_tokens(sets, threshold))
    scheme = prefixes.PrefixScheme(threshold, similarity.class_limits)
    entries = materialize(prefixes.index_prefixes(sets, scheme))
    buckets = entries.groupBy("signature").agg(
        count("*").alias("holders"),
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "widest"
        ),
        min_by("doc_id", struct("misses", "doc_id")).alias("centre"),
    )
    buckets = materialize(buckets.filter(col("holders") > 1).drop("holders"))
    entries = entries.withColumn("own", struct("size", "reach"))
    entries = join_hot_keys(entries, buckets, ["signature"]).filter(
        _passes_size_filter("own", "widest")
    )
    return _SignatureIndex(members, sets.drop("frequencies"), entries)


def _find_center_pairs(index: _SignatureIndex, threshold: Fraction) -> DataFrame:
    """Return verified matches between each set and the centers it shares most signatures with."""
    overlap_window = Window.partitionBy("doc_id").orderBy(desc("count"), "centre")
    candidates = (
        index.entries.filter(col("doc_id") != col("centre"))
        .groupBy("doc_id", "centre")
        .count()
        .withColumn("choice", row_number().over(overlap_window))
        .filter(col("choice") <= INITIAL_CANDIDATES)
    )
    centers = index.sets.toDF("centre", "centre_size", "centre_tokens")
    pairs = join_hot_keys(candidates.join(index.sets, "doc_id"), centers, ["centre"])
    overlap = F.size(array_intersect("tokens", "centre_tokens"))
    total_size = col("size").cast("bigint") + col("centre_size")
    is_match = shingles.meets_threshold(
        overlap, total_size, threshold / (1 + threshold)
    )
    return pairs.filter(is_match).select("doc_id", "centre")


def _assign_blocks(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Return each `doc_id` with its `group` and a `block` that co-locates likely matches.

    Large groups get dedicated blocks. Other sets are keyed by their smallest shared token (MinHash).
    """
    weight = greatest(F.size("tokens"), lit(MIN_SET_WEIGHT)).alias("weight")
    set_stats = sets.select(
        "doc_id", "group", weight, array_min("tokens").alias("family")
    )
    set_stats = with_group_aggregates(set_stats, ["group"], total=F.sum("weight"))
    blocking_key = when(col("total") > block_tokens, xxhash64("group")).otherwise(
        col("family")
    )
    set_stats = set_stats.withColumn("family", blocking_key).drop("total")
    set_stats = with_group_aggregates(set_stats, ["family"], total=F.sum("weight"))
    salt = pmod(xxhash64("doc_id"), ceil(col("total") / block_tokens))
    return materialize(
        set_stats.select("doc_id", "group", xxhash64("family", salt).alias("block"))
    )


def _candidate_tiles(
    sets: DataFrame, entries: DataFrame, block_tokens: int, sample_size: float
) -> tuple[GroupedData, bool]:
    """Group sets by the block pairs that contain candidates from different groups.

    About `sample_size` blocks are sampled per signature. The flag is true if that covers them all.
    """
    assignments = _assign_blocks(sets, block_tokens)
    block_stats = materialize(
        entries.join(assignments, "doc_id")
        .groupBy("signature", "block")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.min("group").alias("low"),
            F.max("group").alias("high"),
        )
    )
    aggregates = {
        "lowest": F.min("low"),
        "highest": F.max("high"),
        "blocks": count("*"),
    }
    block_stats = materialize(
        with_group_aggregates(block_stats, ["signature"], **aggregates).filter(
            "highest > lowest"
        )
    )
    # Probe only from blocks with a group above the signature's lowest, skipping connected clusters.
    probe_blocks = block_stats.filter("high > lowest")
    sample_hash = pmod(xxhash64("block", lit(sample_size)), lit(2**40)) / 2**40
    tiles = (
        probe_blocks.alias("one")
        .join(
            block_stats.filter(sample_hash * col("blocks") < sample_size).alias(
                "other"
            ),
            "signature",
        )
        .filter(
            (col("one.high") > col("other.low")) & _passes_size_filter("one", "other")
        )
        .select(sort_array(array("one.block", "other.block")).alias("tile"))
        .distinct()
        .withColumn("block", explode(array_distinct("tile")))
    )
    tiled_sets = sets.join(assignments.drop("group"), "doc_id").join(tiles, "block")
    return (
        tiled_sets.groupBy("tile"),
        block_stats.filter(col("blocks") > sample_size).count() == 0,
    )


def _count_overlaps(tokens: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    set_idx = arrays.parent_indices(arrays.list_lengths(tokens))
    _, token_idx, counts = np.unique(
        arrays.list_values(tokens), return_inverse=True, return_counts=True
    )
    col_offsets = arrays.lengths_to_offsets(counts > 1)
    set_idx = set_idx[counts[token_idx] > 1]
    col_idx = col_offsets[token_idx[counts[token_idx] > 1]]
    overlaps = np.zeros((len(tokens), len(tokens)), np.int64)
    for start in range(0, col_offsets[-1], MATRIX_COLUMNS):
        in_chunk = col_idx // MATRIX_COLUMNS == start // MATRIX_COLUMNS
        incidence = np.zeros(
            (len(tokens), min(MATRIX_COLUMNS, col_offsets[-1] - start)), np.float32
        )
        incidence[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the matching pairs between a tile's two blocks, or within a single-block tile."""
    ids, size, block = (tile[name].to_numpy() for name in ("doc_id", "size", "block"))
    overlap = _count_overlaps(tile["tokens"])
    union = size[:, None] - overlap + size
    is_match = (overlap * threshold.denominator >= union * threshold.numerator) & (
        ids[:, None] < ids
    )
    if block.min() != block.max():
        is_match &= block[:, None] != block
    low, high = np.nonzero(is_match)
    jaccard = overlap[low, high] / union[low, high]
    return pa.table({"low_id": ids[low], "high_id": ids[high], "jaccard": jaccard})


def find_similar_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    similarity: JaccardConfig = JaccardConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (`low_id`, `high_id`, `jaccard`) of distinct sets and an id mapping.

    The mapping gives each `doc_id` its `n_shingles` and its `representative`, the smallest id with
    the same set. A cluster of n near duplicates yields n^2 / 2 pairs; use `find_similar_groups` to
    avoid that cost.
    """
    index = _build_index(select_texts_by_id(docs, key, text), similarity)
    singleton_groups = index.sets.withColumn("group", col("doc_id"))

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity.ratio)

    tiles, _ = _candidate_tiles(
        singleton_groups, index.entries, similarity.block_tokens, math.inf
    )
    pairs = tiles.applyInArrow(verify, "low_id bigint, high_id bigint, jaccard double")
    return pairs, index.members


def find_similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    similarity: JaccardConfig = JaccardConfig(),
) -> DataFrame:
    """Return each id's `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts that are null or have no words never match. The threshold is inclusive. Documents are
    deduplicated with `deduplicate_by_key`, and all other columns are ignored.
    """
    index = _build_index(select_texts_by_id(docs, key, text), similarity)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        pairs = _verify_tile(tile, similarity.ratio)
        forest = to_star_edges(pairs["low_id"].to_numpy(), pairs["high_id"].to_numpy())
        return pa.table(forest, ["node", "root"])

    roots = connected_components(_find_center_pairs(index, similarity.ratio))
    sample_size = similarity.first_partners
    is_complete = False
    while not is_complete:
        sets = with_root(index.sets, roots, "doc_id", "group")
        tiles, is_complete = _candidate_tiles(
            sets, index.entries, similarity.block_tokens, sample_size
        )
        roots = connected_components(
            tiles.applyInArrow(build_spanning_forest, EDGE_SCHEMA).union(roots)
        )
        sample_size *= PARTNER_GROWTH
    members = with_root(index.members, roots, "representative", "component_id")
    return members.select(col("doc_id").alias(key), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    similarity: JaccardConfig = JaccardConfig(),
) -> DataFrame:
    """Keep the smallest-id document, with all columns, in each group from `find_similar_groups`."""
    groups = find_similar_groups(docs, key, text, similarity=similarity)
    duplicate_ids = broadcast_if_small(
        groups.filter(col(key) != col("component_id")).select(key)
    )
    unique_docs = deduplicate_by_key(docs, key, text)
    return unique_docs.join(
        duplicate_ids, unique_docs[key] == duplicate_ids[key], "anti"
    )
