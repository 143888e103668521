"""Tests for embedding near-duplicate detection against a brute-force reference."""

import numpy as np
import pytest

from driftwork.llm.embeddings import (
    CosineSearchConfig,
    find_cosine_pairs,
    find_near_duplicates,
)
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import INF, NAN, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"
NARROW_SEARCH = CosineSearchConfig(window=16, block_rows=64, recall=0.99999)


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), SCHEMA)


def brute_force_similar_pairs(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        (i, j) for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= 0.9) if i < j
    }


def test_finds_all_pairs_in_cluster_larger_than_window(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(100, 16))
    cluster = base_vectors[0] + rng.normal(size=(150, 16)) * 0.2
    vectors = np.concatenate(
        [base_vectors, cluster, base_vectors[1:30] + rng.normal(size=(29, 16)) * 0.4]
    )
    vectors = rng.permutation(
        np.concatenate([vectors, [cluster[0]] * 20, [base_vectors[99]] * 3])
    )

    edges = brute_force_similar_pairs(vectors)
    components = find_connected_components(range(len(vectors)), edges)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(vectors))
    expected = {
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    }
    assert (
        set(
            collect_sorted_rows(
                find_near_duplicates(
                    table(spark, vectors.tolist()), search=NARROW_SEARCH
                )
            )
        )
        == expected
    )


def test_pairs_at_threshold_meet_target_recall_without_duplicates(spark):
    rng = np.random.default_rng(2)
    bases, _ = np.linalg.qr(rng.normal(size=(400, 32, 2)))
    angles = np.arccos(np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 200))[:, None]
    rotated = np.cos(angles) * bases[..., 0] + np.sin(angles) * bases[..., 1]
    vectors = np.concatenate([bases[..., 0], 3 * rotated])

    config = CosineSearchConfig(window=16, block_rows=128, recall=0.95)
    pairs_df, _ = find_cosine_pairs(table(spark, vectors.tolist()), search=config)
    actual = collect_sorted_rows(pairs_df, "low_id", "high_id")
    assert len(actual) == len(set(actual)) >= 190
    assert (
        set(actual)
        <= brute_force_similar_pairs(vectors)
        == {(i, i + 400) for i in range(200)}
    )


def test_handles_edge_case_vectors_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [NAN, 1.0], [INF, 1.0], [None, 1.0]] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    vectors_df = table(spark, invalid_vectors + valid_vectors)
    vectors_df = vectors_df.union(vectors_df).union(
        spark.createDataFrame([(None, [1.0, 1.0])], SCHEMA)
    )
    expected = {(vec_id, 0, vec_id, True) for vec_id in (*range(12), 15, 16)}
    expected |= {(12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)}
    result_df = find_near_duplicates(
        with_conflicting_columns(vectors_df, "id", "vector", "n_links", "rank")
    )
    assert set(collect_sorted_rows(result_df)) == expected and result_df.count() == len(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_pass_count_increases_with_vector_count():
    assert (
        CosineSearchConfig().passes(10**3)
        < CosineSearchConfig().passes(10**6)
        < CosineSearchConfig().passes(10**9)
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        CosineSearchConfig(recall=1)
