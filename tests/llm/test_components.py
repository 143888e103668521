"""Tests for connected components and the DataFrame helpers used by the corpus operators."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from driftwork.llm import frames
from driftwork.llm.components import connected_components, to_star_edges
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows


def expected_roots(edges):
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in components.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_point_to_smallest_reachable_node(edges):
    nodes, roots = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots, strict=True)) == expected_roots(edges)


def test_connected_components_handles_graph_larger_than_one_partition(spark):
    path = random.Random(1).sample(range(1000), 60)
    star_edges = [(5000, leaf) for leaf in range(2000, 2100)]
    edges = [
        *zip(path, path[1:], strict=False),
        *star_edges,
        (7000, 7000),
        (-(2**63), 2**63 - 1),
    ] * 2
    edges_df = spark.createDataFrame([*edges, (None, 1)], "one bigint, other bigint")
    assert dict(
        connected_components(edges_df, share_edges=50).collect()
    ) == expected_roots(edges)


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [(1, "a", 1), (1, "b", 2), (2, None, 3), (2, None, 3), (None, "c", 4)]
    df = spark.createDataFrame(rows, "id bigint, text string, count int")
    assert collect_sorted_rows(frames.deduplicate_by_key(df, "id", "text")) == [
        (1, "b", 2),
        (2, None, 3),
    ]


def test_rank_is_global_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id * 7919 % 500 AS place")
    assert all(
        position == rank for position, rank in frames.with_rank(df, ["place"]).collect()
    )


def test_tied_counts_are_kept_or_dropped_together(spark):
    rows = [("x", 9), ("x", 5), ("x", 5), ("y", 2), ("y", 2), ("y", 1)]
    counts_df = spark.createDataFrame(rows, "lang string, count bigint")
    assert collect_sorted_rows(frames.keep_most_frequent(counts_df, 2, ["lang"])) == [
        ("x", 9),
        ("y", 2),
        ("y", 2),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(frames.bounded_sample(spark.range(5000), "id", 100))
    assert len(sample) == 100
    assert (
        collect_sorted_rows(
            frames.bounded_sample(spark.range(0, 5000, 1, 3), "id", 100)
        )
        == sample
    )
    assert frames.bounded_sample(spark.range(70), "id", 100).count() == 70
