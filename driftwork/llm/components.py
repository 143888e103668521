"""Distributed connected components for graphs of any size.

Each edge is a (`node`, `root`) row. Tasks contract bounded partitions of the edges into stars, and
pointer jumping between iterations merges stars across partitions. This is the alternating
small-star/large-star method of Kiveris et al. 2014, "Connected components in MapReduce and beyond".
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, pmod, xxhash64

from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import materialize

EDGE_SCHEMA = "node bigint, root bigint"

# Target number of edges contracted per partition.
EDGES_PER_PARTITION = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy()),
        ["node", "root"],
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per `node` to avoid hot keys in the next shuffle."""
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    role_count = count_if(col("role") == "node") + bool_or(col("role") == "root").cast(
        "int"
    )
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `node_col`. Nodes missing from `roots` are their own root."""
    root_lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    joined = join_hot_keys(df, root_lookup, [node_col], "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def connected_components(
    edges: DataFrame, share_edges: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two id columns and is treated as undirected. Duplicate edges, self-loops and nulls
    are ignored. `share_edges` is the target number of edges per partition.
    """
    edges = edges.toDF("node", "root").dropna()
    while True:
        edges = materialize(edges)
        num_partitions = max(1, math.ceil(edges.count() / share_edges))
        partition_id = pmod(xxhash64("node"), lit(num_partitions))
        partitioned = edges.mapInArrow(_contract_edge_batches, EDGE_SCHEMA).withColumn(
            "share", partition_id
        )
        edges = materialize(
            partitioned.groupBy("share").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        min_roots = materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
        edges = with_root(edges, min_roots, "root", "root")
