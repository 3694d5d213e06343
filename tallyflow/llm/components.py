"""Distributed connected components, computed without collecting the graph to the driver.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star rooted at its smallest
node, which takes about log n iterations even for a chain of n nodes. Each task also contracts its edges locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyflow.llm.batches import coalesce_tables
from tallyflow.llm.frames import materialize
from tallyflow.operators.joins import skew_join

# Approximate number of edges a task contracts at a time, which uses roughly 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    while (needs_union := src != dst).any():
        src, dst = src[needs_union], dst[needs_union]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for every non-root node, where `root` is the smallest node in its component.

    `edges` has two integer columns. Direction, self-loops, duplicates and edges with a null endpoint are ignored.
    """
    star_edges = _contract_edges(edges.toDF("node", "root").dropna(), edges_per_task)
    while not _is_star_forest(star_edges):
        for step in (_large_star, _small_star):
            star_edges = _contract_edges(step(star_edges), edges_per_task)
    return star_edges.distinct()


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract edges within each partition into an equivalent set, each from a larger `node` to a smaller `root`."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_tables(map(pa.table, batches), edges_per_task):
            endpoints = (column.to_numpy().astype(np.int64) for column in chunk.columns)
            yield pa.record_batch(
                list(compute_star_edges(*endpoints)), names=["node", "root"]
            )

    # Larger partitions mean fewer iterations, so use as few partitions as `edges_per_task` allows.
    distinct_edges = materialize(edges.distinct())
    num_tasks = distinct_edges.count() // edges_per_task + 1
    return materialize(
        distinct_edges.coalesce(num_tasks).mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("root").alias("node"), col("node").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = (
        edges.union(_reverse_edges(edges))
        .groupBy("node")
        .agg(F.min("root").alias("a"), F.max("root").alias("z"))
    )
    return not neighbours.filter(
        (col("a") < col("node")) & (col("a") != col("z"))
    ).count()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        _reverse_edges(edges),
        materialize(_find_min_neighbours(edges)),
        ["node"],
        "left",
    )
    return joined.select(
        col("root").alias("node"), coalesce("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_join(edges, materialize(_find_min_neighbours(edges)), ["node"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("least").alias("root"))
