"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Identical vectors are first deduplicated into one node. Each node gets a signature per hash table, and nodes that share
a signature are compared. Large buckets are split into blocks, and each pair of blocks is a tile that any task can
process. A candidate pair is verified only in the first table where it collides, so each link is counted once. Pairs
are never shuffled: each task emits link counts and a spanning forest, which is used to compute connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallyflow.llm.batches import (
    lengths_to_indices,
    find_run_bounds,
    rebatch_by_group,
    with_computed_columns,
)
from tallyflow.llm.components import connected_components, compute_star_edges
from tallyflow.llm.frames import named, materialize
from tallyflow.operators.joins import skew_join
from tallyflow.session import shuffle_partitions

MIN_COSINE = 0.95

# Probability of finding a pair exactly at the similarity threshold. Recall is higher for more similar pairs.
RECALL = 0.99

BLOCK_ROWS = 512

_CHUNK_BYTES = 2 << 20
_INITIAL_TABLES = 4
_TILE_KEY = ["table", "signature", "low", "high"]

# Vectors and planes are quantised to multiples of 1 / _GRID for hashing, so that signs are exact on any machine.
_GRID = 1 << 16


@dataclass(frozen=True)
class Hyperplanes:
    """An LSH family of `tables` hash functions, each with `bits` random hyperplanes."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> Hyperplanes:
        """Choose enough bits that unrelated vectors rarely collide, then enough tables to reach `recall`."""
        bits = num_vectors.bit_length() + 4
        p_collision = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log1p(-recall) / math.log1p(-p_collision))
                if p_collision < 1
                else 1
            ),
            seed,
        )

    def signatures(self, vectors: pa.Array) -> np.ndarray:
        """Compute the signature matrix, with one row per vector and one column per hash table."""
        signatures = np.zeros((len(vectors), self.tables), np.int64)
        for indices, unit_vectors in _normalize_by_dimension(vectors):
            planes = np.random.default_rng(self.seed).standard_normal(
                (self.tables, unit_vectors.shape[1], self.bits)
            )
            rounded = np.rint(unit_vectors * _GRID)
            for table, table_planes in enumerate(np.rint(planes * _GRID)):
                signatures[indices, table] = (rounded @ table_planes > 0) @ (
                    1 << np.arange(self.bits)
                )
        return signatures


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and double-precision unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    tiles: pa.RecordBatch, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield similar pairs as (2, n) arrays of row indices. All tiles are scanned together, one diagonal at a time."""
    table, low, high, block = (
        tiles[name].to_numpy() for name in ("table", "low", "high", "block")
    )
    bounds = find_run_bounds(*(tiles[name].to_numpy() for name in _TILE_KEY))
    remaining_in_tile = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(table)) - 1
    )
    # Signatures from earlier tables, padded with a sentinel that is unique to each row.
    prior_signatures = np.repeat(-1 - np.arange(len(table))[:, None], table.max(), 1)
    prior_signatures[lengths_to_indices(table)] = tiles["earlier"].flatten().to_numpy()
    indices = np.arange(len(table))
    for offset in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        left = indices[
            (low[indices] == high[indices])
            | (block[indices] != block[indices + offset])
        ]
        # Similar vectors usually collide in the first few tables, so checking those first avoids checking the rest.
        for signatures in (
            prior_signatures[:, :_INITIAL_TABLES],
            prior_signatures[:, _INITIAL_TABLES:],
        ):
            left = left[(signatures[left] != signatures[left + offset]).all(1)]
        left = left[
            np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[left + offset])
            >= min_cosine
        ]
        yield np.stack([left, left + offset])


def _assign_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Explode each node into one row per tile it belongs to. Singleton buckets produce no tiles."""
    members = nodes.select("node", posexplode("signatures").alias("table", "signature"))
    sizes = members.groupBy("table", "signature").count().filter(col("count") > 1)
    # Materialize the bucket sizes so they join as a plain table, which lets AQE split skewed buckets.
    buckets = materialize(
        sizes.select(
            "table", "signature", ceil(col("count") / block_rows).alias("blocks")
        )
    )
    bucketed_df = members.join(
        buckets.hint("shuffle_hash"), ["table", "signature"]
    ).join(nodes.hint("merge"), "node")
    return (
        bucketed_df.withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            *_TILE_KEY,
            "block",
            "node",
            "copies",
            "vector",
            F.slice("signatures", 1, col("table")).alias("earlier"),
        )
    )


def _verify_candidates(
    nodes: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return (node, root, links): spanning forest edges of verified pairs, with partial link counts per node."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY, _CHUNK_BYTES):
            for indices, unit_vectors in _normalize_by_dimension(batch["vector"]):
                tiles = batch.take(indices)
                pairs = np.hstack(
                    [
                        np.zeros((2, 0), np.int64),
                        *_find_similar_pairs(tiles, unit_vectors, min_cosine),
                    ]
                )
                node = tiles["node"].to_numpy()
                copies = tiles["copies"].to_numpy()
                links = np.bincount(
                    pairs.ravel(), copies[pairs[::-1].ravel()], len(indices)
                ).astype(np.int64)
                leaf_indices, root_indices = compute_star_edges(*pairs)
                root = node.copy()
                root[leaf_indices] = node[root_indices]
                yield pa.record_batch(
                    {"node": node, "root": root, "links": links}
                ).filter(links > 0)

    tiles = _assign_tiles(nodes, block_rows).repartition(
        shuffle_partitions(nodes.sparkSession), *_TILE_KEY
    )
    return tiles.sortWithinPartitions(*_TILE_KEY, "node").mapInArrow(
        verify, "node bigint, root bigint, links bigint"
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept` flag.

    Pairs below `min_cosine` are never linked, and pairs at or above it are found with probability at least `recall`.
    Null, empty and zero vectors, and those with null or non-finite elements, are never linked, nor are vectors of
    different dimensions. Each row counts as a separate vector, so duplicate rows link to each other. A row is kept if
    its id equals its `component_id`. A row with a null id is never kept and never represents a component.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    vectors = df.select(
        named(id_col).cast("bigint").alias("id"), named(vector_col).alias("vector")
    )
    valid_vectors = vectors.filter(_is_valid_vector(col("vector")))
    planes = Hyperplanes.sized_for(vectors.count(), min_cosine, recall, seed)

    def compute_signatures(batch: pa.Array) -> list:
        return [list(planes.signatures(batch))]

    distinct_df = valid_vectors.groupBy("vector").agg(
        count("*").alias("copies"), F.min("id").alias("first_id")
    )
    hashed_df = with_computed_columns(
        distinct_df, ["vector"], lambda: compute_signatures, "signatures array<bigint>"
    )
    nodes = materialize(hashed_df.withColumn("node", monotonically_increasing_id()))
    verified_edges = materialize(_verify_candidates(nodes, min_cosine, block_rows))

    node_roots = materialize(
        nodes.drop("signatures")
        .join(
            verified_edges.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            connected_components(verified_edges.select("node", "root")), "node", "left"
        )
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": zeroifnull("links") + col("copies") - 1,
            }
        )
    )
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    results = materialize(
        skew_join(node_roots, component_ids, ["root"]).select(
            "vector", "n_links", "component_id"
        )
    )
    valid_df = skew_join(valid_vectors, results, ["vector"]).select(
        "id", "n_links", "component_id"
    )
    invalid_df = vectors.filter(~_is_valid_vector(col("vector"))).select(
        "id", lit(0), col("id").alias("component_id")
    )
    is_representative = (col("id") == col("component_id")).eqNullSafe(True)
    return (
        valid_df.union(invalid_df)
        .withColumn("kept", is_representative)
        .withColumnRenamed("id", id_col)
    )
