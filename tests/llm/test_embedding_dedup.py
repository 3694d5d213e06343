from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tallyflow.llm.queries import embedding_groups
from tests.llm.corpora import read_stored_rows, with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support import collect_row_counts, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(matrix, cosine, rng):
    """For each unit vector in `matrix`, generate a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(matrix.shape)
    orthogonal = normalize_rows(noise - (noise * matrix).sum(1, keepdims=True) * matrix)
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_links_and_components_match_brute_force_when_buckets_are_tiled(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((60, 16)))
    cluster = base_vectors[0] + 0.05 * rng.standard_normal((70, 16))
    near_threshold = [
        make_vectors_at_cosine(base_vectors[1:11], 0.9501, rng),
        make_vectors_at_cosine(base_vectors[11:21], 0.9499, rng),
    ]
    matrix = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:5],
            cluster[:2],
            3 * base_vectors[30:33],
            *near_threshold,
        ]
    )
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    roots = reference_connected_components(zip(*np.nonzero(adjacency)))
    result = find_near_duplicate_vectors(
        create_df(spark, enumerate(matrix), VECTORS_SCHEMA),
        recall=1 - 1e-6,
        block_rows=16,
    )
    assert collect_sorted_rows(result) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(len(matrix))
    ]


@pytest.mark.parametrize("vectors", [1000, 10**9])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(1)
    matrix = normalize_rows(rng.standard_normal((2000, 64)))
    planes = Hyperplanes.sized_for(vectors, 0.95, 0.99)
    signatures, neighbour_signatures = (
        planes.signatures(pa.array(list(side)))
        for side in (matrix, make_vectors_at_cosine(matrix, 0.95, rng))
    )
    assert (signatures == neighbour_signatures).any(1).mean() > 0.98
    assert (signatures[1:] == signatures[:-1]).mean() < 1 / 2000


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, -0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (None, None),
    ]
    expected = (
        [(n, 0, n, True) for n in range(12)]
        + [(20, 3, 20, True)] * 2
        + [(None, 0, None, False)] * 2
    )
    expected += [(None, 3, 20, False), (21, 3, 20, False), (22, 0, 22, True)]
    assert collect_row_counts(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
        )
    ) == Counter(expected)


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).count() == 0
    )


def test_query_matches_brute_force_reference(spark, small_dir):
    ids, vectors = zip(
        *sorted(read_stored_rows(small_dir, "embeddings", "vec_id", "embedding"))
    )
    matrix = normalize_rows(np.array(vectors))
    expected = list(zip(ids, (matrix @ matrix.T >= 0.95).sum(1) - 1))
    assert (
        collect_sorted_rows(
            embedding_groups(spark, small_dir).select("vec_id", "n_links")
        )
        == expected
    )
