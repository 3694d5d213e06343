from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.components import connected_components, compute_star_edges
from tests.llm.graphs import reference_connected_components
from tests.support import create_df, collect_sorted_rows, settings

EDGES_SCHEMA = "a bigint, b bigint"


def expected_star_edges(edges):
    return sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_local_contraction_maps_each_node_to_its_component_minimum(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(nodes, roots)) == expected_star_edges(edges)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_chains_and_hubs_that_span_partitions(spark):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 7500)),
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = connected_components(
            create_df(spark, [*edges, (None, 5), (5000, None)], EDGES_SCHEMA),
            edges_per_task=400,
        )
    assert collect_sorted_rows(result) == expected_star_edges(edges)


def test_no_edges(spark):
    assert (
        collect_sorted_rows(connected_components(create_df(spark, [], EDGES_SCHEMA)))
        == []
    )
