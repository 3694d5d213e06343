from __future__ import annotations

import random
from collections import defaultdict, deque
from unittest import mock

from pyspark.sql.functions import col

from tallyflow.operators import lineage
from tests.support import create_df, collect_sorted_rows


def _trace_roots(spark, rows):
    df = create_df(
        spark, rows, "id bigint, first bigint, second bigint, is_source boolean"
    )
    return collect_sorted_rows(
        lineage.trace_lineage(df, "id", ["first", "second"], col("is_source"))
    )


def _trace_roots_reference(rows):
    children = defaultdict(list)
    for row_id, *parents, _ in rows:
        for parent in parents:
            children[parent].append(row_id)
    results = []
    for root in (row_id for row_id, *_, is_source in rows if is_source):
        hops, queue = {root: 0}, deque([root])
        while queue:
            parent = queue.popleft()
            for child in children[parent]:
                if child not in hops:
                    hops[child] = hops[parent] + 1
                    queue.append(child)
        results += [(row_id, root, hop_count) for row_id, hop_count in hops.items()]
    return sorted(results)


def test_long_cycle_converges_in_few_iterations(spark):
    cycle_rows = [(n, (n - 1) % 200, None, n == 0) for n in range(200)]
    with mock.patch.object(
        lineage, "materialize", wraps=lineage.materialize
    ) as materialize_spy:
        assert _trace_roots(spark, cycle_rows) == [(n, 0, n) for n in range(200)]
    assert materialize_spy.call_count <= 20


def test_finds_shortest_paths_when_path_doubling_is_capped(spark, monkeypatch):
    monkeypatch.setattr(lineage, "MAX_JUMPS_PER_LINK", 2)
    rng = random.Random(1)
    graph_rows = [
        (n, n - rng.randint(1, 9), n - rng.randint(-4, 9), n in (0, 1, 2, 30))
        for n in range(70)
    ]
    assert _trace_roots(spark, graph_rows) == _trace_roots_reference(graph_rows)
