"""Test each catalog query against its reference SQL, where one is defined."""

from __future__ import annotations

import inspect

import pytest

from tallyflow import plans
from tests.support import assert_matches_sql, run_sql, run_checks_concurrently


def _queries_with_sql():
    for name, query in plans.catalog().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    def compare(tables, query, sql):
        input_dir = {"sample": small_dir, "odd": odd_dir}[tables]
        result_df = query(spark, input_dir)
        assert (
            result_df.columns
            == run_sql(f"SELECT * FROM ({sql}) LIMIT 0", input_dir).column_names
        )
        assert_matches_sql(result_df, sql, input_dir)

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_its_sql(request, comparisons, tables, query, sql):
    comparisons[request.node.name].result()
