"""Trace the lineage of derived rows back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    posexplode,
)

from tallyflow.operators.joins import skew_join
from tallyflow.operators.sizing import materialize, superseding

# The stride keeps doubling while the self-join produces at most this many rows per parent link.
MAX_JUMPS_PER_LINK = 8


def trace_lineage(
    df: DataFrame, id_field: str, parent_fields: Sequence[str], is_source: Column
) -> DataFrame:
    """Return each row's id with every source it descends from (`root_id`) and the shortest distance to it (`hops`).

    Runs a breadth-first search from the sources with path doubling. `edges_df` links rows exactly `stride` steps
    apart, so each iteration covers `stride` more hops. Doubling the stride resolves a chain of n rows in log n
    iterations. If high fan-out would make `edges_df` too large, the stride stops doubling. Each iteration
    materializes only newly discovered pairs.
    """
    row_id = col(id_field).alias("row")
    pair_keys = ["row", "root_id"]
    sources_df = df.filter(is_source).select(
        row_id, col(id_field).alias("root_id"), lit(0).alias("hops")
    )
    pair_dfs = [materialize(sources_df.distinct())]
    stride, depth, can_double = (
        1,
        1,
        True,
    )  # Invariant: `pair_dfs` holds all pairs fewer than `depth` hops apart.
    with superseding() as materialize_latest:
        edges_df = materialize_latest(
            df.select(
                row_id, explode(array_distinct(array(*parent_fields))).alias("via")
            ).dropna()
        )
        max_join_rows = MAX_JUMPS_PER_LINK * edges_df.count()
        while True:
            visited_df = reduce(DataFrame.union, pair_dfs)
            frontier_df = visited_df.filter(
                col("hops") >= depth - stride
            ).withColumnRenamed("row", "via")
            candidates_df = (
                skew_join(edges_df, frontier_df, ["via"])
                .groupBy(pair_keys)
                .agg((F.min("hops") + stride).alias("hops"))
            )
            pair_dfs.append(
                materialize(candidates_df.join(visited_df, pair_keys, "left_anti"))
            )
            depth += stride
            if pair_dfs[-1].filter(col("hops") == depth - 1).isEmpty():
                return visited_df.union(pair_dfs[-1]).withColumnRenamed("row", id_field)
            can_double = (
                can_double and _estimate_self_join_rows(edges_df) <= max_join_rows
            )
            if can_double:
                paths_df = skew_join(edges_df, edges_df.toDF("via", "beyond"), ["via"])
                edges_df = materialize_latest(
                    paths_df.select("row", col("beyond").alias("via")).distinct()
                )
                stride *= 2


def _estimate_self_join_rows(edges_df: DataFrame) -> float:
    """Estimate the row count of self-joining `edges_df` on `via` = `row`, from each node's in-degree and out-degree."""
    is_outgoing = col("side") == 0
    counts_df = (
        edges_df.select(posexplode(array("row", "via")).alias("side", "id"))
        .groupBy("id")
        .agg(
            (count_if(is_outgoing).cast("double") * count_if(~is_outgoing)).alias(
                "pairs"
            )
        )
    )
    return counts_df.agg(F.sum("pairs")).first()[0] or 0.0
