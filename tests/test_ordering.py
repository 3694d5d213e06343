"""Test segmented operators against standard window functions, which sort each key in a single task."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, when

from tallyflow.operators import ordering
from tests.support import create_df, collect_sorted_rows, settings


def _make_ordered_window():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-200_000, 200_000), 300)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.choice([None, -5, 1, n]))
        for n in ids
    ]
    return create_df(spark, rows, "key string, id bigint, value bigint")


def test_running_sum(series):
    result_df = ordering.running_sum(
        series, ["key"], ["id"], ordering.id_block("id"), col("value"), "sum"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        series.withColumn("sum", F.sum("value").over(_make_ordered_window()))
    )


def test_max_before(series):
    result_df = ordering.max_before(
        series, ["key"], ["id"], ordering.id_block("id"), col("value"), "max"
    )
    preceding_window = _make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        series.withColumn("max", F.max("value").over(preceding_window))
    )


def test_previous_row(series):
    result_df = ordering.with_previous(
        series, ["key"], ["id"], ordering.id_block("id"), ["id", "value"]
    )
    expected_df = series.select(
        "id",
        lag("id").over(_make_ordered_window()),
        lag("value").over(_make_ordered_window()),
    )
    assert collect_sorted_rows(
        result_df.select(col("id").alias("own"), "previous.*")
    ) == collect_sorted_rows(expected_df)


def test_rows_are_numbered_without_gaps(series):
    indexed_df, row_count = ordering.add_row_index(series, ["id"], "n")
    assert row_count == 300
    assert collect_sorted_rows(indexed_df.select("n", "id")) == [
        (n, *row) for n, row in enumerate(collect_sorted_rows(series.select("id")))
    ]


def test_duplicate_rows_are_distributed_across_sorted_runs(spark):
    duplicates_df = spark.range(8_000, numPartitions=32).select(lit(1).alias("id"))
    run_lengths = [
        length
        for _, length in collect_sorted_rows(
            ordering.split_into_sorted_runs(duplicates_df, ["id"])
            .groupBy(ordering.RUN)
            .count()
        )
    ]
    assert sum(run_lengths) == 8_000 and max(run_lengths) < 2_000


def test_hot_key_with_sparse_ids_is_sorted_in_multiple_tasks(spark):
    key = when(col("id") % 10 > 0, -1).otherwise(col("id") % 1000)
    df = spark.range(60_000).select(
        key.alias("key"), (col("id") * col("id") * ordering.IDS_PER_BLOCK).alias("id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = ordering.with_previous(
            df, ["key"], ["id"], ordering.segment_hot_keys(df, ["key"], "id"), ["id"]
        )
        result = collect_sorted_rows(
            lagged_df.select(
                col("id").alias("own"), "previous.id", spark_partition_id()
            )
        )
    assert [row[:2] for row in result] == collect_sorted_rows(
        df.select("id", lag("id").over(_make_ordered_window()))
    )
    assert max(Counter(task for *_, task in result).values()) < len(result) / 3
