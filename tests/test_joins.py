from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from tallyflow.operators import joins
from tests.support import (
    collect_row_counts,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(
    spark, nothing_fits_broadcast, monkeypatch, how
):
    monkeypatch.setattr(joins, "STRIPE_ROWS", 3)
    monkeypatch.setattr(joins, "STRIPED_KEYS", 3)
    key_counts = {
        "both": (20, 11),
        "left": (30, 1),
        "right": (1, 25),
        "alone": (9, 0),
        "cold": (2, 2),
        None: (40, 5),
    }
    left_df = create_df(
        spark,
        [(key, n % 7) for key, (count, _) in key_counts.items() for n in range(count)],
        "key string, x int",
    )
    right_df = create_df(
        spark,
        [(key, n) for key, (_, count) in key_counts.items() for n in range(count)],
        "key string, y int",
    )
    assert collect_row_counts(
        joins.skew_join(left_df, right_df, ["key"], how)
    ) == collect_row_counts(left_df.join(right_df, "key", how))


def test_skew_join_distributes_hot_key_across_tasks(spark, nothing_fits_broadcast):
    df = spark.range(200_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.skew_join(
            df, df.groupBy("key").agg(F.count("*").alias("size")), ["key"]
        )
        rows_per_task = [
            n
            for _, n in collect_sorted_rows(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
        ]
    assert sum(rows_per_task) == 200_000
    assert max(rows_per_task) < 50_000


def test_skew_join_distributes_hot_key_when_other_side_is_unique(
    spark, nothing_fits_broadcast
):
    df = spark.range(200_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.skew_join(
            df.groupBy("key").agg(F.count("*").alias("size")),
            df,
            ["key"],
            unique=["left"],
        )
        rows_per_task = [
            n
            for _, n in collect_sorted_rows(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
        ]
    assert sum(rows_per_task) == 200_000
    assert max(rows_per_task) < 50_000


def test_skew_join_broadcasts_small_side_without_counting_keys(spark):
    plan = get_physical_plan(
        joins.skew_join(spark.range(10**9), spark.range(10), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "Aggregate" not in plan


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="inner and left"):
        joins.skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = create_df(spark, [("a",), ("b",), (None,)], "k string")
    right_df = create_df(spark, [("a",), (None,)], "k string")
    assert collect_sorted_rows(joins.null_safe_semi_join(left_df, right_df, ["k"])) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(joins.null_safe_anti_join(left_df, right_df, ["k"])) == [
        ("b",)
    ]


def test_rows_match_only_within_their_batch(spark):
    left_df = create_df(
        spark,
        [(0, "k1", 1, 2), (0, "k2", 3, 4), (0, None, 5, 6)],
        "txid int, key string, val1 int, val2 int",
    )
    right_df = create_df(
        spark,
        [(0, 7, "k1"), (1, 8, "k2"), (0, 9, None)],
        "txid int, val1 int, x string",
    )
    joined_df = joins.join_within_batches(
        left_df, ["key"], right_df, ["x"], ["key", "a", "b", "c"]
    )
    assert (joined_df.columns, collect_sorted_rows(joined_df)) == (
        ["txid", "key", "a", "b", "c"],
        [(0, "k1", 1, 2, 7)],
    )
    with pytest.raises(ValueError, match="has 4 fields"):
        joins.join_within_batches(left_df, ["key"], right_df, ["x"], ["key", "a"])


def test_join_state_prefilters_large_state_with_semi_join(spark):
    state_df = spark.range(5_000_000).withColumn("value", col("id") * 2)
    joined_df = joins.join_state(spark.range(-1, 2), state_df, ["id"])
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [(-1, None), (0, 0), (1, 2)]


def test_salted_join_supports_map_columns(spark, nothing_fits_broadcast):
    df = spark.range(3).withColumn("extra", create_map("id", "id"))
    assert joins.skew_join(df, spark.range(2), ["id"]).count() == 2


def test_salted_side_is_not_broadcast(spark):
    wide_df = spark.range(500_000).select(
        "id", *(col("id").alias(f"unused_{n}") for n in range(9))
    )
    plan = get_physical_plan(
        joins.skew_join(spark.range(10**9), wide_df, ["id"]).select("id")
    )
    assert "SortMergeJoin" in plan


def test_many_to_many_join_of_small_inputs_runs_in_multiple_tasks(spark):
    df = spark.range(300, numPartitions=1).select(
        lit(1).alias("txid"), (col("id") * 0).alias("key"), "id"
    )
    joined_df = joins.join_within_batches(
        df, ["key"], df, ["key"], ["key", "left", "right"]
    )
    rows_per_task = [
        n
        for _, n in collect_sorted_rows(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    assert (
        sum(rows_per_task) == 300 * 300
        and len(rows_per_task) == spark.sparkContext.defaultParallelism
    )
