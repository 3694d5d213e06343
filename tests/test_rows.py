from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count_distinct, spark_partition_id

from tallyflow.operators import rows
from tallyflow.operators.python_rows import RowFunction, apply_row_function
from tallyflow.plans import rows as plans
from tests.support import collect_row_counts, create_df, collect_sorted_rows, run_sql

ABC_SCHEMA = "a int, b int, c int"


def test_projection_preserves_requested_order_and_rejects_unknown_fields(spark):
    df = create_df(spark, [(1, 2, 3)], ABC_SCHEMA)
    assert collect_sorted_rows(rows.project(df, ["c", "a"])) == [(3, 1)]
    with pytest.raises(ValueError, match="unknown fields"):
        rows.project(df, ["a", "B"])


def test_filter_predicate_receives_fields_in_selected_order(spark):
    df = create_df(spark, [(1, 2, 3), (2, 1, 1), (2, 3, 4)], ABC_SCHEMA)
    filtered_df = rows.filter_by_fields(
        df, ["b", "a"], lambda first, second: (first == 1) & (second == 2)
    )
    assert collect_sorted_rows(filtered_df) == [(2, 1, 1)]


def test_drop_nulls_keeps_nan(spark):
    (row,) = collect_sorted_rows(
        rows.drop_nulls(create_df(spark, [(math.nan,), (None,)], "x double"), ["x"])
    )
    assert math.isnan(row[0])


def test_expand_range_appends_column_to_input_fields(spark):
    df = create_df(
        spark, [(1, 2, 3), (4, 1, 6), (3, 0, 8), (5, -1, 0), (6, None, 0)], ABC_SCHEMA
    )
    assert collect_sorted_rows(rows.expand_range(df, "b", "d")) == [
        (1, 2, 3, 0),
        (1, 2, 3, 1),
        (4, 1, 6, 0),
    ]


def test_long_ranges_are_fully_expanded_and_distributed_across_partitions(spark):
    lengths = [16_384, 16_385, 32_768, 1_000_003]
    expanded_df = rows.expand_range(
        create_df(spark, [(n,) for n in lengths], "n int"), "n", "d"
    )
    summary_df = expanded_df.groupBy("n").agg(
        F.count("d"), count_distinct("d"), F.min("d"), F.max("d")
    )
    assert collect_sorted_rows(summary_df) == [(n, n, n, 0, n - 1) for n in lengths]
    partition_counts = collect_sorted_rows(
        expanded_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_counts) < sum(lengths) / 4


def test_multi_field_flat_map_output_is_appended_or_replaces_row(spark):
    df = create_df(spark, [(1, 2, 3)], ABC_SCHEMA)

    def permute_pair(first, second):
        return arrays_zip(array(first, second), array(second, first))

    assert collect_sorted_rows(
        rows.flat_map_append(df, ["c", "a"], permute_pair, ["x", "y"])
    ) == [(1, 2, 3, 1, 3), (1, 2, 3, 3, 1)]
    assert collect_sorted_rows(
        rows.flat_map(df, permute_pair("a", "b"), ["x", "y"])
    ) == [(1, 2), (2, 1)]
    with pytest.raises(ValueError, match="already has"):
        rows.flat_map_append(df, ["c", "a"], permute_pair, ["x", "b"])


def test_merge_unions_by_position_and_rejects_column_count_mismatch(spark):
    first_df = create_df(spark, [(1, 2)], "a int, b int")
    second_df = create_df(spark, [(1, 2), (3, 4)], "b int, a int")
    merged_df = rows.merge(first_df, second_df)
    assert (merged_df.columns, collect_sorted_rows(merged_df)) == (
        ["a", "b"],
        [(1, 2), (1, 2), (3, 4)],
    )
    with pytest.raises(ValueError, match="cannot merge"):
        rows.merge(first_df, second_df.select("a"))


def test_upper_case_query_keeps_every_row(spark, odd_dir):
    words = run_sql("SELECT word FROM word_deltas", odd_dir)["word"].to_pylist()
    assert collect_row_counts(plans.map_upper_case(spark, odd_dir)) == Counter(
        (word and word.upper(),) for word in words
    )


def test_provenance_reports_source_file_and_row_index(spark, odd_dir):
    rows_by_component = defaultdict(list)
    for component, stream, message_id, file, row_index, task in collect_sorted_rows(
        plans.row_provenance(spark, odd_dir)
    ):
        assert stream == "default" and component in file and task is not None
        rows_by_component[component].append((row_index, message_id))
    for table in ("sentences", "word_requests", "tracked_messages"):
        assert sorted(rows_by_component[table]) == list(
            enumerate(run_sql(f"FROM {table}", odd_dir).column(0).to_pylist())
        )


def _make_journaling_function(journal_dir: Path, func) -> RowFunction:
    def setup():
        return ["setup"]

    def process_row(journal, value):
        journal.append("row")
        return func(value)

    def cleanup(journal):
        (journal_dir / str(TaskContext.get().partitionId())).write_text(
            " ".join([*journal, "cleanup"])
        )

    return RowFunction(["id"], "copy int", process_row, setup, cleanup)


def test_row_function_is_set_up_and_cleaned_up_once_per_partition(spark, tmp_path):
    row_function = _make_journaling_function(
        tmp_path, lambda value: [(copy,) for copy in range(value)]
    )
    result_df = apply_row_function(spark.range(4, numPartitions=2), row_function)
    assert collect_sorted_rows(result_df) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (3, 2),
    ]
    assert [journal.read_text() for journal in tmp_path.iterdir()] == [
        "setup row row cleanup"
    ] * 2


def test_row_function_is_cleaned_up_after_an_error(spark, tmp_path):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        apply_row_function(
            spark.range(2, numPartitions=1),
            _make_journaling_function(tmp_path, lambda value: 1 / value),
        ).collect()
    assert (tmp_path / "0").read_text() == "setup row cleanup"


def test_single_row_output_can_exceed_batch_size(spark):
    row_function = RowFunction(
        ["id"], "n int", lambda _, value: ((n,) for n in range(25_000))
    )
    assert collect_sorted_rows(
        apply_row_function(spark.range(1), row_function, keep=[])
    ) == [(n,) for n in range(25_000)]
