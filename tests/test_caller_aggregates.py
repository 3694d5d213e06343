from __future__ import annotations

import operator
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_distinct,
    create_map,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from tallyflow import examples
from tallyflow.operators import aggregates, folds
from tallyflow.operators.aggregates import Combiner
from tallyflow.operators.shapes import TypeConverter
from tallyflow.schemas import as_struct
from tallyflow.streaming.state import combine_stream, emit_from_stream, fold_stream
from tests.support import write_input_file, create_df, collect_sorted_rows

FUNCTIONS = {
    "level": (lambda: examples.make_clamped_sum_fold("change", top=1000), (990, 4)),
    "records": (lambda: examples.make_running_max_aggregator("id", "change"), (20, 4)),
    "buffer": (
        lambda: examples.make_flushing_buffer("id", "size", capacity=200),
        (3, 2, 150),
    ),
}


def _aggregate_reference(function, rows, initial_states):
    emitted, states = [], []
    for key in {row["key"] for row in rows}:
        state, results = initial_states.get(key, function.start()), []
        for row in sorted(
            (row for row in rows if row["key"] == key), key=lambda row: row["id"]
        ):
            state, outputs = function.step(
                state, *(row[name] for name in function.inputs)
            )
            results += outputs
        results += function.finish(state) if function.finish else []
        emitted += [(key, index, *result) for index, result in enumerate(results)]
        states.append((key, *state))
    return emitted, states


@pytest.mark.parametrize("name", FUNCTIONS)
def test_segmented_hot_keys_match_sequential_reference(spark, monkeypatch, name):
    monkeypatch.setattr(folds, "HOT_KEY_ROWS", 50)
    factory, initial_state = FUNCTIONS[name]
    function = factory()
    choice = random.Random(5).choice
    keys = ["hot"] * 20 + [None] * 6 + ["cold", "other"]
    rows = [
        {
            "key": choice(keys),
            "id": n,
            "change": choice([None, 9, -12, n // 20]),
            "size": choice([0, 0, 1, 3, 7 * (n % 9)]),
        }
        for n in range(800)
    ]
    rows += [rows[400]] * 150
    input_df = create_df(
        spark,
        (tuple(row.values()) for row in rows),
        "key string, id bigint, change int, size bigint",
    )
    state_df = create_df(
        spark,
        [("hot", *initial_state), ("cold", *initial_state)],
        f"key string, {function.state}",
    )

    result_df = folds.run_keyed(input_df, ["key"], ["id"], function, state_df)

    expected_rows, expected_states = _aggregate_reference(
        function, rows, {"hot": initial_state, "cold": initial_state}
    )
    assert sorted(
        collect_sorted_rows(folds.get_emitted_rows(result_df, ["key"])), key=repr
    ) == sorted(expected_rows, key=repr)
    assert sorted(
        collect_sorted_rows(folds.get_final_states(result_df, ["key"])), key=repr
    ) == sorted(expected_states, key=repr)


def test_hot_key_with_segment_summarizer_runs_in_multiple_tasks(spark):
    counter = folds.KeyedFunction(
        inputs=["id"],
        state="seen bigint",
        output="task int, is_in_order boolean",
        start=lambda: (0,),
        step=lambda state, row_id: (
            (state[0] + 1,),
            [(TaskContext.get().partitionId(), row_id == state[0])],
        ),
        shortcut=folds.SegmentSummarizer(
            lambda rows: sum(1 for _ in rows),
            lambda state, row_count: (state[0] + row_count,),
        ),
    )
    df = spark.range(folds.HOT_KEY_ROWS + 1).withColumn("key", lit("hot"))
    emitted_df = folds.get_emitted_rows(
        folds.run_keyed(df, ["key"], ["id"], counter), ["key"]
    )
    ((task_count, in_order),) = collect_sorted_rows(
        emitted_df.agg(count_distinct("task"), bool_and("is_in_order"))
    )
    assert task_count >= 4 and in_order


def _make_nested_state_aggregate():
    """Build an aggregate with map, array and nested struct state. The map and array are mutated in place."""

    def step(state, word):
        counts, last_words, (row_count, (max_length,)) = state
        counts[word] = counts.get(word, 0) + 1
        last_words[:] = [*last_words[-1:], word]
        return (counts, last_words, (row_count + 1, (max(max_length, len(word)),))), [
            (counts[word],)
        ]

    def apply_summary(state, words):
        for (word,) in words:
            state, _ = step(state, word)
        return state

    schema = "counts map<string, int>, last array<string>, totals struct<rows: int, inner: struct<longest: int>>"
    summarizer = folds.SegmentSummarizer(list, apply_summary)
    return folds.KeyedFunction(
        ["word"],
        schema,
        "n int",
        lambda: ({}, [], (0, (0,))),
        step,
        shortcut=summarizer,
    )


@pytest.mark.parametrize("hot_key_rows", [2, 1000])
def test_nested_state_is_preserved_across_restarts_and_key_segments(
    job, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(folds, "HOT_KEY_ROWS", hot_key_rows)
    job = replace(job, whole_batches=True)
    for txid, words in enumerate((["a", "bbb", "a"], ["a", "cc", "bbb"])):
        write_input_file(
            job.input,
            "word_deltas",
            [(n, txid, 1, word, 0) for n, word in enumerate(words)],
        )
        emitted_df = emit_from_stream(
            job,
            job.stream("word_deltas"),
            ["amount"],
            ["delta_id"],
            _make_nested_state_aggregate(),
        )
    assert collect_sorted_rows(emitted_df.select("n")) == [
        (1,),
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert job.store().read("state").collect() == [
        (0, {"a": 3, "bbb": 2, "cc": 1}, ["cc", "bbb"], (6, (3,)))
    ]


def test_type_converter_round_trip_restores_container_types():
    schema = as_struct(
        "a map<string, array<int>>, b array<int>, c struct<x: int>, d struct<x: int>, e map<int, int>"
    )
    converter = TypeConverter.of(
        schema, (defaultdict(list), set(), {"x": 0}, None, Counter())
    )
    value = ({"k": [1]}, {2}, {"x": 3}, (4,), {5: 6})
    serialized = pa.array(
        [converter.to_spark(value)], to_arrow_type(schema)
    ).to_pylist()[0]
    restored = converter.from_spark(serialized)
    assert restored == value and (
        restored[0]["new"],
        restored[3]["x"],
        restored[4][7],
    ) == ([], 4, 0)


def test_combiner_supports_maps(spark):
    count_combiner = Combiner(
        create_map(col("id") % 2, lit(1)), operator.add, zero=Counter()
    )
    combined_df = aggregates.combine_groups(
        spark.range(9).withColumn("key", lit(0)), ["key"], count_combiner, "tally"
    )
    assert combined_df.collect() == [(0, {0: 5, 1: 4})]


def test_fold_stream_rejects_finish_step(job):
    write_input_file(job.input, "stream_tuples", [])
    with pytest.raises(ValueError, match="no last row"):
        fold_stream(
            job,
            job.stream("stream_tuples"),
            ["tag"],
            ["tuple_id"],
            examples.make_running_max_aggregator("tuple_id", "c"),
        )


def test_array_combiner_merges_flushed_partials_and_fills_empty_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(aggregates, "MAX_OPEN_KEYS", 2)
    two_lowest = Combiner(
        array("id"), lambda left, right: sorted(left + right)[:2], zero=[]
    )
    df = spark.range(100).withColumn("key", col("id") % 3)
    combined_df = aggregates.combine_groups(
        df, ["key"], two_lowest, "lowest", groups=spark.range(4).toDF("key")
    )
    assert collect_sorted_rows(combined_df) == [
        (0, [0, 3]),
        (1, [1, 4]),
        (2, [2, 5]),
        (3, []),
    ]


def test_group_grid_is_complete_when_values_span_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "PAGE_VALUES", 2)
    df = create_df(spark, [(n % 2, n) for n in range(7)], "outer int, inner int")
    assert collect_sorted_rows(aggregates.build_group_grid(df, "outer", "inner")) == [
        (o, i) for o in range(2) for i in range(7)
    ]


def test_combiner_keeps_state_across_runs(job):
    max_combiner = Combiner(col("amount"), max, zero=0)
    for rows in (
        [(1, 1, 1, "a", 5), (2, 1, 1, "b", 1)],
        [(3, 2, 1, "a", 2), (4, 2, 1, "b", 9)],
    ):
        write_input_file(job.input, "word_deltas", rows)
        result_df = combine_stream(
            job, job.stream("word_deltas"), ["word"], max_combiner, "peak"
        )
    assert collect_sorted_rows(result_df) == [("a", 5), ("b", 9)]


def test_sums_each_partition_and_zero_fills_empty_partitions(spark):
    amounts = [(0, 1), (0, 2), (1, 3), (1, 8), (2, 1), (2, 9), (2, 10)]
    df = create_df(spark, [(1, *row) for row in amounts], "txid int, part int, b int")
    sums_df = aggregates.sum_per_partition(df, "txid", "part", 4, "b")
    assert collect_sorted_rows(sums_df) == [
        (1, 0, 3),
        (1, 1, 11),
        (1, 2, 20),
        (1, 3, 0),
    ]
    assert collect_sorted_rows(
        df.groupBy("part").agg(*aggregates.count_and_total("b"))
    ) == [(0, 2, 3), (1, 2, 11), (2, 3, 20)]


def test_combiner_supports_structs(spark):
    min_max_combiner = Combiner(
        struct(col("id").alias("low"), col("id").alias("high")),
        lambda left, right: {
            "low": min(left["low"], right["low"]),
            "high": max(left["high"], right["high"]),
        },
        zero={"low": 99, "high": -99},
    )
    df = spark.range(3, 9).withColumn("key", lit(0).cast("bigint"))
    combined_df = aggregates.combine_groups(
        df, ["key"], min_max_combiner, "span", groups=spark.range(2).toDF("key")
    )
    assert collect_sorted_rows(combined_df.select("key", "span.*")) == [
        (0, 3, 8),
        (1, 99, -99),
    ]
