"""Run user-defined sequential logic over the rows of each key: folds, aggregators and stateful functions.

These functions must process a key's rows in order. Rows are streamed, so key size is not limited by memory,
but by default a single task processes the whole key. A `SegmentSummarizer` lets hot keys run in parallel.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructType

from tallyflow.operators.joins import null_safe_semi_join, null_safe_anti_join
from tallyflow.operators.ordering import (
    INDEX_IN_RUN,
    RUN,
    running_sum,
    split_into_sorted_runs,
)
from tallyflow.operators.python_rows import Rows, map_groups
from tallyflow.operators.shapes import TypeConverter
from tallyflow.operators.sizing import materialize
from tallyflow.schemas import Schema, as_struct, empty_frame, require_fields

# Keys with more rows than this are split across tasks if the function has a `SegmentSummarizer`.
HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to split, largest first, which bounds the broadcast size. Any hot key beyond
# this limit is folded by a single task and holds less than 1 / DIVIDED_KEYS of the rows.
DIVIDED_KEYS = 10_000

State = tuple


@dataclass(frozen=True)
class SegmentSummarizer:
    """Summarizes a segment of consecutive rows independently of its initial state.

    The segments of a hot key are summarized in parallel. Applying the summaries in order gives each segment's
    initial state, after which the segments can be processed independently.

    Attributes:
        summarize: Reduces a segment's input tuples to a small, picklable summary.
        apply: Called as `apply(state, summary)`; returns the same state as processing the segment row by row.
    """

    summarize: Callable[[Rows], Any]
    apply: Callable[[State, Any], State]


@dataclass(frozen=True)
class KeyedFunction:
    """A user-defined function that maintains state across the rows of a key and can emit output rows.

    Attributes:
        inputs: The columns passed to `step`, in order.
        state, output: The schemas of the state and of each emitted row. Values of both are passed as tuples.
        start: Returns the initial state for a new key.
        step: Called as `step(state, *inputs)`; returns the new state and the rows to emit.
        finish: Called with the state after a key's last row; returns the final rows to emit.
        shortcut: Optional summarizer that allows hot keys to be split across tasks.
    """

    inputs: Sequence[str]
    state: Schema
    output: Schema
    start: Callable[[], State]
    step: Callable[..., tuple[State, Iterable[tuple]]]
    finish: Callable[[State], Iterable[tuple]] | None = None
    shortcut: SegmentSummarizer | None = None

    def shape(self) -> TypeConverter:
        """Return a converter that restores stored state to the container types used by `start`."""
        return TypeConverter.of(as_struct(self.state), self.start())


def fold(
    inputs: Sequence[str],
    state: Schema,
    start: State,
    step: Callable[..., State],
    shortcut: SegmentSummarizer | None = None,
) -> KeyedFunction:
    """Build a keyed function that emits no rows: `step(state, *inputs)` returns only the new state."""
    state_factory = partial(deepcopy, start)
    return KeyedFunction(
        inputs,
        state,
        state,
        state_factory,
        lambda *values: (step(*values), ()),
        shortcut=shortcut,
    )


def run_keyed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
    states: DataFrame | None = None,
) -> DataFrame:
    """Run `function` over each key's rows sorted by `order_by`, resuming from the key's entry in `states` if any.

    The result holds both emitted rows and new states; separate them with `get_emitted_rows` and `get_final_states`.
    """
    require_fields(df, [*keys, *order_by, *function.inputs])
    df = df.select(*dict.fromkeys([*keys, *order_by, *function.inputs]))
    state_schema = as_struct(function.state)
    if states is None:
        states = empty_frame(
            df.sparkSession, StructType([*df.select(*keys).schema, *state_schema])
        )
    initial_states = states.select(
        *keys, struct(*state_schema.names).alias("_opening"), lit(True).alias("_closes")
    )
    hot_keys_df = _find_hot_keys(df, keys) if function.shortcut else None
    if hot_keys_df is None:
        return _apply_to_sorted_groups(df, initial_states, keys, order_by, function)
    unsegmented_df = _apply_to_sorted_groups(
        null_safe_anti_join(df, hot_keys_df, keys),
        null_safe_anti_join(initial_states, hot_keys_df, keys),
        keys,
        order_by,
        function,
    )
    segmented_df = _run_segmented(
        null_safe_semi_join(df, hot_keys_df, keys),
        null_safe_semi_join(initial_states, hot_keys_df, keys),
        keys,
        order_by,
        function,
    )
    return unsegmented_df.unionByName(segmented_df)


def get_emitted_rows(result_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the emitted rows from a `run_keyed` result. `emit_no` is the zero-based index within each key."""
    return result_df.filter(col("emitted").isNotNull()).select(
        *keys, "emit_no", "emitted.*"
    )


def get_final_states(result_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's final state from a `run_keyed` result."""
    return result_df.filter(col("state").isNotNull()).select(*keys, "state.*")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    counts_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > HOT_KEY_ROWS)
    )
    hot_keys_df = counts_df.orderBy(desc("_rows")).limit(DIVIDED_KEYS).select(*keys)
    arrow_table = hot_keys_df.toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema))
        if arrow_table.num_rows
        else None
    )


def _apply_to_sorted_groups(
    df: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    """Run `function` over each group. The group's row in `initial_states`, if any, sorts first and initializes the state."""
    converter = function.shape()

    def process_group(group: Rows) -> Rows:
        state, should_finalize, emit_no = function.start(), True, 0
        for initial_state, is_last_segment, *values in group:
            if initial_state is not None:
                state = converter.from_spark(initial_state)
                should_finalize = is_last_segment
                continue
            state, emitted_rows = function.step(state, *values)
            for row in emitted_rows:
                yield emit_no, row, None
                emit_no += 1
        if should_finalize:
            final_rows = function.finish(state) if function.finish else ()
            yield from (
                (index, row, None) for index, row in enumerate(final_rows, emit_no)
            )
            yield None, None, converter.to_spark(state)

    output_schema = (
        StructType()
        .add("emit_no", LongType())
        .add("emitted", as_struct(function.output))
        .add("state", as_struct(function.state))
    )
    combined_df = df.unionByName(initial_states, allowMissingColumns=True).withColumn(
        "_is_input", col("_opening").isNull()
    )
    return map_groups(
        combined_df,
        keys,
        ["_is_input", *order_by],
        ["_opening", "_closes", *function.inputs],
        process_group,
        output_schema,
    )


def _run_segmented(
    df: DataFrame,
    initial_states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    summarizer = function.shortcut
    converter = function.shape()

    def summarize_segment(rows: Rows) -> Rows:
        yield (pickle.dumps(summarizer.summarize(rows)),)

    def compute_initial_states(group: Rows) -> Rows:
        state, pending_row = function.start(), None
        for initial_state, segment_id, summary in group:
            if initial_state is not None:
                state = converter.from_spark(initial_state)
                continue
            if pending_row:
                yield *pending_row, False
            pending_row = (segment_id, converter.to_spark(state))
            state = summarizer.apply(state, pickle.loads(summary))
        yield *pending_row, True

    segments_df = split_into_sorted_runs(df, [*keys, *order_by])
    summaries_df = map_groups(
        segments_df,
        [*keys, RUN],
        [INDEX_IN_RUN],
        function.inputs,
        summarize_segment,
        "_summary binary",
    )
    # Stored state rows have a null `RUN`, so they sort before the first summary of their key.
    combined_df = summaries_df.unionByName(initial_states, allowMissingColumns=True)
    segment_state_schema = (
        StructType([segments_df.schema[RUN]])
        .add("_opening", as_struct(function.state))
        .add("_closes", BooleanType())
    )
    segment_states_df = map_groups(
        combined_df,
        keys,
        [RUN],
        ["_opening", RUN, "_summary"],
        compute_initial_states,
        segment_state_schema,
    )
    result_df = materialize(
        _apply_to_sorted_groups(
            segments_df, segment_states_df, [*keys, RUN], [INDEX_IN_RUN], function
        )
    )
    is_emitted = col("emitted").isNotNull()
    numbered_df = running_sum(
        result_df, keys, ["emit_no"], col(RUN), is_emitted.cast("int"), "_emitted"
    )
    return numbered_df.select(
        *keys,
        when(is_emitted, col("_emitted") - 1).alias("emit_no"),
        "emitted",
        "state",
    )
