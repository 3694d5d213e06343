"""Durable per-key state over a stream of batches. Each function returns its table as of the final commit."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.functions.chance import row_hash
from tallyflow.operators import state
from tallyflow.operators.aggregates import Combiner, combine_groups, total
from tallyflow.operators.folds import (
    KeyedFunction,
    get_emitted_rows,
    get_final_states,
    run_keyed,
)
from tallyflow.operators.rows import drop_nulls
from tallyflow.operators.sizing import cached
from tallyflow.streaming.batches import (
    BY_DELIVERY,
    Batches,
    ReplayPolicy,
    commit_batches,
)
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches, merge_into
from tallyflow.streaming.store import Commit

STATE = "state"
EMITTED = "emitted"


def plain_totals(job: Job, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `amount` per key, counting every delivery of a batch, including replays."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(total("total").alias("total"))

    amounts_df = drop_nulls(deltas, keys).select(*keys, col("amount").alias("total"))
    return commit_micro_batches(
        job,
        amounts_df,
        lambda commit, df: merge_into(commit, STATE, df, keys, sum_by_key),
    ).read(STATE)


def _select_amounts_with_hash(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the columns needed for totals, plus a row hash to distinguish a replay from more rows of a delivery."""
    return deltas.select(*keys, *BY_DELIVERY, "amount", row_hash(deltas).alias("_row"))


def transactional_totals(job: Job, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `amount` per key, counting only each batch's first delivery that contains the key."""
    schema = state.state_schema(deltas, keys, state.TRANSACTIONAL_FIELDS)

    def process_batches(commit: Commit, batches: Batches) -> None:
        sums_df = state.first_delivered_sums(batches.rows, keys)
        state_df = commit.store.read_for(STATE, sums_df, schema)
        commit.upsert(
            STATE,
            state.merge_transactional(state_df, sums_df, keys, batches.are_many),
            keys,
        )

    stream = _select_amounts_with_hash(deltas, keys)
    return commit_batches(
        job, stream, process_batches, BY_DELIVERY, ReplayPolicy.EXACT
    ).read(STATE)


def upsert_opaque(
    commit: Commit,
    sums_df: DataFrame,
    keys: Sequence[str],
    last_txid: int | None,
    replayed_txid: int | None,
) -> DataFrame:
    """Merge (keys, txid, amount) into a job's opaque state, and return the rows that changed."""
    store = commit.store
    schema = state.state_schema(sums_df, keys, state.OPAQUE_FIELDS)
    # A replay can also affect keys it does not contain, so it needs the full state.
    state_df = (
        store.read_for(STATE, sums_df, schema)
        if replayed_txid is None
        else store.read(STATE, schema)
    )
    # Cache the sums if state exists, since both the key lookup and the merge use them.
    with cached(sums_df) if STATE in store else nullcontext():
        return commit.upsert(
            STATE,
            state.merge_opaque(state_df, sums_df, keys, last_txid, replayed_txid),
            keys,
        )


def opaque_totals(job: Job, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `amount` per key, counting only the last delivery of each batch."""

    def process_batches(commit: Commit, batches: Batches) -> None:
        sums_df = state.batch_sums(state.filter_final_attempts(batches.rows), keys)
        upsert_opaque(commit, sums_df, keys, batches.last_txid, batches.replayed_txid)

    stream = _select_amounts_with_hash(deltas, keys)
    return state.opaque_totals(
        commit_batches(
            job, stream, process_batches, BY_DELIVERY, ReplayPolicy.EXACT
        ).read(STATE)
    )


def combine_stream(
    job: Job,
    stream: DataFrame,
    keys: Sequence[str],
    combiner: Combiner,
    output_col: str,
) -> DataFrame:
    """Maintain a user-defined mergeable aggregate per key in `output_col`.

    Rows may arrive in any order and are not deduplicated. For batches that may be replayed, use `aggregate_into_store`.
    """
    value_combiner = replace(combiner, value=col(output_col))

    def process_micro_batch(commit: Commit, batch_df: DataFrame) -> None:
        merge_into(
            commit,
            STATE,
            batch_df,
            keys,
            lambda df: combine_groups(df, keys, value_combiner, output_col),
        )

    return commit_micro_batches(
        job, stream.select(*keys, combiner.value.alias(output_col)), process_micro_batch
    ).read(STATE)


def _resume_keyed_function(
    commit: Commit,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    schema = state.state_schema(df, keys, function.state)
    state_df = commit.store.read(STATE, schema, matching=df.select(*keys).distinct())
    return run_keyed(df, keys, ["txid", *order_by], function, state_df)


def _select_input_fields(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    if function.finish:
        raise ValueError(
            "a key of a stream has no last row, so its function cannot have a finish step"
        )
    return stream.select(*dict.fromkeys([*keys, "txid", *order_by, *function.inputs]))


def fold_stream(
    job: Job,
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    """Fold each key's rows, ordered by `txid` then `order_by`, into state that persists across batches and restarts."""

    def process_batches(commit: Commit, batches: Batches) -> None:
        result_df = _resume_keyed_function(
            commit, batches.rows, keys, order_by, function
        )
        commit.upsert(STATE, get_final_states(result_df, keys), keys)

    return commit_batches(
        job,
        _select_input_fields(stream, keys, order_by, function),
        process_batches,
        rereads=True,
    ).read(STATE)


def emit_from_stream(
    job: Job,
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    function: KeyedFunction,
) -> DataFrame:
    """Like `fold_stream`, but return the rows emitted by the function instead of the final state."""

    def process_batches(commit: Commit, batches: Batches) -> None:
        result_df = commit.stage(
            "stepped",
            _resume_keyed_function(commit, batches.rows, keys, order_by, function),
        )
        commit.upsert(STATE, get_final_states(result_df, keys), keys)
        commit.append(EMITTED, get_emitted_rows(result_df, keys).drop("emit_no"))

    return commit_batches(
        job,
        _select_input_fields(stream, keys, order_by, function),
        process_batches,
        rereads=True,
    ).read(EMITTED)
