"""Replay-safe, mergeable per-key aggregates in a user-supplied key-value store.

Each key's entry is the JSON object {"txid": ..., "value": ...}, plus "previous" at the opaque level. See
`tallyflow.operators.state` for the levels. Entries are never deleted: a key whose only batch was rolled back
holds `null`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_json, when
from pyspark.sql.types import DataType, StructType

from tallyflow.functions.chance import row_hash
from tallyflow.operators.aggregates import Combiner, combine_groups
from tallyflow.operators.joins import null_safe_anti_join
from tallyflow.operators.python_rows import Rows, map_groups
from tallyflow.operators.rows import drop_nulls
from tallyflow.operators.state import filter_final_attempts
from tallyflow.sources import stores
from tallyflow.streaming import outbox
from tallyflow.streaming.batches import (
    BY_DELIVERY,
    Batches,
    ReplayPolicy,
    commit_batches,
)
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit

LEVELS = ("transactional", "opaque")

# Undo log of the entries overwritten by the latest batch. A replay of that batch must start from them.
_UNDO = "undo"

# Preserve microseconds, since the default JSON format truncates timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _AggregateEntries:
    """Parses and updates the store entries of one aggregate at one consistency level."""

    combiner: Combiner
    value_type: DataType
    is_opaque: bool

    @property
    def schema(self) -> StructType:
        return (
            StructType()
            .add("txid", "long")
            .add("value", self.value_type)
            .add("previous", self.value_type)
        )

    def parsed(self, json_col: Column) -> Column:
        entry = from_json(json_col.cast("string"), self.schema)
        return when(entry["txid"].isNotNull(), entry)

    def advanced(self, stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        """Apply deliveries to the stored entries and return (key, entry, before) for each changed key.

        `before` is the entry as it was before the key's last batch.
        """
        shape = self.combiner.shape(self.value_type)
        combine = self.combiner.combine
        zero = shape.to_spark(self.combiner.zero)
        is_opaque = self.is_opaque

        def update_entry(group: Rows) -> Rows:
            entry = None
            previous_entry = None
            has_changed = False
            for initial_entry, txid, delta in group:
                if txid is None:
                    entry = initial_entry and (
                        initial_entry["txid"],
                        *map(
                            shape.to_spark,
                            (initial_entry["value"], initial_entry["previous"]),
                        ),
                    )
                elif entry is None or txid > entry[0]:
                    acc = entry[1] if entry else zero
                    value = shape.to_spark(
                        combine(shape.from_spark(acc), shape.from_spark(delta))
                    )
                    entry, previous_entry, has_changed = (
                        (txid, value, acc if is_opaque else None),
                        entry,
                        True,
                    )
            if has_changed:
                yield entry, previous_entry

        # A stored entry's row has a null txid, so it sorts before the key's deliveries.
        initial_df = stored_df.select("key", self.parsed(col("value")).alias("opening"))
        union_df = deliveries_df.unionByName(initial_df, allowMissingColumns=True)
        output_schema = (
            StructType().add("entry", self.schema).add("before", self.schema)
        )
        return map_groups(
            union_df,
            ["key"],
            BY_DELIVERY,
            ["opening", "txid", "value"],
            update_entry,
            output_schema,
        )


def _as_json(entry_col: str) -> Column:
    return (
        coalesce(to_json(entry_col, _JSON_TIMESTAMP_OPTIONS), lit("null"))
        .cast("binary")
        .alias("value")
    )


def aggregate_into_store(
    job: Job,
    stream: DataFrame,
    keys: Sequence[str],
    combiner: Combiner,
    external_store: stores.KeyValueStore,
    level: str,
) -> DataFrame:
    """Aggregate a stream of deliveries per key into `external_store` using `combiner`, and return the final entries.

    The result has the key columns, `txid`, `value` and `previous`. Rows with a null key are skipped. A single key
    column is cast to a string to form the store key, and a composite key is serialized as a JSON object. The job's
    `keys` table tracks the keys written. Writes go through an `outbox`, so an interruption at any point neither
    loses nor duplicates updates.
    """
    if level not in LEVELS:
        raise ValueError(f"the level must be one of {LEVELS}, not {level!r}")
    input_df = stream.select(
        *keys,
        *BY_DELIVERY,
        combiner.value.alias("_value"),
        row_hash(stream).alias("_row"),
    )
    entries = _AggregateEntries(
        combiner, input_df.schema["_value"].dataType, level == "opaque"
    )
    store_key = (
        col(keys[0]).cast("string")
        if len(keys) == 1
        else to_json(struct(*keys), _JSON_TIMESTAMP_OPTIONS)
    ).alias("key")
    value_combiner = Combiner(col("_value"), combiner.combine, combiner.zero)

    def process_batches(commit: Commit, batches: Batches) -> None:
        valid_df = drop_nulls(
            filter_final_attempts(batches.rows) if entries.is_opaque else batches.rows,
            keys,
        )
        batch_keys_df = commit.upsert(
            "keys",
            valid_df.select(store_key, struct(*keys).alias("fields")).distinct(),
            ["key"],
        )
        stored_df = stores.multi_get(external_store, batch_keys_df.select("key"))
        undo_df = commit.store.read(_UNDO, stored_df.schema).filter(
            lit(batches.replayed_txid is not None)
        )
        values_df = valid_df.select(store_key, *BY_DELIVERY, "_value")
        deliveries_df = combine_groups(
            values_df, ["key", *BY_DELIVERY], value_combiner, "value"
        )
        base_df = null_safe_anti_join(stored_df, undo_df, ["key"]).union(undo_df)
        changed_df = commit.stage("changed", entries.advanced(base_df, deliveries_df))
        if entries.is_opaque and batches.last_txid is not None:
            latest_df = changed_df.filter(col("entry.txid") == batches.last_txid)
            commit.replace(_UNDO, latest_df.select("key", _as_json("before")))
        restored_df = null_safe_anti_join(undo_df, changed_df, ["key"])
        outbox.send_after_commit(
            commit,
            external_store,
            changed_df.select("key", _as_json("entry")).union(restored_df),
        )

    outbox.resend_last_commit(job.store(), external_store)
    keys_df = commit_batches(
        job, input_df, process_batches, BY_DELIVERY, ReplayPolicy.EXACT, rereads=True
    ).read("keys")
    entries_df = stores.multi_get(external_store, keys_df.select("key")).withColumn(
        "entry", entries.parsed(col("value"))
    )
    return (
        entries_df.filter(col("entry").isNotNull())
        .join(keys_df, "key")
        .select("fields.*", "entry.*")
    )
