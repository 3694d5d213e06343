"""Jobs that write to and read from a wide-column table."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_add, when

from tallyflow.functions.chance import is_sampled
from tallyflow.functions.codecs import (
    decode_int64,
    encode_int64,
    is_int64,
    wrapping_add,
)
from tallyflow.functions.text import has_text
from tallyflow.operators import cells
from tallyflow.operators.cells import CELL_KEY
from tallyflow.operators.joins import join_state, skew_join
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.sizing import materialize
from tallyflow.operators.state import batch_sums, filter_final_attempts
from tallyflow.sources import stores
from tallyflow.streaming import outbox
from tallyflow.streaming.batches import (
    BY_DELIVERY,
    Batches,
    ReplayPolicy,
    commit_batches,
)
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches
from tallyflow.streaming.state import upsert_opaque
from tallyflow.streaming.store import Commit

COUNT_COLUMN = "cf:count"

_DELTA_ID = ("txid", "attempt", "delta_id")


def _select_column_cells(cells_df: DataFrame, column: str) -> DataFrame:
    column_cells = cells_df.filter(cells.in_columns([column]))
    return column_cells.select(
        col("row_key").alias("word"), "cell_version", "cell_bytes"
    )


def _upsert_cells(commit: Commit, column: str, updates: DataFrame) -> None:
    """Upsert (word, cell_version, cell_bytes) rows with a new version; `cell_version` is the one being replaced."""
    family, qualifier = cells.split_column(column)
    new_version = greatest(
        lit(time.time_ns() // 1_000_000), try_add("cell_version", lit(1))
    )
    new_cells = updates.select(
        "word", lit(family), lit(qualifier), new_version, "cell_bytes"
    )
    commit.upsert(
        "cells", new_cells.toDF(*CELL_KEY, "cell_version", "cell_bytes"), CELL_KEY
    )


def _write_then_look_up(
    commit: Commit,
    batches: Batches,
    stored_cells: DataFrame,
    column: str,
    sample_rate: float,
    seed: int,
) -> DataFrame:
    """Record each row's lookup result after its delivery's writes, and return the (word, cell_bytes) rows to store."""
    deltas = batches.rows
    cell_bytes = col("cell_bytes")
    join_keys = ["word", *BY_DELIVERY]
    snapshots = commit.stage(
        "found", cells.cells_after_each_delivery(deltas, stored_cells, batches.are_many)
    )
    numeric_cells = snapshots.filter(is_int64(cell_bytes)).select(
        *join_keys, decode_int64(cell_bytes).alias("column_value")
    )
    lookups = skew_join(deltas.select(*_DELTA_ID, "word"), numeric_cells, join_keys)
    column_name = lit(cells.split_column(column)[1]).alias("column_name")
    results = commit.append(
        "results", lookups.select(*_DELTA_ID, "word", column_name, "column_value")
    )
    if sample_rate:
        commit.append("log", results.filter(is_sampled(sample_rate, seed, *_DELTA_ID)))
    invalid_deltas = deltas.filter(~cells.is_writable()).withColumn(
        "reason", lit("unwritable")
    )
    invalid_cells = (
        snapshots.filter(~is_int64(cell_bytes))
        .drop("written")
        .withColumn("reason", lit("wrong_width"))
    )
    commit.append(
        "quarantine",
        invalid_deltas.unionByName(invalid_cells, allowMissingColumns=True),
    )
    return latest_per_key(snapshots.filter("written"), ["word"], BY_DELIVERY).select(
        "word", "cell_bytes"
    )


def write_and_look_up(
    job: Job, *, column: str = COUNT_COLUMN, sample_rate: float = 0.0, seed: int = 42
) -> DataFrame:
    """Write each delivery's amounts as cells, then read back the cell for each of its words.

    Reads `word_deltas` in delivery order. The `cells` table is initialised from the latest cells in `wide_cells`.
    Appends the lookups to `results`, a sample of them to `log`, and invalid rows and cells to `quarantine`.
    """
    store = job.store()
    if "cells" not in store:
        with store.commit() as commit:
            commit.upsert(
                "cells", cells.get_latest_cells(job.table("wide_cells")), CELL_KEY
            )

    def process_batches(commit: Commit, batches: Batches) -> None:
        row_keys = batches.rows.select(col("word").alias("row_key"))
        stored_cells = _select_column_cells(
            commit.store.read_for("cells", row_keys), column
        )
        updates = _write_then_look_up(
            commit,
            batches,
            stored_cells.drop("cell_version"),
            column,
            sample_rate,
            seed,
        )
        _upsert_cells(
            commit,
            column,
            join_state(updates, stored_cells.drop("cell_bytes"), ["word"]),
        )

    return commit_batches(
        job, job.stream("word_deltas"), process_batches, BY_DELIVERY, rereads=True
    ).read("results")


def write_and_look_up_in_service(
    job: Job,
    *,
    address: str,
    column: str = COUNT_COLUMN,
    sample_rate: float = 0.0,
    seed: int = 42,
) -> DataFrame:
    """Write each delivery's amounts to the wide-column service at `address`, then read back each word's cell.

    Reads `word_deltas` in delivery order. Appends to `results`, `log` and `quarantine`, and writes the cells through
    an `outbox`, so that a retried micro-batch never reads back its own later writes.
    """
    service = stores.open_store(job.spark, address, column)
    outbox.resend_last_commit(job.store(), service)

    def process_batches(commit: Commit, batches: Batches) -> None:
        row_keys = batches.rows.select("word").filter(has_text(col("word")))
        stored_cells = stores.multi_get(service, row_keys).toDF("word", "cell_bytes")
        updates = _write_then_look_up(
            commit, batches, stored_cells, column, sample_rate, seed
        )
        outbox.send_after_commit(commit, service, updates)

    return commit_batches(
        job, job.stream("word_deltas"), process_batches, BY_DELIVERY, rereads=True
    ).read("results")


def add_to_counters(job: Job, *, column: str = COUNT_COLUMN) -> DataFrame:
    """Add streamed amounts exactly once to the int64 counters in one column.

    A counter is always its `opening` value plus the word's total in opaque `state`, so a replay corrects it
    instead of double-counting. Reads `word_deltas` in delivery order. The `cells` table is initialised from the
    latest cells in `wide_cells`; null bytes in `cells` mark a cell created only by a rolled-back attempt. Invalid
    rows go to `skipped_rows`, and counters that are not eight bytes wide go to `bad_counters`.
    """
    cell_bytes = col("cell_bytes")
    store = job.store()
    if "cells" not in store:
        with store.commit() as commit:
            latest_cells = commit.upsert(
                "cells", cells.get_latest_cells(job.table("wide_cells")), CELL_KEY
            )
            initial_counters = commit.replace(
                "opening", _select_column_cells(latest_cells, column)
            )
            commit.replace(
                "bad_counters", initial_counters.filter(~is_int64(cell_bytes))
            )

    def process_batches(commit: Commit, batches: Batches) -> None:
        commit.append("skipped_rows", batches.rows.filter(~cells.is_writable()))
        sums = batch_sums(
            filter_final_attempts(batches.rows).filter(cells.is_writable()), ["word"]
        )
        updated_totals = upsert_opaque(
            commit, sums, ["word"], batches.last_txid, batches.replayed_txid
        )
        counter = encode_int64(
            wrapping_add(coalesce(decode_int64(cell_bytes), lit(0)), col("total"))
        )
        updated_cells = join_state(
            updated_totals, commit.store.read("opening"), ["word"]
        ).withColumn(
            "cell_bytes", when(col("txid").isNotNull(), counter).otherwise(cell_bytes)
        )
        _upsert_cells(commit, column, updated_cells)

    store = commit_batches(
        job,
        job.stream("word_deltas"),
        process_batches,
        BY_DELIVERY,
        ReplayPolicy.EXACT,
        rereads=True,
    )
    counters = _select_column_cells(store.read("cells"), column).filter(
        is_int64(cell_bytes)
    )
    return counters.select(
        "word",
        decode_int64(cell_bytes).alias("total"),
        F.hex(cell_bytes).alias("cell_hex"),
    )


def put_fields(
    job: Job,
    *,
    row_key: str = "tag",
    family: str = "cf",
    fields: Sequence[str] = ("a", "b", "c"),
) -> DataFrame:
    """Store the given fields of each row as cells, with last-write-wins semantics.

    Reads `stream_tuples` in (txid, tuple_id) order. Upserts into `cells`, and writes rows without a row key to
    `quarantine`.
    """
    df = job.table("stream_tuples")
    store = job.store()
    with store.commit() as commit:
        commit.upsert(
            "cells",
            cells.get_last_written_cells(
                df, row_key, family, fields, ["txid", "tuple_id"]
            ),
            CELL_KEY,
        )
        commit.replace("quarantine", df.filter(~has_text(col(row_key).cast("string"))))
    return store.read("cells")


def enrich_from_cells(
    job: Job, *, columns: Sequence[str] = (COUNT_COLUMN, "cf:peak")
) -> DataFrame:
    """Enrich each streamed delta with its word's numeric values in the given columns.

    Streams `word_deltas` and reads `wide_cells` once at startup. Appends one row per fetched cell to `enriched`.
    """
    numeric_cells = materialize(
        cells.get_numeric_cells(job.table("wide_cells"), columns)
    )

    def process_batch(commit: Commit, deltas: DataFrame) -> None:
        commit.append("enriched", cells.look_up_cells(deltas, "word", numeric_cells))

    return commit_micro_batches(
        job, job.stream("word_deltas").drop("amount"), process_batch
    ).read("enriched")
