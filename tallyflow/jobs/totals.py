"""Jobs over a stream of (word, amount) pairs with at-least-once batch delivery."""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyflow import files
from tallyflow.sources import stores
from tallyflow.streaming import state
from tallyflow.streaming.job import Job
from tallyflow.streaming.persist import (
    ParquetFolderWriter,
    persist_batches,
    read_persisted,
)
from tallyflow.streaming.stored_aggregate import aggregate_into_store

_TOTALS_BY_GUARANTEE = {
    "plain": state.plain_totals,
    "transactional": state.transactional_totals,
    "opaque": state.opaque_totals,
}


def word_totals(job: Job, *, level: str = "opaque") -> DataFrame:
    """Maintain a running total per word in plain, transactional or opaque state.

    Reads `word_deltas`. Upserts into `state`. See `tallyflow.operators.state` for the three guarantee levels.
    """
    if level not in _TOTALS_BY_GUARANTEE:
        raise ValueError(
            f"the level must be one of {sorted(_TOTALS_BY_GUARANTEE)}, not {level!r}"
        )
    return _TOTALS_BY_GUARANTEE[level](job, job.stream("word_deltas"), ["word"])


def aggregate_in_store(
    job: Job,
    *,
    level: str = "opaque",
    keys: Sequence[str] = ("word",),
    combiner: str = "tallyflow.examples:count_and_peak",
    address: str | None = None,
    name: str = "cf:aggregate",
) -> DataFrame:
    """Maintain any mergeable aggregate of the amounts in a key-value store, as transactional or opaque state.

    `combiner` is the `module:function` path of a factory that builds a `Combiner` for a column. Reads `word_deltas`
    in delivery order. Writes to the hash or column `name` at `address`, which defaults to the `store` directory.
    Returns the stored entries.
    """
    store = stores.open_store(
        job.spark, address or stores.FOLDER_PREFIX + job.output_path("store"), name
    )
    aggregate = pkgutil.resolve_name(combiner)("amount")
    return aggregate_into_store(
        job, job.stream("word_deltas"), list(keys), aggregate, store, level
    )


def persist_deltas(job: Job) -> DataFrame:
    """Write each batch as Parquet files, with a replay superseding the previous attempt.

    Reads `word_deltas` in delivery order. Writes files under `batches`; `receipts` and `batch_commits` record which
    files are committed.
    """
    deltas = job.stream("word_deltas")
    writer = ParquetFolderWriter(files.to_uri(job.spark, job.output_path("batches")))
    return read_persisted(persist_batches(job, deltas, writer), writer, deltas.schema)
