"""Transactional outbox that keeps an external store consistent with a job's commits.

An external store cannot participate in a commit, and a retried micro-batch must see the same store contents as its
first attempt. Writes are therefore committed to the `outbox` table first and sent afterwards. They contain final
values, so sending them is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyflow.sources import stores
from tallyflow.streaming.store import Commit, JobStore

_OUTBOX = "outbox"


def send_after_commit(
    commit: Commit, external_store: stores.KeyValueStore, entries_df: DataFrame
) -> None:
    """Write (key, value) rows to `external_store` once `commit` is published."""
    outbox_df = commit.replace(_OUTBOX, entries_df)
    commit.then(lambda: stores.put_all(external_store, outbox_df))


def resend_last_commit(store: JobStore, external_store: stores.KeyValueStore) -> None:
    """Resend the last commit's writes in case they were interrupted. Call this before starting a job."""
    if _OUTBOX in store:
        stores.put_all(external_store, store.read(_OUTBOX))
