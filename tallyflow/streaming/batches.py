"""Process streams of numbered batches that must be applied atomically and in order.

Each row's batch number is its `txid`. Spark splits a stream at trigger boundaries, so a micro-batch may
contain many batches and end partway through one. Steps therefore handle any number of complete batches at
once, while a possibly incomplete batch is buffered in the job's store.

When micro-batches are rate-limited, any unread file may contain the oldest batch. In that case all available
files are buffered first, then applied in ascending txid slices of similar size, with one commit per slice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, percentile_approx, sort_array, when
from pyspark.sql.types import StructType

from tallyflow import files
from tallyflow.functions.chance import row_hash
from tallyflow.operators.joins import null_safe_anti_join
from tallyflow.operators.ordering import IDS_PER_BLOCK
from tallyflow.operators.sizing import cached, materialize
from tallyflow.schemas import empty_frame
from tallyflow.session import short_lived_scratch
from tallyflow.streaming.job import Job
from tallyflow.streaming.sinks import commit_micro_batches
from tallyflow.streaming.store import Commit, JobStore

_log = logging.getLogger(__name__)

BY_TXID = ("txid",)
BY_DELIVERY = ("txid", "attempt")

# Keys in `marks`: last applied position, number of buffered micro-batches, and highest txid applied from the buffer.
_APPLIED = "applied_batch"
_GATHERED = "gathered_micro_batches"
_SLICED = "sliced_to_txid"
_HELD, _DIGESTS = "_held", "_digests"


class StaleBatchError(ValueError):
    """Raised when rows arrive after their batch, or a later one, has been committed."""


class ReplayPolicy(Enum):
    """Which rows of an applied batch may be redelivered. All others are treated as stale.

    EXACT allows an identical redelivery and skips it. NEWEST allows any rows of the latest delivery, for steps that
    do their own deduplication.
    """

    NONE = auto()
    EXACT = auto()
    NEWEST = auto()


@dataclass(frozen=True)
class Batches:
    """The next complete batches to apply.

    Attributes:
        rows: The rows of all batches, in no particular order.
        first_txid, last_txid: The lowest and highest txid, or None if there are no rows.
        replayed_txid: The txid of the last applied batch, if it is being redelivered.
        final: Whether the stream is declared to end with these batches.
    """

    rows: DataFrame
    first_txid: int | None
    last_txid: int | None
    replayed_txid: int | None
    final: bool

    @property
    def are_many(self) -> bool:
        """Whether the txid range is wide enough to cause key skew even with one row per key per batch."""
        return (
            self.last_txid is not None
            and self.last_txid - self.first_txid > IDS_PER_BLOCK
        )


BatchStep = Callable[[Commit, Batches], object]


def _position_literal(position: Sequence[int] | None) -> Column:
    return lit(position).cast("array<bigint>")


@dataclass(frozen=True)
class _BatchSequencer:
    """Assembles complete batches from micro-batches. A position is the list of a row's `order` column values."""

    job: Job
    schema: StructType
    step: BatchStep
    order: Sequence[str]
    replays: ReplayPolicy
    sources: Sequence[Column]
    rereads: bool

    @property
    def position(self) -> Column:
        """A row's batch sort key. Null for rows outside any batch, which never wait for a batch to complete."""
        return when(
            col(self.order[0]).isNotNull(), array(*self.order).cast("array<bigint>")
        )

    def gather(self, commit: Commit, incoming_df: DataFrame) -> None:
        """Buffer a micro-batch, sorted by txid to enable data skipping when a slice is read."""
        commit.append(_HELD, incoming_df.sortWithinPartitions("txid"))
        commit.marks[_GATHERED] = commit.marks.get(_GATHERED, 0) + 1

    def release(self, store: JobStore, holding: bool, final: bool) -> None:
        """Apply the buffered rows, using up to one slice per buffered micro-batch."""
        for max_txid in self._cuts(store, holding):
            with short_lived_scratch(), store.commit() as commit:
                self._apply(
                    commit,
                    self._held(store).filter(col("txid") <= max_txid),
                    holding=False,
                    final=False,
                )
                commit.marks |= {
                    _SLICED: max_txid,
                    _GATHERED: commit.marks[_GATHERED] - 1,
                }
        with short_lived_scratch(), store.commit() as commit:
            self.advance(
                commit, empty_frame(self.job.spark, self.schema), holding, final
            )

    def advance(
        self, commit: Commit, incoming_df: DataFrame, holding: bool, final: bool
    ) -> None:
        """Apply incoming and buffered rows. If `holding` is set, possibly incomplete batches stay buffered."""

        def buffer_rows(pending_df: DataFrame, all_pending: bool) -> None:
            if (
                all_pending and _SLICED not in commit.marks
            ):  # Avoid rewriting rows that are already buffered
                commit.append(_HELD, incoming_df.filter(self.position.isNotNull()))
            else:
                commit.replace(_HELD, pending_df)

        self._apply(
            commit,
            incoming_df.union(self._held(commit.store)),
            holding,
            final,
            buffer_rows,
        )
        if not holding:
            commit.drop(_HELD)
        commit.marks = {
            name: value
            for name, value in commit.marks.items()
            if name not in (_GATHERED, _SLICED)
        }

    def _held(self, store: JobStore) -> DataFrame:
        buffer_df = store.read(_HELD, self.schema)
        txid = col("txid")
        return (
            buffer_df.filter(txid.isNull() | (txid > store.marks[_SLICED]))
            if _SLICED in store.marks
            else buffer_df
        )

    def _cuts(self, store: JobStore, holding: bool) -> list[int]:
        """Return the highest txid of each slice except the last."""
        num_slices = store.marks.get(_GATHERED, 0)
        if num_slices < 2:
            return []
        df = self._held(store)
        _, first, last, _ = self._extent(
            df, self._is_stale(store.marks.get(_APPLIED)), holding
        )
        if last is None:
            return []
        quantiles = percentile_approx(
            "txid", [i / num_slices for i in range(1, num_slices)]
        )
        return sorted(
            set(
                df.filter(col("txid").between(first[0], last[0]))
                .agg(quantiles)
                .first()[0]
            )
            - {last[0]}
        )

    def _apply(
        self,
        commit: Commit,
        input_df: DataFrame,
        holding: bool,
        final: bool,
        buffer_rows: Callable[[DataFrame, bool], None] | None = None,
    ) -> None:
        last_applied = commit.marks.get(_APPLIED)
        is_stale = self._is_stale(last_applied)
        with cached(input_df) if self.rereads else nullcontext(input_df) as df:
            first_stale, first, last, first_open = self._extent(df, is_stale, holding)
            if first_stale:
                self._refuse(commit, df.filter(is_stale), last_applied)
                df = df.filter(~is_stale)
            if holding:
                is_open = self.position.isNotNull() & ~(
                    self.position < _position_literal(first_open)
                ).eqNullSafe(True)
                buffer_rows(df.filter(is_open), not first_stale and not last)
                df = df.filter(~is_open)
            if last is None:
                self.step(commit, Batches(df, None, None, None, final))
                return
            if self.replays is ReplayPolicy.EXACT and not final:
                commit.upsert(_DIGESTS, self._digests(df), self.order)
            commit.marks[_APPLIED] = last
            replayed_txid = (
                first[0] if last_applied and first[0] == last_applied[0] else None
            )
            self.step(commit, Batches(df, first[0], last[0], replayed_txid, final))

    def _digests(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.order).agg(
            F.sum(row_hash(df).cast("decimal(20)")).alias("digest")
        )

    def _refuse(
        self, commit: Commit, stale_df: DataFrame, last_applied: list[int]
    ) -> None:
        """Raise on stale rows, or quarantine them if the job is configured to. Exact replays are ignored."""
        if _DIGESTS in commit.store:
            matched_digests_df = materialize(
                self._digests(stale_df).intersect(commit.store.read(_DIGESTS))
            )
            stale_df = null_safe_anti_join(stale_df, matched_digests_df, self.order)
        stale = stale_df.agg(F.min(self.position)).first()[0]
        if stale and not self.job.set_aside_stale:
            raise StaleBatchError(
                f"new rows of batch {stale} arrived after batch {last_applied} was committed; set stale rows aside to go "
                "on, and leave the newest batch open if a run can end while it is still being written"
            )
        if stale:
            _log.warning(
                "setting aside rows from batch %s on, which arrived after batch %s",
                stale,
                last_applied,
            )
            commit.append("stale", stale_df)

    def _is_stale(self, last_applied: list[int] | None) -> Column:
        if last_applied is None:
            return lit(False)
        bound = _position_literal(last_applied)
        return (
            self.position < bound
            if self.replays is ReplayPolicy.NEWEST
            else self.position <= bound
        ).eqNullSafe(True)

    def _extent(self, df: DataFrame, is_stale: Column, holding: bool) -> Row:
        """Compute the first stale, first complete, last complete and first open positions in a single pass."""
        pos, stale = col("at"), col("stale")
        positions_df = df.select(
            self.position.alias("at"),
            is_stale.alias("stale"),
            array(*self.sources).alias("of"),
        )
        is_ready = ~stale
        first_open = _position_literal(None)
        if holding:
            positions_df = positions_df.distinct()
            # A source with no rows yet has a null watermark, which sorts first and keeps every batch open.
            watermarks = [
                F.max(when(~stale & col("of")[i], pos))
                for i in range(len(self.sources))
            ]
            first_open = positions_df.agg(sort_array(array(*watermarks))[0]).scalar()
            is_ready &= pos < first_open
        bounds = positions_df.agg(
            F.min(when(stale, pos)),
            F.min(when(is_ready, pos)),
            F.max(when(is_ready, pos)),
        )
        return bounds.select("*", first_open).first()


def commit_batches(
    job: Job,
    stream: DataFrame,
    step: BatchStep,
    order: Sequence[str] = BY_TXID,
    replays: ReplayPolicy = ReplayPolicy.NONE,
    sources: Sequence[Column] = (),
    rereads: bool = False,
) -> JobStore:
    """Run `step` on the stream's complete batches in `order`, and commit its writes exactly once.

    If the stream is a union, `sources` holds one predicate identifying the rows of each active input, and a batch
    is complete only once all of those inputs have advanced past it. Late rows that `replays` does not allow raise
    `StaleBatchError`, unless the job quarantines them. Set `rereads` if the step scans its rows more than once; they
    are then cached while it runs, since Spark would otherwise reread every column of the micro-batch on each scan.
    """
    sequencer = _BatchSequencer(
        job, stream.schema, step, order, replays, sources or [lit(True)], rereads
    )
    holding = bool(sources) or not job.whole_batches
    is_first_run = not files.exists(job.spark, job.checkpoint)
    marks = {} if is_first_run else job.store().marks
    if _SLICED in marks:
        sequencer.release(job.store(), holding, final=False)

    def run(holding: bool, final: bool = False) -> JobStore:
        return commit_micro_batches(
            job,
            stream,
            lambda commit, df: sequencer.advance(commit, df, holding, final),
        )

    if (job.is_paced and not job.feeds) or (
        _GATHERED in marks and _SLICED not in marks
    ):
        store = commit_micro_batches(
            replace(job, interval=None), stream, sequencer.gather
        )
    elif job.ended and is_first_run and not job.feeds:
        return run(
            holding=False, final=True
        )  # All input arrives in a single micro-batch
    elif job.interval:
        return run(holding)
    else:
        store = run(holding)

    keep_open = (
        holding and not job.ended and bool(job.leave_open or job.interval or sources)
    )
    if job.ended or _GATHERED in store.marks or (_HELD in store and not keep_open):
        sequencer.release(store, keep_open, job.ended)
    return run(holding) if job.interval else store


def last_applied_txid(state: Commit | JobStore) -> int | None:
    """Return the txid of the latest batch applied in a store or staged in a pending commit."""
    return state.marks.get(_APPLIED, [None])[0]
