"""Batch-aligned joins between two streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyflow.operators.joins import join_within_batches
from tallyflow.streaming.batches import Batches, commit_batches
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit


@dataclass(frozen=True)
class Side:
    """One input of a stream-stream join.

    Attributes:
        keys: The join key columns.
        prepare: Transforms complete batches before the join, for example by aggregating them.
        ended: Whether this side's input is exhausted, in which case the other side does not wait for it.
        unique: Whether `prepare` returns one row per batch and key, in which case hot key detection is skipped.
    """

    stream: DataFrame
    keys: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    ended: bool = False
    unique: bool = False


def join_streams(
    job: Job, left: Side, right: Side, output: Sequence[str | None]
) -> DataFrame:
    """Apply `join_within_batches` to two streams and append the result to the `joined` table.

    Spark's stream-stream join would buffer rows in state to match them in later micro-batches. Instead, both sides
    are unioned into one stream. A batch is joined once each side has advanced past it or ended, and no state is
    retained for it afterwards.
    """
    sides = {"left": left, "right": right}
    unique_sides = [name for name, side in sides.items() if side.unique]

    def tag_side(name: str) -> DataFrame:
        stream = sides[name].stream
        return stream.select("txid", struct(*stream.drop("txid").columns).alias(name))

    def process_batches(commit: Commit, batches: Batches) -> None:
        left_df, right_df = (
            side.prepare(
                batches.rows.filter(col(name).isNotNull()).select("txid", f"{name}.*")
            )
            for name, side in sides.items()
        )
        commit.append(
            "joined",
            join_within_batches(
                left_df, left.keys, right_df, right.keys, output, unique=unique_sides
            ),
        )

    union_df = tag_side("left").unionByName(tag_side("right"), allowMissingColumns=True)
    active_sources = [
        col(name).isNotNull() for name, side in sides.items() if not side.ended
    ]
    return commit_batches(
        job, union_df, process_batches, sources=active_sources, rereads=True
    ).read("joined")
