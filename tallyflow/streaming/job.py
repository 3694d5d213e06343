"""Job configuration: input and output locations, triggers and rate limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyflow import files
from tallyflow.session import create_scratch_dir
from tallyflow.sources.tables import SCHEMAS, read_files, stream_files, table_path
from tallyflow.streaming.store import JobStore

# A backfill commits after roughly this many files per input, so that a failed run keeps its progress.
BACKFILL_FILES = 10_000


@dataclass(frozen=True)
class Feed:
    """A streaming source that replaces a table's files. See `tallyflow.streaming.feeds` for factory functions.

    A feed is read until it has no new data or, if `length` is set, has produced that many micro-batches.
    """

    stream: DataFrame
    length: int | None = None

    def is_used_up(self, num_micro_batches: int) -> bool:
        return self.length is not None and num_micro_batches >= self.length


@dataclass(frozen=True)
class Job:
    """Configuration for a job. Rerunning with the same `output` resumes from its checkpoint.

    Attributes:
        input: Directory containing each input table as `<name>.parquet`, either a file or a directory.
        output: Directory for the job's tables and checkpoint, on storage shared by all executors.
        tables: Input path overrides, by table name.
        feeds: Sources to stream in place of a table's files, by table name.
        files_per_trigger: Maximum files per input in each micro-batch. Defaults to all available files.
        paces: Overrides of `files_per_trigger`, by table name.
        interval: Trigger interval for a long-running job, such as "10 seconds". By default the job stops once
            it has read all available input.
        whole_batches: Assume that the rows of a batch always arrive together. Otherwise, jobs that process batches
            in order buffer the latest batch until a later one arrives or the input is exhausted.
        leave_open: Keep the latest batch buffered when the input is exhausted, because more of its rows may
            follow. Otherwise, such rows are stale.
        ended: No more input will arrive. Only then does the job answer requests for future batches and join
            batches that one side has not advanced past.
        set_aside_stale: Quarantine late-arriving rows in the `stale` table instead of failing.
    """

    spark: SparkSession
    input: str
    output: str
    tables: Mapping[str, str] = field(default_factory=dict)
    feeds: Mapping[str, Feed] = field(default_factory=dict)
    files_per_trigger: int | None = None
    paces: Mapping[str, int] = field(default_factory=dict)
    interval: str | None = None
    whole_batches: bool = False
    leave_open: bool = False
    ended: bool = False
    set_aside_stale: bool = False

    def __post_init__(self) -> None:
        if self.ended and (self.leave_open or self.interval):
            raise ValueError(
                "a stream that has ended can neither be left open nor be looked at again"
            )

    @classmethod
    def backfill(cls, spark: SparkSession, data_dir: str) -> Job:
        """Create a job that processes already complete input and writes to a scratch directory."""
        limit = (
            BACKFILL_FILES
            if files.count_files(spark, data_dir) > BACKFILL_FILES
            else None
        )
        return cls(
            spark,
            data_dir,
            create_scratch_dir(spark),
            files_per_trigger=limit,
            whole_batches=True,
            ended=True,
        )

    @property
    def checkpoint(self) -> str:
        return self.output_path("_checkpoint")

    @property
    def is_paced(self) -> bool:
        """Whether any input is rate-limited, so that a micro-batch may not include all available files."""
        return bool(self.files_per_trigger or self.paces)

    def input_path(self, name: str) -> str:
        return self.tables.get(name) or table_path(self.input, name)

    def output_path(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_files(self.spark, self.input_path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        if name in self.feeds:
            return self.feeds[name].stream
        files_per_trigger = self.paces.get(name, self.files_per_trigger)
        return stream_files(
            self.spark, self.input_path(name), SCHEMAS[name], files_per_trigger
        )

    def store(self) -> JobStore:
        """Open the job's store at its latest commit."""
        return JobStore(self.spark, self.output)
