"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import itertools
import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyflow.schemas import as_struct
from tallyflow.sources.tables import SCHEMAS, table_path
from tallyflow.streaming.job import Job
from tallyflow.streaming.store import Commit, JobStore

# File stream sources order files by modification time, so each test file's mtime is one second after the previous one.
_file_mtime_counter = itertools.count(int(time.time()))


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(as_struct(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), as_struct(schema))


def write_input_file(data_dir: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to an input table."""
    mtime = next(_file_mtime_counter)
    path = Path(table_path(str(data_dir), table), f"{mtime}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(rows, SCHEMAS[table]), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(path)


def at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hour)


def sentence(
    sentence_id: int,
    text: str | None,
    txid: int = 1,
    channel: str | None = None,
    time: datetime | None = None,
) -> tuple:
    return sentence_id, txid, 7, channel, time, text


def message(
    offset: int, payload: bytes | None, topic: str = "lines", partition: int = 0
) -> tuple:
    return topic, partition, offset, at_hour(0), b"key", payload


def find_subdirectory_names(root_dir: Path | str, pattern: str) -> set[str]:
    return {path.name for path in Path(root_dir).rglob(pattern) if path.is_dir()}


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    return sorted(
        _to_tuples(df.toArrow()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(_to_tuples(df.toArrow()))


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `result_df` matches the SQL result on the query's columns, ignoring order but counting duplicates."""
    expected = run_sql(sql, data_dir)
    assert collect_row_counts(result_df.select(expected.column_names)) == Counter(
        _to_tuples(expected)
    )


def split_words_reference(text: str | None) -> list[str]:
    if not text:
        return [] if text is None else [""]
    tokens = text.split(" ")
    while tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_commits_until_failure: dict[str, int] = {}
_publish = JobStore._publish


def publish_unless_stopped(store: JobStore, commit: Commit) -> None:
    if store.root in _commits_until_failure:
        if _commits_until_failure[store.root] == 0:
            raise RuntimeError("stopped before the commit")
        _commits_until_failure[store.root] -= 1
    _publish(store, commit)


@contextmanager
def stopped_before_commit(job: Job, after: int = 0) -> Iterator[None]:
    """Inject a failure once `after` commits have succeeded, and assert that the block raises it.

    The job fails after writing all of the next commit's tables, but before publishing that commit.
    """
    _commits_until_failure[job.output] = after
    with pytest.raises(
        (RuntimeError, StreamingQueryException), match="stopped before the commit"
    ):
        yield
    del _commits_until_failure[job.output]


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` in a thread pool with the parameters of each selected test in the module.

    Intended for module-scoped fixtures. Small Spark jobs spend most of their time waiting, so concurrency
    saves minutes. Yields a dict of futures keyed by test name so each test can retrieve its result.
    """
    cases = [case for case in request.session.items if case.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case.name: pool.submit(check, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


def uncommit_last_micro_batch(output_dir: str) -> None:
    """Simulate a crash between the job's commit and Spark's checkpoint commit, so Spark replays the last micro-batch."""
    for commit_log_dir in Path(output_dir).rglob("commits"):
        last_batch_id = max(
            int(entry.name)
            for entry in commit_log_dir.iterdir()
            if entry.name.isdigit()
        )
        (commit_log_dir / str(last_batch_id)).unlink()
        (commit_log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
