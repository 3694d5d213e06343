"""Utilities for processing Arrow batches within a task, in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.frames import named, exclude_names
from tallyflow.schemas import Schema, as_struct

CHUNK_BYTES = 2 << 20

BatchFunction = Callable[..., Sequence]


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always flagged."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end index of the last run."""
    return np.append(np.flatnonzero(flag_run_starts(*columns)), len(columns[0]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment lengths, return each element's segment index and its position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids), dtype=np.int32)
        - lengths_to_offsets(lengths).astype(np.int32)[segment_ids],
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a text or list column has at most `chunk_bytes` bytes per chunk, plus one row."""
    for batch in batches:
        values = batch.column(column)
        is_list = pa.types.is_list(values.type)
        lengths = (
            pc.list_value_length(values)
            if is_list
            else pc.binary_length(values.cast(pa.large_binary()))
        )
        byte_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] * (
            8 if is_list else 1
        )
        for start, end in pairwise(find_run_bounds(byte_offsets // chunk_bytes)):
            yield batch.slice(start, end - start)


def coalesce_tables(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of at least `min_rows` rows. The last one may be smaller."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += table.num_rows
        if row_count >= min_rows:
            yield pa.concat_tables(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    chunk_bytes: int,
    uneven: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer `keys` into chunks of about `chunk_bytes` bytes without splitting a group.

    Rows are assumed to be the same size, apart from the variable-length binary column named by `uneven`.
    """
    buffer: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*buffer, input_batch])
        if not batch.num_rows:
            continue
        group_starts = find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        fixed_width_batch = batch.drop_columns(uneven) if uneven else batch
        byte_offsets = group_starts * (fixed_width_batch.nbytes // batch.num_rows)
        if uneven:
            byte_offsets += lengths_to_offsets(
                pc.binary_length(batch[uneven]).to_numpy()
            )[group_starts]
        chunk_starts = group_starts[flag_run_starts(byte_offsets // chunk_bytes)]
        for start, end in pairwise(chunk_starts):
            yield batch.slice(start, end - start)
        buffer = [batch.slice(chunk_starts[-1])]
    yield from buffer


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    batch_fn_factory: Callable[[], BatchFunction],
    output_schema: Schema,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed in Python from `input_cols`, without a shuffle. The first input is the text column.

    `batch_fn_factory` is called once per task. It returns a function that takes a chunk's inputs as Arrow arrays and
    returns a sequence of values for each column in `output_schema`. `keep` lists the columns of `df` to pass through
    and defaults to all of them.
    """
    computed_schema = as_struct(output_schema).toNullable()
    passthrough_cols = exclude_names(
        df.columns if keep is None else keep, computed_schema.names
    )
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *computed_schema]
    )
    arrow_types = to_arrow_schema(computed_schema).types
    projection = list(map(named, passthrough_cols))
    input_indices = []
    for column in input_cols:
        is_name = isinstance(column, str)
        if is_name and column in passthrough_cols:
            input_indices.append(passthrough_cols.index(column))
        else:
            input_indices.append(len(projection))
            projection.append(named(column) if is_name else column)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for chunk in split_batches(batches, input_indices[0]):
            batch_fn = batch_fn or batch_fn_factory()
            results = batch_fn(*map(chunk.column, input_indices))
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[: len(passthrough_cols)], *arrays], names=schema.names
            )

    # Use positional aliases because `mapInArrow` cannot handle column names that need quoting.
    return df.select(
        *(column.alias(f"_{index}") for index, column in enumerate(projection))
    ).mapInArrow(process_partition, schema)
