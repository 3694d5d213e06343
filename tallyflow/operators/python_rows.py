"""Operators that apply user-defined Python functions to rows.

Rows are transferred as Arrow batches and exposed as an iterator of tuples, so a task holds one batch in memory at a
time, regardless of partition or group size. Prefer native column expressions where possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, repeat
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.schemas import Schema, as_struct, require_fields, require_new_fields
from tallyflow.session import shuffle_partitions

_BATCH_ROWS = 10_000

Rows = Iterator[tuple]


def _batch_to_tuples(batch: pa.RecordBatch) -> Rows:
    return zip(*(column.to_pylist() for column in batch.columns))


def _extract_column(rows: Sequence[tuple], index: int) -> list:
    return list(map(itemgetter(index), rows))


def _to_arrow_arrays(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    if set(map(len, rows)) != {len(schema)}:
        raise ValueError(
            f"every result must be a tuple of the declared fields {schema.names}"
        )
    return [
        pa.array(_extract_column(rows, index), field.type)
        for index, field in enumerate(schema)
    ]


def map_partitions(
    df: DataFrame, transform: Callable[[Rows], Iterable[tuple]], output_schema: Schema
) -> DataFrame:
    """Apply `transform` to the rows of each partition and return the rows it yields."""
    schema = as_struct(output_schema).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            transform(chain.from_iterable(map(_batch_to_tuples, batches))), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(chunk, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str],
    transform: Callable[[Rows], Iterable[tuple]],
    output_schema: Schema,
) -> DataFrame:
    """Stream each group's `fields` through `transform`, sorted by `order_by`, and prepend the keys to each result.

    Unlike `applyInPandas`, this never loads a whole group into memory: Spark sorts the partition, spilling if needed.
    """
    if not keys:
        raise ValueError("groups need at least one key field")
    num_keys = len(keys)

    def process_partition(partition: Rows) -> Rows:
        for key, group in groupby(partition, key=lambda row: row[:num_keys]):
            for result in transform(row[num_keys:] for row in group):
                yield *key, *result

    sorted_df = df.repartition(
        shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order_by)
    positional_df = sorted_df.select(*keys, *fields).toDF(
        *(f"_{index}" for index in range(num_keys + len(fields)))
    )
    return map_partitions(
        positional_df,
        process_partition,
        StructType([*df.select(*keys).schema, *as_struct(output_schema)]),
    )


@dataclass(frozen=True)
class RowFunction:
    """A user-defined function that maps one row to zero or more results.

    Attributes:
        inputs: The columns passed to `apply`, in order.
        output: The schema of each result.
        apply: Called as `apply(context, *inputs)`; returns the results as tuples.
        setup: Called before a partition's first row; returns the context, such as a connection.
        cleanup: Called with the context after the partition's last row, or after an error.
    """

    inputs: Sequence[str]
    output: Schema
    apply: Callable[..., Iterable[tuple]]
    setup: Callable[[], Any] = lambda: None
    cleanup: Callable[[Any], None] = lambda context: None


def apply_row_function(
    df: DataFrame, function: RowFunction, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per result of `function`, appended to the input columns. Rows with no results are dropped.

    Catalyst cannot prune columns through Python, so list the input columns needed downstream in `keep`.
    """
    passthrough_cols = list(df.columns if keep is None else keep)
    input_cols = list(function.inputs)
    require_fields(df, [*passthrough_cols, *input_cols])
    output_schema = as_struct(function.output)
    require_new_fields(passthrough_cols, output_schema.names)
    arrow_output_schema = to_arrow_schema(output_schema)
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *output_schema]
    ).toNullable()

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = function.setup()
        try:
            for batch in batches:
                results = chain.from_iterable(
                    zip(repeat(row_index), function.apply(context, *values))
                    for row_index, values in enumerate(
                        _batch_to_tuples(batch.select(input_cols))
                    )
                )
                for chunk in batched(results, _BATCH_ROWS):
                    source_rows = batch.select(passthrough_cols).take(
                        _extract_column(chunk, 0)
                    )
                    columns = [
                        *source_rows.columns,
                        *_to_arrow_arrays(
                            _extract_column(chunk, 1), arrow_output_schema
                        ),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        finally:
            function.cleanup(context)

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        process_batches, schema
    )
