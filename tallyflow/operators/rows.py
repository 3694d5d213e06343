"""Row-level transformations for batch and streaming DataFrames: project, filter, expand, route, merge and tag."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyflow.schemas import require_fields, require_new_fields
from tallyflow.session import shuffle_partitions

DEFAULT_STREAM = "default"

# Long ranges are split into chunks of each size in turn, so no row ever holds a large array.
_CHUNK_SIZES = (1 << 28, 1 << 14)


def project(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only `fields`, in the given order."""
    require_fields(df, fields)
    return df.select(*fields)


def filter_by_fields(
    df: DataFrame, fields: Sequence[str], predicate: Callable[..., Column]
) -> DataFrame:
    """Keep the rows that satisfy `predicate`, which receives `fields` as columns in the given order."""
    require_fields(df, fields)
    return df.filter(predicate(*map(F.col, fields)))


def drop_nulls(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of `fields` is null. Unlike `dropna`, this keeps NaN."""
    return filter_by_fields(
        df,
        fields,
        lambda *cols: reduce(operator.and_, (col.isNotNull() for col in cols)),
    )


def flat_map_append(
    df: DataFrame,
    fields: Sequence[str],
    func: Callable[..., Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return one row per result of `func`, appended to the input columns. Rows with no results are dropped.

    `func` receives `fields` as columns and returns an array of values for one output column, or of structs for several.
    """
    require_fields(df, fields)
    require_new_fields(df.columns, output_cols)
    return df.select("*", _unnest(func(*map(F.col, fields)), output_cols))


def flat_map(df: DataFrame, results: Column, output_cols: Sequence[str]) -> DataFrame:
    """Explode `results` like `flat_map_append`, but drop the input columns."""
    return df.select(_unnest(results, output_cols))


def _unnest(results: Column, output_cols: Sequence[str]) -> Column:
    return (explode(results) if len(output_cols) == 1 else inline(results)).alias(
        *output_cols
    )


def expand_range(df: DataFrame, length_col: str, index_col: str) -> DataFrame:
    """Repeat each row for `index_col` = 0 to `length_col` - 1. A null, zero or negative length produces no rows.

    Short ranges are exploded without a shuffle. Long ranges are split into chunks and repartitioned across all tasks,
    so a single input row can produce a large share of the output without causing skew.
    """
    length = F.col(length_col)
    start = F.col(index_col)
    index_type = df.schema[length_col].dataType
    num_partitions = shuffle_partitions(df.sparkSession)
    short_ranges = df.filter(length.between(1, _CHUNK_SIZES[-1]))
    chunks = df.filter(length > _CHUNK_SIZES[-1]).withColumn(
        index_col, lit(0).cast("bigint")
    )
    last_index = length.cast("bigint") - 1
    for chunk_size in _CHUNK_SIZES:
        chunks = chunks.withColumn(
            index_col, explode(sequence(start, last_index, lit(chunk_size)))
        ).repartition(num_partitions)
        last_index = least(start + chunk_size, length) - 1
    exploded_chunks = chunks.withColumn(
        index_col, explode(sequence(start, last_index))
    ).withColumn(index_col, start.cast(index_type))
    return short_ranges.withColumn(
        index_col, explode(sequence(lit(0).cast(index_type), length - 1))
    ).union(exploded_chunks)


def route(
    df: DataFrame, *rules: tuple[Column, Column | str], default: str = DEFAULT_STREAM
) -> DataFrame:
    """Prepend a `stream_id` column set by the first matching (condition, stream) rule, or `default` if none match."""
    stream_id = coalesce(
        *(when(condition, stream) for condition, stream in rules), lit(default)
    )
    return df.select(stream_id.alias("stream_id"), "*")


def merge(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all inputs by column position, keeping the first input's column names."""
    for other in others:
        if len(other.columns) != len(first.columns):
            raise ValueError(
                f"cannot merge the fields {other.columns} into {first.columns}"
            )
    return reduce(DataFrame.union, others, first)


def with_provenance(
    df: DataFrame, component: str, id_field: str, stream_id: str = DEFAULT_STREAM
) -> DataFrame:
    """Add provenance columns, including the source file and row index. `df` must come directly from a file scan."""
    return df.withColumns(
        {
            "component": lit(component),
            "stream_id": lit(stream_id),
            "message_id": F.col(id_field),
            "source_file": F.col("_metadata.file_path"),
            "row_in_file": F.col("_metadata.row_index"),
            "task_id": spark_partition_id(),
        }
    )
