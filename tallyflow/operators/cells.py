"""Wide-column tables, stored as one row per cell: (row_key, family, qualifier, cell_version, cell_bytes)."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, IntegralType, StructField

from tallyflow.functions.codecs import decode_int64, encode_int64, encode_utf8, is_int64
from tallyflow.functions.text import has_text
from tallyflow.operators.joins import join_state, skew_join
from tallyflow.operators.ordering import id_block, running_max
from tallyflow.operators.ranking import latest_per_key
from tallyflow.schemas import require_fields

CELL_KEY = ("row_key", "family", "qualifier")


def split_column(column: str) -> tuple[str, str]:
    """Split a "family:qualifier" column name into its family and qualifier."""
    family, separator, qualifier = column.partition(":")
    if not separator:
        raise ValueError(f"a column is named family:qualifier, not {column!r}")
    return family, qualifier


def in_columns(columns: Sequence[str]) -> Column:
    """Build a predicate matching cells in any of `columns`, each a "family:qualifier" or an entire "family"."""

    def matches_column(column: str) -> Column:
        if ":" not in column:
            return col("family") == column
        family, qualifier = split_column(column)
        return (col("family") == family) & (col("qualifier") == qualifier)

    return reduce(operator.or_, map(matches_column, columns), lit(False))


def get_latest_cells(
    cells: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each cell, optionally restricted to `columns`."""
    return latest_per_key(
        cells if columns is None else cells.filter(in_columns(columns)),
        CELL_KEY,
        ["cell_version"],
    )


def decode_cells(cells: DataFrame) -> DataFrame:
    """Decode cells into `column_name`, `width` and an int64 `column_value`, which is null unless the width is 8 bytes."""
    return cells.select(
        "row_key",
        "family",
        col("qualifier").alias("column_name"),
        "cell_version",
        octet_length("cell_bytes").alias("width"),
        decode_int64(col("cell_bytes")).alias("column_value"),
    )


def get_numeric_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (row_key, column_name, column_value) for the cells in `columns` whose latest version is an int64."""
    numeric_df = get_latest_cells(cells, columns).filter(is_int64(col("cell_bytes")))
    return decode_cells(numeric_df).select("row_key", "column_name", "column_value")


def look_up_cells(df: DataFrame, key: str, cells: DataFrame) -> DataFrame:
    """Inner-join `df` to `cells` on `key` = `row_key`, appending the cell columns with one row per matching cell."""
    cell_columns = [name for name in cells.columns if name != "row_key"]
    return skew_join(df, cells.withColumnRenamed("row_key", key), [key]).select(
        *df.columns, *cell_columns
    )


def _encode(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return encode_int64(value)
    return value if isinstance(field.dataType, BinaryType) else encode_utf8(value)


def get_last_written_cells(
    df: DataFrame,
    row_key: str,
    family: str,
    fields: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the last non-null value of each of `fields` per row key as a cell, with its source row's `order_by` columns.

    Integers are encoded as 8 bytes, binary values are unchanged and all other types are encoded as text. Rows without
    a row key are skipped. Aggregation runs first, so only the last write is encoded.
    """
    require_fields(df, [row_key, *fields, *order_by])
    key = col(row_key).cast("string")

    def get_last_write(name: str) -> Column:
        return F.max(
            when(col(name).isNotNull(), struct(*order_by, col(name).alias("_value")))
        )

    def build_cell(name: str) -> Column:
        last_write = col(f"_last_{name}")
        value = _encode(last_write["_value"], df.schema[name])
        return struct(
            lit(name).alias("qualifier"),
            value.alias("cell_bytes"),
            *(last_write[c].alias(c) for c in order_by),
        )

    return (
        df.filter(has_text(key))
        .groupBy(key.alias("row_key"))
        .agg(*(get_last_write(name).alias(f"_last_{name}") for name in fields))
        .select(
            "row_key",
            lit(family).alias("family"),
            inline(array(*map(build_cell, fields))),
        )
        .filter(col("cell_bytes").isNotNull())
    )


def is_writable() -> Column:
    """Check whether a (word, amount) pair can be stored: a cell needs both a row key and a value."""
    return has_text(col("word")) & col("amount").isNotNull()


def cells_after_each_delivery(
    deltas: DataFrame, initial_cells: DataFrame, many_batches: bool = True
) -> DataFrame:
    """Return the cell value of each word in each delivery, after that delivery writes its amounts in `delta_id` order.

    `initial_cells` holds (word, cell_bytes) before the first delivery. The result is (word, txid, attempt, cell_bytes,
    written), where `written` indicates whether that delivery wrote the cell. Words without a cell are omitted. Set
    `many_batches` to False when each word has too few deliveries to need splitting into segments.
    """
    order_by = ["txid", "attempt"]
    is_written = col("amount").isNotNull()
    last_amount = max_by("amount", when(is_writable(), col("delta_id"))).alias("amount")
    deliveries_df = (
        deltas.filter(col("word").isNotNull())
        .groupBy("word", *order_by)
        .agg(last_amount)
    )
    segment = id_block("txid") if many_batches else None
    writes_df = running_max(
        deliveries_df,
        ["word"],
        order_by,
        segment,
        when(is_written, struct(*order_by, "amount")),
        "newest",
    )
    current_bytes = coalesce(encode_int64(col("newest.amount")), col("cell_bytes"))
    return (
        join_state(writes_df, initial_cells, ["word"], many_batches)
        .select(
            "word",
            *order_by,
            current_bytes.alias("cell_bytes"),
            is_written.alias("written"),
        )
        .filter(col("cell_bytes").isNotNull())
    )
