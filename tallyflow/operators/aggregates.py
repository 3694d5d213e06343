"""Aggregations by batch, partition and group."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import DataType

from tallyflow.operators.python_rows import Rows, map_groups, map_partitions
from tallyflow.operators.shapes import TypeConverter

# A task flushes its partial aggregates once it holds this many keys, which bounds its memory use.
MAX_OPEN_KEYS = 100_000

# Approximate number of dimension values packed into one array.
PAGE_VALUES = 1_000


def total(value: str | Column) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def count_and_total(value: str) -> list[Column]:
    """Return aggregates for the row `count` and the `sum` of `value`. A single `agg` computes both in one pass."""
    return [count("*").alias("count"), total(value).alias("sum")]


def sum_per_partition(
    df: DataFrame, batch: str, partition: str, num_partitions: int, value: str
) -> DataFrame:
    """Return the `sum` of `value` per batch and partition, including empty partitions below `num_partitions`."""
    sums_df = df.groupBy(batch, partition).agg(total(value).alias("sum"))
    partition_ids = explode(sequence(lit(0), lit(num_partitions - 1))).alias(partition)
    zeros_df = (
        sums_df.select(batch)
        .distinct()
        .select(batch, partition_ids, lit(0).alias("sum"))
    )
    return (
        sums_df.unionByName(zeros_df)
        .groupBy(batch, partition)
        .agg(F.sum("sum").alias("sum"))
    )


def build_group_grid(df: DataFrame, outer_col: str, inner_col: str) -> DataFrame:
    """Return the Cartesian product of the distinct `outer_col` and `inner_col` values, for reports without gaps.

    The inner values are collected into pages of bounded size, usually just one. Each outer value is joined to every
    page by page number, and the pages are then exploded.
    """
    inner_df = df.select(inner_col).distinct()
    num_pages = max(1, math.ceil(inner_df.count() / PAGE_VALUES))
    pages_df = inner_df.groupBy(
        pmod(F.hash(inner_col), lit(num_pages)).alias("_page")
    ).agg(collect_list(struct(inner_col)).alias("_values"))
    outer_df = (
        df.select(outer_col)
        .distinct()
        .withColumn("_page", explode(sequence(lit(0), lit(num_pages - 1))))
    )
    return outer_df.join(pages_df, "_page").select(outer_col, inline("_values"))


@dataclass(frozen=True)
class Combiner:
    """A user-defined aggregate that supports partial aggregation.

    Attributes:
        value: The input expression, evaluated for each row. Its type is also the result type.
        combine: Merges two values. Must be associative and commutative.
        zero: The identity element of `combine`, and the result for an empty group.
    """

    value: Column
    combine: Callable[[Any, Any], Any]
    zero: Any

    def shape(self, value_type: DataType) -> TypeConverter:
        """Return a converter that uses the same container types as `zero`, defaulting to dicts for structs."""
        return TypeConverter.of(value_type, self.zero, structs_as=dict)


def combine_groups(
    df: DataFrame,
    keys: Sequence[str],
    combiner: Combiner,
    name: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each group with a user-defined combiner. Keys in `groups` are included even if they have no rows.

    A map-side combine runs first, so each task shuffles one value per group regardless of the group's size.
    """
    values_df = df.select(*keys, combiner.value.alias(name))
    combine = combiner.combine
    zero = combiner.zero
    converter = combiner.shape(values_df.schema[name].dataType)

    def combine_partition(partition: Rows) -> Rows:
        partials: dict[tuple, Any] = {}
        for row in partition:
            key, value = row[:-1], converter.from_spark(row[-1])
            partials[key] = combine(partials[key], value) if key in partials else value
            if len(partials) >= MAX_OPEN_KEYS:
                yield from (
                    (*key, converter.to_spark(value)) for key, value in partials.items()
                )
                partials.clear()
        yield from (
            (*key, converter.to_spark(value)) for key, value in partials.items()
        )

    def merge_partials(group: Rows) -> Rows:
        values = (
            converter.from_spark(value) for value, is_partial in group if is_partial
        )
        yield (converter.to_spark(reduce(combine, values, next(values, zero))),)

    partials_df = map_partitions(
        values_df, combine_partition, values_df.schema
    ).withColumn("_is_partial", lit(True))
    if groups is not None:
        partials_df = partials_df.unionByName(
            groups.select(*keys), allowMissingColumns=True
        )
    return map_groups(
        partials_df,
        keys,
        [],
        [name, "_is_partial"],
        merge_partials,
        values_df.select(name).schema,
    )
