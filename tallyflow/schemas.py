"""Schema parsing and validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return `schema` as a `StructType`, parsing DDL strings such as `"word string, count bigint"`."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it can be optimized away."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(ArrayType(as_struct(schema)))))
        .limit(0)
    )


def require_fields(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise `ValueError` if `df` is missing any of `required_cols` (case-sensitive)."""
    existing_cols = df.columns
    missing = [name for name in required_cols if name not in existing_cols]
    if missing:
        raise ValueError(f"unknown fields {missing}; the input has {existing_cols}")


def require_new_fields(existing_cols: Iterable[str], new_cols: Iterable[str]) -> None:
    """Raise `ValueError` if any of `new_cols` is already in `existing_cols`."""
    duplicates = sorted(set(existing_cols) & set(new_cols))
    if duplicates:
        raise ValueError(f"the input already has the fields {duplicates}")
