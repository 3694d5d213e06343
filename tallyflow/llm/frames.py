"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, make_valid_utf8, xxhash64

from tallyflow.operators.sizing import fits_broadcast
from tallyflow.session import defaults, create_scratch_dir

# Join key for documents in intermediate results. The hash distinguishes rows with null or duplicate ids.
KEY = ("row_hash", "id")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back. Its shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in `excluded`, compared case-insensitively."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def to_valid_utf8(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


class Corpus:
    """Wraps the input documents under internal column names to avoid collisions with an operator's own columns.

    In `rows`, the id column is renamed to `id`, and each column passed by keyword, such as `text`, to that keyword.
    `restore` reverts to the original column names.
    """

    def __init__(self, docs: DataFrame, id_col: str, **role_cols: str):
        aliases = {id_col: "id"} | {name: role for role, name in role_cols.items()}
        if missing := aliases.keys() - set(docs.columns):
            raise ValueError(f"the documents lack the columns {sorted(missing)}")
        self._private = {
            name: aliases.get(name, f"other_{i}") for i, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._private.values())
        hashable_cols = [
            name
            for name, dtype in self.rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        self.row_hash = xxhash64(*hashable_cols, *map(isnull, hashable_cols))

    def with_rows(self, df: DataFrame) -> Corpus:
        """Return a copy of the corpus restricted to `df`, a subset of `rows`."""
        subset = copy(self)
        subset.rows = df
        return subset

    def texts(self) -> DataFrame:
        """Select the `KEY` columns and `text`, replacing null text with an empty string."""
        text = coalesce(col("text").cast("string"), lit(""))
        return self.rows.select(
            self.row_hash.alias("row_hash"),
            col("id").cast("bigint"),
            text.alias("text"),
        )

    def joined(self, *result_dfs: DataFrame) -> DataFrame:
        """Left-join `rows` to each of `result_dfs`, which must have at most one row per `KEY`.

        The texts are never sorted, and are shuffled at most once per query: the join condition references every
        column, so all consumers of the result reuse the same exchange.
        """
        df = self.rows
        for result_df in result_dfs:
            right_df = result_df.withColumnRenamed("id", "found_id")
            right_df = right_df.hint(
                "broadcast" if fits_broadcast(result_df) else "shuffle_hash"
            )
            join_condition = (self.row_hash == col("row_hash")) & col("id").eqNullSafe(
                col("found_id")
            )
            df = df.join(right_df, join_condition, "left").drop("row_hash", "found_id")
        return df

    def restore(self, df: DataFrame, **result_cols: Column) -> DataFrame:
        """Restore the original columns of a DataFrame derived from `rows`, and append `result_cols`."""
        original_cols = [
            col(self._private[name]).alias(name)
            for name in exclude_names(self._private, result_cols)
        ]
        return df.select(
            *original_cols,
            *(column.alias(name) for name, column in result_cols.items()),
        )
