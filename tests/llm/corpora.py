"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sá", "vor", "ni", "ße", "pel", "do", "ух"]

# Column names that the operators use internally or in their output, plus one that needs quoting.
CONFLICTING_NAMES = [
    "id",
    "row_hash",
    "found_id",
    "other_0",
    "value",
    "spans",
    "Score",
    "shard",
    "rank",
    "odd.name",
]


def make_line(seed: int, num_words: int) -> str:
    """Generate a line of synthetic words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_paragraphs(seed: int, num_lines: int, words_per_line: int = 8) -> str:
    return "\n".join(
        make_line(seed * 100_000 + i, words_per_line) for i in range(num_lines)
    )


def edge_case_docs() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts; null, duplicate and extreme ids; duplicate rows."""
    return [
        (-(2**63), None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "ONE"),
        (-5, "Ünï côde 字 🙂\x00\x1c end\n"),
        (-6, make_paragraphs(901, 3000)),
        (-7, "a" * 30_000),
        (-8, make_paragraphs(902, 9)),
        (-8, make_paragraphs(902, 9)),
        (-8, make_paragraphs(903, 9)),
        (None, make_paragraphs(903, 9)),
        (None, make_paragraphs(904, 9)),
        (None, None),
        (2**63 - 1, make_paragraphs(904, 9)),
    ]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_stored_docs(data_dir: str) -> list[tuple]:
    return sorted(read_stored_rows(data_dir, "documents", "doc_id", "text"))


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def docs_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in CONFLICTING_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("key"), lit(1))})


def assert_columns_pass_through(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged, except those in `replaced`."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    names = [name for name in CONFLICTING_NAMES if name not in replaced]
    values = (
        result.select(*(f"`{name}`" for name in names), "tags.key").distinct().collect()
    )
    assert values == [(*names, 1)]
