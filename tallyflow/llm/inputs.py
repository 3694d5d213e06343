"""Readers for the tables and files used by the built-in corpus queries."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyflow.llm.bpe import Vocabulary
from tallyflow.operators.sizing import spread
from tallyflow.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, text) for all documents, partitioned to use every core."""
    return spread(read(spark, data_dir, "documents")).select("doc_id", "text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id`, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the public byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
