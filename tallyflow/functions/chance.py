"""Deterministic pseudo-random values from a seeded hash of row keys, so task retries produce the same results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_RESOLUTION = 10**12


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return xxhash64(
        *(
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def seeded_randint(upper_bound: int, seed: int, *key_cols: str | Column) -> Column:
    """Return an integer in [0, `upper_bound`), uniformly distributed and independent across keys."""
    return pmod(xxhash64(lit(seed).cast("bigint"), *key_cols), lit(upper_bound))


def is_sampled(rate: float, seed: int, *key_cols: str | Column) -> Column:
    """Return true with probability `rate`."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a sampling rate lies between 0 and 1, not {rate}")
    return seeded_randint(_RESOLUTION, seed, *key_cols) < int(rate * _RESOLUTION)
