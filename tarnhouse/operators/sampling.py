"""Deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tarnhouse.operators.columns import Names, parse_column_names

_HASH_BUCKETS = 2**40


def sample_by_key(
    df: DataFrame, keys: Names, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample keys with the given probability, keeping all rows for each sampled key.

    Sampling uses a seeded hash of the key. Unlike ``DataFrame.sample``, it doesn't depend on partitioning,
    row order or retries, and tables sampled by the same key remain joinable.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    hash_bucket = pmod(xxhash64(lit(seed), *parse_column_names(keys)), _HASH_BUCKETS)
    return df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
