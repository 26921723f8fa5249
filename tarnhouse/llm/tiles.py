"""Partition buckets of any size into tiles small enough for pairwise comparison within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tarnhouse.operators.joins import lookup

TILE_KEY = ("bucket", "low_block", "high_block")
TILE_SCHEMA = "bucket long, low_block long, high_block long"


def replicate_to_tiles(df: DataFrame, id_column: str, block_weight: int) -> DataFrame:
    """Replicate rows to tiles so each pair with the same ``bucket`` and different ``family`` is compared exactly once.

    A family is a set of rows that need not be compared with each other, such as a known connected component.
    A bucket with a single family produces no tiles, and one whose total ``weight`` fits in a block produces one.
    Other buckets are hash-partitioned into blocks, and each tile is a pair of blocks. The largest family by weight
    gets dedicated blocks that are never paired with each other, so a skewed bucket with many duplicates and few
    other rows has linear rather than quadratic cost.
    """
    family_weights_df = df.groupBy("bucket", "family").agg(
        F.sum("weight").alias("weight")
    )
    total_weight = F.sum("weight")
    largest = F.max(struct("weight", "family"))
    fits_block = total_weight <= block_weight
    layouts_df = family_weights_df.groupBy("bucket").agg(
        count("*").alias("families"),
        largest["family"].alias("main_family"),
        when(fits_block, 0)
        .otherwise(ceil(largest["weight"] / block_weight))
        .alias("main_blocks"),
        when(fits_block, 1)
        .otherwise(ceil((total_weight - largest["weight"]) / block_weight))
        .alias("mixed_blocks"),
    )
    num_mixed = col("mixed_blocks")
    num_main = col("main_blocks")
    id_hash = xxhash64(id_column)
    in_main_block = (num_main > 0) & (col("family") == col("main_family"))
    replicated_df = lookup(
        df, layouts_df.filter(col("families") > 1), "bucket", "inner"
    ).select(
        *df.columns,
        when(in_main_block, num_mixed + pmod(id_hash, num_main))
        .otherwise(pmod(id_hash, num_mixed))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(in_main_block, num_mixed).otherwise(num_mixed + num_main) - 1,
            )
        ).alias("faced"),
    )
    tile_columns = {
        "low_block": least("block", "faced"),
        "high_block": greatest("block", "faced"),
    }
    return replicated_df.withColumns(tile_columns).drop("faced")


def get_comparison_pairs(
    tile: tuple, blocks: np.ndarray, families: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean mask of the pairs to compare in this tile."""
    _, low_block, high_block = tile
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    pair_mask = families[left, None] != families[right]
    return (
        left,
        right,
        pair_mask & (left[:, None] < right) if low_block == high_block else pair_mask,
    )
