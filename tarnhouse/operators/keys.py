"""Surrogate keys, declared once per entity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tarnhouse.functions.hashing import UNKNOWN_KEY, hash_key
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.stamps import SOURCE


@dataclass(frozen=True)
class EntityKeys:
    """An entity's surrogate key and foreign keys.

    Each key is a hash of its natural key columns followed by the ``source`` column, because IDs are not
    unique across source systems.
    """

    key: str
    natural_key: Names
    foreign: Mapping[str, Names] = field(default_factory=dict)
    source: str = SOURCE

    def attach(self, df: DataFrame) -> DataFrame:
        """Add all key columns. Drop rows with a null natural key, which would collide with the unknown member."""
        natural_keys = {self.key: self.natural_key, **self.foreign}
        key_exprs = {
            name: hash_key(*parse_column_names(cols), self.source)
            for name, cols in natural_keys.items()
        }
        return drop_null_rows(df, self.natural_key).withColumns(key_exprs)


def lookup_foreign_key(
    fact_df: DataFrame, dim_df: DataFrame, on: Names, key: str
) -> DataFrame:
    """Look up a foreign key in a dimension with one row per join key. Unmatched facts get the unknown key."""
    joined_df = lookup(
        fact_df.drop(key), dim_df.select(*parse_column_names(on), key), on
    )
    return joined_df.withColumn(key, coalesce(key, lit(UNKNOWN_KEY)))
