"""Statistics and key validation for incoming rows that have been written but not yet committed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tarnhouse.errors import DuplicateKeyError
from tarnhouse.functions.logic import all_of, named
from tarnhouse.functions.numbers import total
from tarnhouse.operators.columns import columns_of_type
from tarnhouse.operators.dedup import duplicate_keys
from tarnhouse.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes


class Batch:
    """A batch of written ``rows``. All statistics are computed in a single pass on first access."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str] = (), watermark: str | None = None
    ):
        self.rows, self.keys = rows, keys
        self._newest = F.max(named(watermark)) if watermark else lit(None).cast("int")
        self._numeric_keys = [
            name for name in columns_of_type(rows, IntegralType) if name in keys
        ]

    @cached_property
    def _figures(self) -> Row:
        # Group string keys by their hash so that task memory does not depend on key length.
        string_keys = [
            name for name in columns_of_type(self.rows, StringType) if name in self.keys
        ]
        hashed_keys = [xxhash64(*map(named, string_keys))] if string_keys else []
        group_keys = [
            *(named(name) for name in self.keys if name not in string_keys),
            *hashed_keys,
        ]
        row_count = col("_copies")
        key_ranges = (
            struct(
                F.min(key).cast("long"), F.max(key).cast("long"), bool_or(key.isNull())
            ).alias(f"range_{index}")
            for index, key in enumerate(map(named, self._numeric_keys))
        )
        key_stats_df = self.rows.groupBy(*group_keys).agg(
            count("*").alias("_copies"),
            self._newest.alias("_newest"),
            F.sum(estimate_row_bytes(self.keys)).alias("_key_bytes"),
        )
        return key_stats_df.agg(
            total(row_count).alias("size"),
            F.max("_newest").alias("watermark"),
            count_if(row_count > 1).alias("suspects"),
            total("_key_bytes").alias("key_bytes"),
            *key_ranges,
        ).first()

    @property
    def size(self) -> int:
        """The number of rows."""
        return self._figures["size"]

    @property
    def watermark(self) -> Any:
        """The batch's maximum value of the watermark column, if the table has one."""
        return self._figures["watermark"]

    def require_unique(self, target_name: str) -> None:
        """Raise ``DuplicateKeyError`` on duplicate keys, reporting the most frequent one. Null keys compare equal."""
        if not self.keys or not self._figures["suspects"]:
            return
        duplicates = duplicate_keys(self.rows, self.keys)
        if duplicate_count := duplicates.count():
            example = duplicates.orderBy(desc("copies")).first().asDict()
            raise DuplicateKeyError(
                f"Repeated keys in the rows for {target_name}: {duplicate_count}, such as {example}."
            )

    def key_rows(self) -> DataFrame:
        """Return the key columns, with a broadcast hint if they are small enough, to avoid shuffling the target table."""
        keys_df = self.rows.select(*map(named, self.keys))
        return broadcast(keys_df) if self.has_few_keys else keys_df

    @property
    def has_few_keys(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return self._figures["key_bytes"] <= MAX_BROADCAST_BYTES

    def in_key_range(self) -> Column:
        """Build a file-skipping predicate that matches rows whose integer keys are within the batch's min/max range."""

        def is_in_range(
            key: Column, min_value: int | None, max_value: int | None, has_null: bool
        ) -> Column:
            return key.between(min_value, max_value) | (
                key.isNull() & lit(bool(has_null))
            )

        indexed_keys = enumerate(map(named, self._numeric_keys))
        return all_of(
            is_in_range(key, *self._figures[f"range_{index}"])
            for index, key in indexed_keys
        )
