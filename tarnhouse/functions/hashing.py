"""Deterministic surrogate keys that any job can compute without a lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha2, when

from tarnhouse.functions.logic import ColumnOrName, any_of, as_column

# Key of the unknown member, referenced by facts whose dimension row can't be identified.
UNKNOWN_KEY = "0"


def hash_key(*key_columns: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the columns concatenated with ``||``, or ``UNKNOWN_KEY`` if any is null."""
    columns = [as_column(column) for column in key_columns]
    digest = sha2(concat_ws("||", *(column.cast("string") for column in columns)), 256)
    return when(any_of(column.isNull() for column in columns), UNKNOWN_KEY).otherwise(
        digest
    )
