"""Rename, reorder and align columns. Each operator adds a single projection to the plan.

Column roles follow a naming convention: keys end in ``_key``, internal columns start with an underscore, and
all others are data columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DataType

from tarnhouse.functions.logic import named
from tarnhouse.functions.text import NON_IDENTIFIER_PATTERN

Names = str | Iterable[str]


def parse_column_names(names: Names) -> list[str]:
    """Return a list of column names from an iterable or a comma-separated string."""
    return (
        [name.strip() for name in names.split(",")]
        if isinstance(names, str)
        else list(names)
    )


def is_key(name: str) -> bool:
    """Return whether a column holds a surrogate key."""
    return name.endswith("_key")


def is_internal(name: str) -> bool:
    """Return whether a column holds internal lakehouse metadata."""
    return name.startswith("_") and not is_key(name)


def columns_of_type(rows: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the top-level columns with the given types."""
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]


def map_columns(
    rows: DataFrame, columns: Names, func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each listed column with the result of applying ``func`` to it."""
    return rows.withColumns(
        {name: func(named(name)) for name in parse_column_names(columns)}
    )


def rename_columns(rows: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename all columns except internal ones."""
    return rows.toDF(
        *(name if is_internal(name) else rename(name) for name in rows.columns)
    )


def safe_name(name: str) -> str:
    """Sanitise a column name, keeping only ASCII letters, digits and underscores."""
    return re.sub(NON_IDENTIFIER_PATTERN, "", name)


def to_snake_case(name: str) -> str:
    """Convert ``salesRepId`` to ``sales_rep_id``, stripping the ``__c`` suffix of CRM custom fields."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.removesuffix("__c")).lower()


def upper_snake_case(name: str) -> str:
    """Convert ``salesRepId`` to ``SALES_REP_ID``."""
    return to_snake_case(name).upper()


def _combine_duplicate_columns(
    rows: DataFrame, combine: Callable[..., Column]
) -> DataFrame:
    """Combine columns whose names match case-insensitively. The names are ambiguous, so select them by position."""
    canonical_names: dict[str, str] = {}
    columns_by_name: dict[str, list[Column]] = {}
    for index, name in enumerate(rows.columns):
        columns_by_name.setdefault(
            canonical_names.setdefault(name.lower(), name), []
        ).append(col(f"_{index}"))
    indexed_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    return indexed_df.select(
        *(combine(*columns).alias(name) for name, columns in columns_by_name.items())
    )


def drop_duplicate_columns(rows: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, such as after a join, keeping the first occurrence."""
    return _combine_duplicate_columns(rows, lambda first, *others: first)


def merge_case_variants(rows: DataFrame) -> DataFrame:
    """Coalesce columns whose names differ only in case, taking the first non-null value."""
    return _combine_duplicate_columns(rows, coalesce)


def reorder_columns(rows: DataFrame) -> DataFrame:
    """Put key columns first, then internal columns sorted by name, then data columns."""
    key_columns = [name for name in rows.columns if is_key(name)]
    internal_columns = sorted(name for name in rows.columns if is_internal(name))
    data_columns = [
        name
        for name in rows.columns
        if name not in key_columns and name not in internal_columns
    ]
    return rows.select(*map(named, key_columns + internal_columns + data_columns))


def drop_internal(rows: DataFrame) -> DataFrame:
    """Drop internal metadata columns."""
    return rows.drop(*filter(is_internal, rows.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def transform_if(
    rows: DataFrame, wanted: bool, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an optional step within a chain of ``DataFrame.transform`` calls."""
    return step(rows) if wanted else rows
