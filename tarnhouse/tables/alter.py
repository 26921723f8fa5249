"""Schema and partitioning changes for existing tables.

A change is an idempotent DataFrame transformation that returns its input if it has already been applied.
``alter_table`` applies any number of changes in a single rewrite, and skips the rewrite if all are no-ops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tarnhouse.errors import SchemaError
from tarnhouse.functions.logic import named
from tarnhouse.operators.cleaning import fill_nulls
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.schemas import converted
from tarnhouse.tables.table import Table

Change = Callable[[DataFrame], DataFrame]


def alter_table(
    table: Table, changes: Iterable[Change] = (), partition_by: Names | None = None
) -> bool:
    """Apply changes and new partition columns; tell whether the table had to be rewritten."""
    base_version = table.current()
    original_df = altered_df = table.read(base_version.number)
    for change in changes:
        altered_df = change(altered_df)
    partition_columns = base_version.files.partition_by
    new_partition_columns = (
        partition_columns
        if partition_by is None
        else tuple(parse_column_names(partition_by))
    )
    if altered_df is original_df and new_partition_columns == partition_columns:
        return False
    table.overwrite(
        altered_df,
        partition_by=new_partition_columns,
        operation="alter",
        base=base_version,
    )
    return True


def clone_table(source: Table, target: Table) -> Table:
    """Copy the data and partitioning of ``source`` to ``target``, unless ``target`` already exists."""
    if not target.exists():
        target.overwrite(
            source.read(),
            partition_by=source.current().files.partition_by,
            operation="clone",
        )
    return target


def add_column(
    name: str, data_type: str, default: Any = None, after: str | None = None
) -> Change:
    """Add a column set to ``default`` for existing rows, placed after the column ``after`` or at the end."""

    def apply_change(df: DataFrame) -> DataFrame:
        if name in df.columns:
            return df
        columns = [named(column) for column in df.columns]
        position = len(columns) if after is None else df.columns.index(after) + 1
        columns.insert(position, lit(default).cast(data_type).alias(name))
        return df.select(*columns)

    return apply_change


def backfill(name: str, value: Any) -> Change:
    """Fill nulls in a column with ``value``."""
    return lambda df: (
        df
        if df.filter(named(name).isNull()).isEmpty()
        else fill_nulls(df, {name: value})
    )


def rename_column(old_name: str, new_name: str) -> Change:
    """Rename a column."""

    def apply_change(df: DataFrame) -> DataFrame:
        if (old_name in df.columns) == (new_name in df.columns):
            raise SchemaError(
                f"Renaming needs exactly one of the columns {old_name} and {new_name}."
            )
        return (
            df.withColumnRenamed(old_name, new_name) if old_name in df.columns else df
        )

    return apply_change


def retype_column(name: str, data_type: str) -> Change:
    """Cast a column to a new type; values that cannot be cast become null."""

    def apply_change(df: DataFrame) -> DataFrame:
        if df.schema[name].dataType == DataType.fromDDL(data_type):
            return df
        return df.withColumn(name, converted(df, name, data_type))

    return apply_change


def drop_columns(names: Names) -> Change:
    """Drop the given columns."""
    columns_to_drop = parse_column_names(names)
    return lambda df: (
        df.drop(*columns_to_drop) if set(columns_to_drop) & set(df.columns) else df
    )


def select_columns(names: Names) -> Change:
    """Keep only the given columns."""
    columns_to_keep = parse_column_names(names)
    return lambda df: drop_columns(
        name for name in df.columns if name not in columns_to_keep
    )(df)
