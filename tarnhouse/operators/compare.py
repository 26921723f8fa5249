"""Compare two versions of a dataset. All comparisons are null-safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from tarnhouse.errors import SchemaError
from tarnhouse.functions.logic import named
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.schemas import export_schema


def require_same_schema(left: DataFrame, right: DataFrame) -> None:
    """Raise ``SchemaError`` unless both DataFrames have the same columns and types, in any order."""
    mismatched_fields = export_schema(left).items() ^ export_schema(right).items()
    if mismatched_fields:
        raise SchemaError(f"Only one side has: {sorted(mismatched_fields)}")


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ, with ``left_count`` and ``right_count``.

    A single aggregation covers both directions. The result is empty if and only if the datasets are equal.
    """
    require_same_schema(left, right)
    is_left = col("_on_left")
    union_df = left.withColumn("_on_left", lit(True)).unionByName(
        right.withColumn("_on_left", lit(False))
    )
    return (
        union_df.groupBy(*map(named, left.columns))
        .agg(
            count_if(is_left).alias("left_count"),
            count_if(~is_left).alias("right_count"),
        )
        .filter(col("left_count") != col("right_count"))
    )


def with_changes(
    rows: DataFrame,
    other: DataFrame,
    keys: Names,
    columns: Names,
    other_as: str = "other",
) -> DataFrame:
    """Compare each row with its match in ``other``, which must be unique on ``keys``.

    Adds the matching row's values as a struct named by ``other_as``, and the names of the differing columns as
    ``changed``. Both are null for unmatched rows.
    """
    value_columns = parse_column_names(columns)
    other_values = col(other_as)

    def name_if_changed(name: str) -> Column:
        return when(~named(name).eqNullSafe(other_values[name]), name)

    lookup_df = other.select(
        *map(named, parse_column_names(keys)),
        struct(*map(named, value_columns)).alias(other_as),
    )
    changed_columns = when(
        other_values.isNotNull(),
        array_compact(array(*map(name_if_changed, value_columns))),
    )
    return lookup(rows, lookup_df, keys, match_nulls=True).withColumn(
        "changed", changed_columns
    )


def diff_cells(left: DataFrame, right: DataFrame, keys: Names) -> DataFrame:
    """Return the cells that differ between rows with the same key, with both values as strings and their lengths.

    The lengths reveal hard-to-spot differences such as padding. Both DataFrames must be unique on ``keys``.
    """
    require_same_schema(left, right)
    key_columns = parse_column_names(keys)
    value_columns = [name for name in left.columns if name not in key_columns]

    def cell_if_changed(name: str) -> Column:
        values = {
            "left": named(name).cast("string"),
            "right": col("_right")[name].cast("string"),
        }
        cell = struct(
            lit(name).alias("column_name"),
            *(value.alias(f"{side}_value") for side, value in values.items()),
            *(length(value).alias(f"{side}_length") for side, value in values.items()),
        )
        return when(array_contains("changed", name), cell)

    joined_df = with_changes(left, right, key_columns, value_columns, other_as="_right")
    return joined_df.select(
        *map(named, key_columns),
        inline(array_compact(array(*map(cell_if_changed, value_columns)))),
    )
