"""Deduplicate rows by key and report duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tarnhouse.functions.logic import named
from tarnhouse.operators.columns import Names, parse_column_names


def _window(keys: Names, order_by: tuple[Column, ...]):
    return Window.partitionBy(*map(named, parse_column_names(keys))).orderBy(*order_by)


def first_per_key(rows: DataFrame, keys: Names, *order_by: Column) -> DataFrame:
    """Return the first row per key in the given sort order, with all its columns.

    Spark plans this as a window group limit that also runs before the shuffle. Each task emits at most one row
    per key, so a skewed key costs no more than any other.
    """
    row_number = F.row_number().over(_window(keys, order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def latest_per_key(rows: DataFrame, keys: Names, by: Names) -> DataFrame:
    """Return the latest row per key, ordered by the ``by`` columns. Nulls are treated as oldest."""
    return first_per_key(
        rows, keys, *(named(name).desc_nulls_last() for name in parse_column_names(by))
    )


def pivot_first_values(
    rows: DataFrame,
    keys: Names,
    value_column: str,
    output_columns: Names,
    *order_by: Column,
) -> DataFrame:
    """Pivot the first N values per key into the N ``output_columns``, such as a second and third choice."""
    columns = parse_column_names(output_columns)
    row_number = F.row_number().over(_window(keys, order_by))
    top_n_df = rows.withColumn("_place", row_number).filter(
        col("_place") <= len(columns)
    )
    agg_exprs = (
        F.max(when(col("_place") == rank, col(value_column))).alias(name)
        for rank, name in enumerate(columns, 1)
    )
    return top_n_df.groupBy(*parse_column_names(keys)).agg(*agg_exprs)


def max_per_key(rows: DataFrame, keys: Names) -> DataFrame:
    """Group by key and take the maximum of each non-key column independently."""
    key_columns = parse_column_names(keys)
    agg_exprs = (
        F.max(named(name)).alias(name)
        for name in rows.columns
        if name not in key_columns
    )
    return rows.groupBy(*map(named, key_columns)).agg(*agg_exprs)


def latest_batch(rows: DataFrame, batch: str) -> DataFrame:
    """Return the rows with the table's maximum ``batch`` value. Spark pushes the filter down to the scan."""
    return rows.filter(col(batch) == rows.agg(F.max(batch)).scalar())


def earliest_batch(rows: DataFrame, batch: str) -> DataFrame:
    """Return the rows with the table's minimum ``batch`` value."""
    return rows.filter(col(batch) == rows.agg(F.min(batch)).scalar())


def duplicate_keys(rows: DataFrame, keys: Names) -> DataFrame:
    """List the keys that occur more than once, with their number of ``copies``."""
    counts_df = rows.groupBy(*map(named, parse_column_names(keys))).agg(
        count("*").alias("copies")
    )
    return counts_df.filter(col("copies") > 1)
