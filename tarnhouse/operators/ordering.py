"""Order-dependent operators that avoid shuffling a whole table or a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tarnhouse.functions.dates import OPEN_END_DATE
from tarnhouse.functions.logic import ColumnOrName
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_slice``) and the order within it (``_position``).

    Range boundaries are sampled, so the result is materialized to keep them stable for downstream steps.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(position_cols), "sorted")


def number_rows(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName], within: Names = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or ``within`` groups of any size.

    Rows are numbered within sorted range partitions. Each partition's offset is computed from just one
    summary row per partition and group.
    """
    keys = parse_column_names(within)
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    sizes_df = sorted_df.groupBy(*keys, "_slice").agg(
        count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("size")
    offsets_df = sizes_df.select(
        *keys, "_slice", (preceding_count - col("first") + 1).alias("_offset")
    )
    joined_df = lookup(
        sorted_df, stage(offsets_df, "offsets"), [*keys, "_slice"], match_nulls=True
    )
    return joined_df.withColumn(name, col("_position") + col("_offset")).drop(
        "_slice", "_position", "_offset"
    )


def with_lag_and_lead(
    df: DataFrame, column: str, order_by: Sequence[ColumnOrName], within: Names
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, like ``lag`` and ``lead`` for groups of any size.

    Windows are evaluated within sorted range partitions. A row at a partition boundary takes its value from
    the nearest row of the group's adjacent partition.
    """
    keys = parse_column_names(within)
    partition_keys = [*keys, "_slice"]
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries_df = (
        sorted_df.groupBy(*partition_keys)
        .agg(
            min_by(column, "_position").alias("first"),
            max_by(column, "_position").alias("last"),
        )
        .select(
            *partition_keys,
            lag("last").over(window).alias("_before"),
            lead("first").over(window).alias("_after"),
        )
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy("_position")

    def shift(offset: int, boundary_col: str) -> Column:
        at_boundary = lead("_position", offset).over(partition_window).isNull()
        return when(at_boundary, col(boundary_col)).otherwise(
            lead(column, offset).over(partition_window)
        )

    return (
        lookup(
            sorted_df, stage(boundaries_df, "edges"), partition_keys, match_nulls=True
        )
        .withColumns(
            {
                f"previous_{column}": shift(-1, "_before"),
                f"next_{column}": shift(1, "_after"),
            }
        )
        .drop("_slice", "_position", "_before", "_after")
    )


def with_period_end(
    versions_df: DataFrame, keys: Names, start_col: str, end_col: str
) -> DataFrame:
    """Set each version's end date to the day before the key's next version starts. The latest is open-ended.

    A key must have at most one version per start date, so the window size is bounded by the number of dates.
    """
    next_start = lead(start_col).over(
        Window.partitionBy(*parse_column_names(keys)).orderBy(start_col)
    )
    return versions_df.withColumn(
        end_col, coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))
    )


def top_rows(df: DataFrame, n: int, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with row numbers. Each task shuffles only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)))
    )
