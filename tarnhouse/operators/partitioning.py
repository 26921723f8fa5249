"""Rebalancing of rows by their output partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarnhouse.functions.dates import month_partition
from tarnhouse.functions.logic import ColumnOrName
from tarnhouse.operators.columns import Names, parse_column_names

# High enough that partitions rarely hash to the same bucket. AQE then coalesces small buckets and splits large ones.
_NUM_BUCKETS = 256


def rebalance_by(df: DataFrame, partition_by: Names) -> DataFrame:
    """Shuffle each small partition to one task (one output file) and spread large partitions across tasks."""
    columns = parse_column_names(partition_by)
    return df.hint("rebalance", _NUM_BUCKETS, *columns) if columns else df


def rebalance_by_month(
    df: DataFrame, date_col: ColumnOrName, *extra_cols: str
) -> DataFrame:
    """Rebalance by the month of a date. Call before adding long keys or exploding rows to keep the shuffle small."""
    return rebalance_by(
        df.withColumn("_bucket", month_partition(date_col)), [*extra_cols, "_bucket"]
    ).drop("_bucket")
