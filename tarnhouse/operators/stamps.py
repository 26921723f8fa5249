"""Audit columns for stored tables, and the unknown member for dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import DateType, StringType, StructField

from tarnhouse.functions.dates import EARLIEST_DATE, month_partition
from tarnhouse.functions.hashing import UNKNOWN_KEY
from tarnhouse.functions.logic import ColumnOrName, is_true
from tarnhouse.operators.columns import is_key
from tarnhouse.operators.schemas import create_single_row_df

SOURCE = "_source"
DELETED = "_deleted"
LOADED_AT = "_loaded_at"
MONTH = "_month"

# The source system assigned to the unknown member, and the columns that identify a source system.
DEFAULT_SOURCE = "DEFAULT"
_SOURCE_COLUMNS = (SOURCE, "source_system")


def add_audit_columns(
    rows: DataFrame, month_of: ColumnOrName | None = None, **tags: str
) -> DataFrame:
    """Add the current load timestamp and a soft-delete flag set to false.

    ``month_of`` adds a month partition column derived from that date. Each tag, such as ``source="CRM"``,
    adds a constant column named ``_<tag>``.
    """
    audit_cols = {LOADED_AT: current_timestamp(), DELETED: lit(False)}
    audit_cols |= {f"_{name}": lit(value) for name, value in tags.items()}
    if month_of is not None:
        audit_cols[MONTH] = month_partition(month_of)
    return rows.withColumns(audit_cols)


def filter_active_rows(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Filter out soft-deleted rows and, if the table's key column is given, the unknown member."""
    active_df = rows.filter(~is_true(DELETED))
    return active_df if key is None else active_df.filter(col(key) != UNKNOWN_KEY)


def with_unknown_member(dim_df: DataFrame, placeholder: str = "Unknown") -> DataFrame:
    """Add the unknown member row that unmatched facts reference, so inner joins don't drop them."""

    def get_default_value(field: StructField) -> Column:
        if is_key(field.name):
            return lit(UNKNOWN_KEY)
        if field.name in _SOURCE_COLUMNS:
            return lit(DEFAULT_SOURCE)
        if field.name == DELETED:
            return lit(False)
        if field.name == LOADED_AT:
            return current_timestamp()
        if isinstance(field.dataType, StringType):
            return lit(placeholder)
        return lit(EARLIEST_DATE if isinstance(field.dataType, DateType) else None)

    defaults = (
        get_default_value(field).cast(field.dataType).alias(field.name)
        for field in dim_df.schema
    )
    return dim_df.unionByName(create_single_row_df(dim_df.sparkSession, *defaults))
