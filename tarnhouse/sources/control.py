"""The manually maintained control sheet of job settings and lookup lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when

from tarnhouse.operators.joins import lookup

SETTINGS_TABLE_ID = "CONTROLS"


def first_in_sheet_order(value_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate that selects the value of the matching row with the lowest ``row_no``, even if null."""
    return min_by(
        value_col,
        col("row_no") if condition is None else when(condition, col("row_no")),
    )


class ControlSheet:
    """Active control sheet rows. Each belongs to a lookup list (``table_id``) and maps a key to a string and a number."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.filter(col("active_flg"))

    def entries(self, *table_ids: str, valid_on: date | None = None) -> DataFrame:
        """Return the given lists' rows, optionally only those valid on ``valid_on`` (both bounds must be non-null)."""
        entries_df = self.rows.filter(col("table_id").isin(*table_ids))
        return (
            entries_df.filter(lit(valid_on).between(col("valid_from"), col("valid_to")))
            if valid_on
            else entries_df
        )

    def members(
        self, table_id: str, output_col: str, valid_on: date | None = None
    ) -> DataFrame:
        """Return the distinct keys of a lookup list as ``output_col``."""
        return (
            self.entries(table_id, valid_on=valid_on)
            .select(col("key_value").alias(output_col))
            .distinct()
        )

    def with_labels(self, rows: DataFrame, key: str, **table_ids: str) -> DataFrame:
        """Add a label column for each ``column=table_id``, using that list's first string value for the join key."""
        labels = (
            first_in_sheet_order("cvalue", col("table_id") == table_id).alias(name)
            for name, table_id in table_ids.items()
        )
        return lookup(
            rows,
            self.entries(*table_ids.values())
            .groupBy(col("key_value").alias(key))
            .agg(*labels),
            key,
        )

    def setting_rows(self, name: str, as_of_date: date) -> DataFrame:
        """Return the rows for a setting that are valid on ``as_of_date``."""
        return self.entries(SETTINGS_TABLE_ID, valid_on=as_of_date).filter(
            col("key_value") == name
        )

    def setting(self, name: str, as_of_date: date) -> Column:
        """Return a setting's first value on ``as_of_date``, or null, as a scalar subquery usable in any DataFrame."""
        return (
            self.setting_rows(name, as_of_date)
            .agg(first_in_sheet_order("cvalue"))
            .scalar()
        )
