"""Table-level cleaning, applied to columns by data type or by an explicit mapping."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, trim
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tarnhouse.functions.dates import plausible
from tarnhouse.functions.logic import label, named
from tarnhouse.functions.numbers import nan_to_null
from tarnhouse.functions.text import tidy
from tarnhouse.operators.columns import (
    Names,
    columns_of_type,
    map_columns,
    parse_column_names,
)
from tarnhouse.operators.joins import lookup

MASK = "***"


def trim_text(df: DataFrame, but: Names = ()) -> DataFrame:
    """Trim spaces from all top-level string columns except those listed in ``but``."""
    return map_columns(
        df, set(columns_of_type(df, StringType)) - set(parse_column_names(but)), trim
    )


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return map_columns(df, columns_of_type(df, FloatType, DoubleType), nan_to_null)


def nullify_early_dates(df: DataFrame) -> DataFrame:
    """Replace dates and timestamps before 1900 with null."""
    datetime_columns = columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    return map_columns(df, datetime_columns, plausible)


def clean_values(df: DataFrame, but: Names = ()) -> DataFrame:
    """Apply standard silver-layer cleaning: cast ``NullType`` to string, normalise text and nullify early dates.

    String columns listed in ``but`` are left unchanged.
    """
    typed_df = map_columns(
        df, columns_of_type(df, NullType), lambda column: column.cast("string")
    )
    string_columns = set(columns_of_type(df, StringType)) - set(parse_column_names(but))
    return nullify_early_dates(map_columns(typed_df, string_columns, tidy))


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with per-column defaults, preserving column types. Unlike ``fillna``, this supports dates."""
    filled_columns = {
        name: coalesce(named(name), lit(default).cast(df.schema[name].dataType))
        for name, default in defaults.items()
    }
    return df.withColumns(filled_columns)


def mask_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Mask sensitive columns, including nulls, so the output doesn't reveal whether a value was present."""
    return map_columns(df, columns, lambda _: lit(MASK))


def map_values(df: DataFrame, mappings: Mapping[str, Mapping[Any, Any]]) -> DataFrame:
    """Replace values using per-column mappings. Replacements may be null; unmapped values are unchanged."""
    return df.withColumns(
        {
            name: label(named(name), mapping, named(name))
            for name, mapping in mappings.items()
        }
    )


def standardise_codes(
    df: DataFrame, column: str, codes_df: DataFrame, within: Names = ()
) -> DataFrame:
    """Map a column's raw codes to standard codes using a lookup table. Unmatched codes are unchanged.

    ``codes_df`` must be unique on the join key (``within`` plus ``column``), with the replacement in ``standard``.
    """
    joined_df = lookup(df, codes_df, [*parse_column_names(within), column])
    return joined_df.withColumn(column, coalesce("standard", column)).drop("standard")
