"""Declared schemas, written as a mapping of column names to Spark type names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, inline, lit, trim
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.logic import named
from tarnhouse.functions.numbers import cast_if_matches

Schema = Mapping[str, str]

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {ByteType(): 2, ShortType(): 4, IntegerType(): 9, LongType(): 18}


def to_struct_type(schema: Schema) -> StructType:
    """Convert a declared schema to a ``StructType``."""
    return StructType(
        [
            StructField(name, DataType.fromDDL(data_type))
            for name, data_type in schema.items()
        ]
    )


def export_schema(df: DataFrame) -> dict[str, str]:
    """Return a DataFrame's schema as a mapping of column names to type names."""
    return dict(df.dtypes)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the declared columns. Missing columns and failed casts become null."""
    actual_types = export_schema(df)

    def conform_column(name: str, data_type: str) -> Column:
        if actual_types.get(name) == data_type:
            return named(name)
        return (
            (named(name) if name in actual_types else lit(None))
            .try_cast(data_type)
            .alias(name)
        )

    return df.select(
        *(conform_column(name, data_type) for name, data_type in schema.items())
    )


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame by selecting constant expressions over a single row."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return create_single_row_df(spark, *columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so its size is known and no Python workers are started."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), struct)
        if rows
        else create_empty_df(spark, struct)
    )


def strict_cast(column: Column, data_type: str) -> Column:
    """Trim spaces and cast a string column, returning null if the cast would be lossy or ambiguous.

    Integers must be digits only, dates must be ``yyyy-MM-dd``, and decimals must fit without rounding.
    """
    column = trim(column)
    target_type = DataType.fromDDL(data_type)
    if isinstance(target_type, IntegralType):
        return cast_if_matches(
            column, rf"\d{{1,{_SAFE_DIGITS[target_type]}}}", data_type
        )
    if isinstance(target_type, DecimalType):
        fraction_pattern = (
            rf"(\.\d{{1,{target_type.scale}}})?" if target_type.scale else ""
        )
        integer_digits = max(target_type.precision - target_type.scale, 1)
        return cast_if_matches(
            column, rf"-?\d{{1,{integer_digits}}}{fraction_pattern}", data_type
        )
    if isinstance(target_type, DateType):
        return parse_date(column)
    return column.try_cast(data_type)


def converted(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, using ``strict_cast`` for strings. Failed casts become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return strict_cast(named(name), data_type)
    return named(name).try_cast(data_type)


def detect_schema_drift(df: DataFrame, expected_schema: Schema) -> DataFrame:
    """Compare a DataFrame with its expected schema, in a single scan of the columns whose types differ.

    Returns one row per column with its ``status`` and ``bad_values``, the number of values that fail to cast.
    """
    expected = {
        field.name: field.dataType.simpleString()
        for field in to_struct_type(expected_schema)
    }
    actual = export_schema(df)

    def compare_column(name: str) -> Column:
        invalid_count = lit(0)
        if name not in actual:
            status = "missing"
        elif name not in expected:
            status = "extra"
        elif expected[name] == actual[name]:
            status = "match"
        else:
            status = "type_differs"
            invalid_count = count_if(
                named(name).isNotNull() & converted(df, name, expected[name]).isNull()
            )
        return F.struct(
            lit(name).alias("column_name"),
            lit(expected.get(name)).cast("string").alias("expected_type"),
            lit(actual.get(name)).cast("string").alias("actual_type"),
            lit(status).alias("status"),
            invalid_count.cast("bigint").alias("bad_values"),
        )

    # The count forces a single-row aggregate even when no types differ.
    summary_df = df.agg(
        count("*"), array(*map(compare_column, expected | actual)).alias("findings")
    )
    return summary_df.select(inline("findings"))
