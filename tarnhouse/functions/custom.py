"""Python UDF helpers for logic that Spark's built-in functions can't express.

Both scalar and pandas UDFs transfer data in Arrow batches. Module-level functions must be importable on the
executors; nested functions and lambdas are serialized with the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf, udf

ColumnFunction = Callable[..., Column]


def make_scalar_udf(function: Callable, return_type: str) -> ColumnFunction:
    """Create an Arrow-optimized UDF from a function that takes and returns scalars."""
    return udf(function, return_type, useArrow=True)


def make_pandas_udf(function: Callable, return_type: str) -> ColumnFunction:
    """Create a pandas UDF from a function that takes and returns ``pandas.Series`` of equal length."""
    return pandas_udf(function, return_type)


def register_sql_udf(spark: SparkSession, name: str, function: ColumnFunction) -> None:
    """Register a UDF by name for use in the session's SQL queries."""
    spark.udf.register(name, function)
