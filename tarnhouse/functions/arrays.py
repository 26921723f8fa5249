"""Per-row aggregations over array columns, with no explode or shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    exists,
    lit,
    sort_array,
    when,
)

from tarnhouse.functions.logic import ColumnOrName

ElementPredicate = Callable[[Column], Column]


def array_size_or_zero(array: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def array_exists(array: ColumnOrName, predicate: ElementPredicate) -> Column:
    """Return whether any element matches the predicate; never null."""
    return exists(array, predicate).eqNullSafe(True)


def array_field_max(
    array: ColumnOrName, field: str, predicate: ElementPredicate
) -> Column:
    """Return the maximum non-null value of a field over the elements that match the predicate."""
    return array_max(F.filter(array, predicate)[field])


def array_field_min(
    array: ColumnOrName, field: str, predicate: ElementPredicate
) -> Column:
    """Return the minimum non-null value of a field over the elements that match the predicate."""
    return array_min(F.filter(array, predicate)[field])


def array_field_sum(
    array: ColumnOrName, field: str, predicate: ElementPredicate, data_type: str
) -> Column:
    """Sum a field over the elements that match the predicate; null if there are no non-null values."""
    return aggregate(
        F.filter(array, predicate)[field],
        lit(None).cast(data_type),
        lambda acc, value: coalesce(acc + value, acc, value).cast(data_type),
    )


def join_sorted_distinct(values: ColumnOrName, separator: str) -> Column:
    """Concatenate the distinct non-null values in ascending order; null if there are none."""
    sorted_strings = sort_array(array_distinct(values)).cast("array<string>")
    return when(array_max(values).isNotNull(), array_join(sorted_strings, separator))
