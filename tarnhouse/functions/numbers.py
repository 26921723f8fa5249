"""Strict number parsing and exact arithmetic. Malformed strings parse to null, with or without ANSI mode."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    regexp_replace,
    substring_index,
    translate,
    try_divide,
    try_mod,
    when,
)

from tarnhouse.functions.logic import ColumnOrName, as_column

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_AMOUNT_PATTERN = r"\d+(\.\d{1,2})?"


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string that fully matches the regex and fits the type; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional sign."""
    return cast_if_matches(text, r"[+-]?\d+", data_type)


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number with an optional fractional part, rounding half up to the type's scale."""
    return cast_if_matches(text, _DECIMAL_PATTERN, data_type)


def parse_float(text: ColumnOrName) -> Column:
    """Parse a double in decimal or scientific notation; literals like ``NaN`` become null."""
    return cast_if_matches(text, _DECIMAL_PATTERN + r"([eE][+-]?\d+)?", "double")


def parse_accounting_amount(
    text: ColumnOrName, data_type: str = "decimal(18,2)"
) -> Column:
    """Parse an amount in accounting format: ``-12.50``, ``$1,234`` or, if negative, ``($1,234.50)``."""
    signed = regexp_replace(translate(text, "$, ", ""), r"^\((.*)\)\z", "-$1")
    return cast_if_matches(signed, "-?" + _AMOUNT_PATTERN, data_type)


def normalize_integer_id(text: ColumnOrName) -> Column:
    """Strip the fractional part of an id exported as a decimal: ``15691.000`` becomes the string ``15691``."""
    text = as_column(text)
    return when(text.rlike(r"^\d+(\.\d+)?\z"), substring_index(text, ".", 1))


def to_decimal(number: ColumnOrName, data_type: str) -> Column:
    """Cast a number to a decimal. NaN and infinity become null; a finite value that overflows raises an error."""
    number = as_column(number)
    message = concat(number.cast("string"), lit(f" is too large for {data_type}."))
    return coalesce(
        number.try_cast(data_type),
        when(finite_or_null(number).isNotNull(), raise_error(message)),
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; null for a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals and round the exact result half up; null for a zero denominator.

    Spark rounds a decimal quotient to as few as six places, so double rounding can leave the last digit off by one.
    Truncating the quotient to ``scale + 1`` places never changes the rounding direction.
    """
    scaled = numerator * 10 ** (scale + 1)
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator).cast(
        "decimal(30,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return when(
        as_column(denominator) > 0, safe_divide(numerator, denominator)
    ).otherwise(0.0)


def truncate_to_cents(amount: ColumnOrName) -> Column:
    """Truncate an amount to two decimal places without rounding."""
    decimal_amount = to_decimal(amount, "decimal(36,12)")
    return (decimal_amount - decimal_amount % lit(Decimal("0.01"))).cast(
        "decimal(26,2)"
    )


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def positive_or_default(value: ColumnOrName, default: int) -> Column:
    """Return the value if it is positive, otherwise the default. Used to guard conversion factors."""
    value = as_column(value)
    return when(value > 0, value).otherwise(default)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), as_column(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def total(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum a column across rows, optionally filtered by a condition; 0 if there are no non-null values."""
    value = as_column(value)
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
