"""Normalize phone numbers to digits so they can be matched across source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from tarnhouse.functions.logic import ColumnOrName, as_column

MIN_DIGITS = 5
NATIONAL_DIGITS = 10
# Brazil's country code, and its number lengths including that code.
BRAZIL_CODE = "55"
BRAZIL_LANDLINE_DIGITS = 12
BRAZIL_MOBILE_DIGITS = 13


def _null_if_too_short(digits: Column) -> Column:
    return when(length(digits) >= MIN_DIGITS, digits)


def normalize_dialled_number(number: ColumnOrName) -> Column:
    """Strip leading zeros and non-digits from a number logged by the switchboard; null if too short."""
    return _null_if_too_short(regexp_replace(number, r"^0+|\D", ""))


def normalize_entered_number(number: ColumnOrName) -> Column:
    """Strip punctuation, any extension and leading zeros from a manually entered number; null if too short."""
    alphanumeric = regexp_replace(number, "[^A-Za-z0-9]", "")
    return _null_if_too_short(regexp_extract(alphanumeric, r"^\D*0*(\d*)", 1))


def normalize_contact_number(
    number: ColumnOrName, country: ColumnOrName, mobile: bool = False
) -> Column:
    """Normalize a manually entered number using country-specific rules.

    US numbers without an area code become null. Brazilian numbers with the country code are truncated to the
    expected length, and landlines without it are prefixed with it.
    """
    digits = normalize_entered_number(number)
    country = as_column(country)
    in_brazil = country == "Brazil"
    max_length = BRAZIL_MOBILE_DIGITS if mobile else BRAZIL_LANDLINE_DIGITS
    case_expr = when(
        (length(digits) < NATIONAL_DIGITS) & (country == "United States"), None
    )
    case_expr = case_expr.when(
        in_brazil & digits.startswith(BRAZIL_CODE), substring(digits, 1, max_length)
    )
    if not mobile:
        is_national = length(digits) == NATIONAL_DIGITS
        case_expr = case_expr.when(
            in_brazil & is_national, concat(lit(BRAZIL_CODE), digits)
        )
    return case_expr.otherwise(digits)
