"""Strict date parsing, fiscal periods and business days, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    floor,
    last_day,
    least,
    lit,
    month,
    next_day,
    pmod,
    substring,
    timestamp_diff,
    timestamp_seconds,
    trunc,
    try_to_date,
    unix_seconds,
    weekday,
    when,
    year,
)

from tarnhouse.functions.logic import ColumnOrName, as_column
from tarnhouse.functions.numbers import cast_if_matches

# Sentinel for a required date that is missing; anything earlier is a source system placeholder.
EARLIEST_DATE = date(1900, 1, 1)
# Sentinel end date for open-ended periods.
OPEN_END_DATE = date(2999, 12, 12)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_REFERENCE_MONDAY = date(1970, 1, 5)
SECONDS_PER_DAY = 86_400


def _date_format_to_regex(pattern: str) -> str:
    """Convert a numeric date pattern to an anchored regex."""

    def field_to_regex(match: re.Match) -> str:
        token = match.group()
        if token == "yyyy":
            return _YEAR_PATTERN
        return r"\d{1,2}" if len(token) == 1 else rf"\d{{{len(token)}}}"

    return (
        "^"
        + re.sub(
            r"y+|M+|d+|H+|m+|s+|S+", field_to_regex, re.escape(pattern.replace("'", ""))
        )
        + r"\z"
    )


def parse_date(text: ColumnOrName, *patterns: str) -> Column:
    """Parse a date with the first numeric pattern that matches exactly (``yyyy-MM-dd`` by default), else null.

    The regex pre-check avoids an internal Spark exception for every pattern that doesn't match.
    """
    text = as_column(text)
    candidates = (
        when(text.rlike(_date_format_to_regex(pattern)), try_to_date(text, pattern))
        for pattern in patterns or ["yyyy-MM-dd"]
    )
    return coalesce(*candidates)


def parse_compact_date(text: ColumnOrName) -> Column:
    """Read the ``yyyyMMdd`` at the start of a text like ``20240701:000000000``."""
    return parse_date(substring(text, 1, 8), "yyyyMMdd")


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    return cast_if_matches(
        text, _ISO_DATE_PATTERN + r" \d\d:\d\d:\d\d", "timestamp_ntz"
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset."""
    return cast_if_matches(
        text,
        _ISO_DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)",
        "timestamp",
    )


def localize(local_time: ColumnOrName, time_zone: Column | str) -> Column:
    """Convert a local time in the given time zone to a timestamp.

    At DST transitions, ambiguous times resolve to the first occurrence and nonexistent times use standard time.
    """
    return concat(as_column(local_time).cast("string"), lit(" "), lit(time_zone)).cast(
        "timestamp"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_millis_to_timestamp(epoch_millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to whole seconds."""
    return timestamp_seconds(floor(as_column(epoch_millis) / 1000))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, truncating both to whole seconds first."""
    origin = lit("0001-01-01").cast("timestamp_ntz")
    return timestamp_diff("SECOND", origin, end) - timestamp_diff(
        "SECOND", origin, start
    )


def plausible(day: ColumnOrName) -> Column:
    """Replace dates and timestamps before 1900 with null."""
    day = as_column(day)
    return when(day >= lit(EARLIEST_DATE), day)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(as_column(day).try_cast("date"), "month")


def month_partition(day: ColumnOrName) -> Column:
    """Return the first day of the month as a partition value; null dates map to 1900-01-01."""
    return coalesce(month_start(day), lit(EARLIEST_DATE))


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(day).cast("string"), 1, 7)


def to_month_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMM`` key."""
    return year(day) * 100 + month(day)


def to_date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return to_month_key(day) * 100 + dayofmonth(day)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the year in which a date's July-to-June fiscal year ends."""
    return year(add_months(day, 6))


def fiscal_month(day: ColumnOrName) -> Column:
    """Return the month of the fiscal year, where July is 1."""
    return month(add_months(day, 6))


def saturday_on_or_after(day: ColumnOrName) -> Column:
    """Return the Saturday that ends a date's planning week."""
    return next_day(date_sub(as_column(day).cast("date"), 1), "Sat")


def business_day_on_or_after(day: ColumnOrName) -> Column:
    """Roll weekend dates forward to Monday."""
    return when(weekday(day) < 5, as_column(day)).otherwise(next_day(day, "Mon"))


def weekday_ordinal(day: ColumnOrName) -> Column:
    """Return the occurrence of a date's weekday within its month, e.g. 2 for the second Monday."""
    return ceil(dayofmonth(day) / 7)


def count_business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive).

    The count is negative if ``end`` precedes ``start``, and 0 if either date is null.
    """

    def count_weekdays_before(day: ColumnOrName) -> Column:
        days = datediff(day, lit(_REFERENCE_MONDAY))
        return floor(days / 7) * 5 + least(pmod(days, 7), lit(5))

    return coalesce(
        count_weekdays_before(end) - count_weekdays_before(start), lit(0)
    ).cast("int")


def shift_month(day: date, months: int) -> date:
    """Shift a date by ``months`` and return the first day of the resulting month."""
    year_offset, month_index = divmod(day.month - 1 + months, 12)
    return date(day.year + year_offset, month_index + 1, 1)


def is_in_last_full_months(day: ColumnOrName, run_date: date, months: int) -> Column:
    """Return whether a date falls in the last ``months`` complete months before the run date."""
    day = as_column(day).cast("date")
    return (day >= lit(shift_month(run_date, -months))) & (
        day < lit(shift_month(run_date, 0))
    )


def is_past_retention(day: ColumnOrName, run_date: date, months: int) -> Column:
    """Return whether a date is at least ``months`` months before the end of the run month."""
    return as_column(day) <= add_months(last_day(lit(run_date)), -months)
