from datetime import date, datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array

from tarnhouse.functions import dates
from tests.support import evaluate

pytestmark = pytest.mark.usefixtures("far_from_utc")


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_parse_date_uses_first_matching_format(spark):
    parsed = dates.parse_date("x", "yyyy-MM-dd", "dd-MM-yyyy", "M/d/yyyy", "yyyyMMdd")
    inputs = ["2024-02-09", "09-02-2024", "2/9/2024", "02/09/2024", "20240209"]
    assert evaluate(spark, parsed, inputs) == [date(2024, 2, 9)] * len(inputs)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_returns_null_for_invalid_or_malformed_input(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    inputs = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_date("x"), inputs) == [None] * len(inputs)


def test_parse_compact_date_ignores_trailing_characters(spark):
    inputs = ["20240701:000000000", "20241301:000000000", "2024070"]
    assert evaluate(spark, dates.parse_compact_date("x"), inputs) == [
        date(2024, 7, 1),
        None,
        None,
    ]


def test_parse_iso_timestamp_requires_utc_offset(spark):
    inputs = [
        "2024-01-01T00:30:00+01:00",
        "2024-01-01T00:30:00.5Z",
        "2024-01-01T00:30:00",
    ]
    expected = [utc(2023, 12, 31, 23, 30), utc(2024, 1, 1, 0, 30, 0, 500_000), None]
    assert evaluate(spark, dates.parse_iso_timestamp("x"), inputs) == expected


def test_localize_resolves_dst_gaps_and_overlaps(spark):
    localized = dates.localize(dates.parse_local_time("x"), "America/Chicago")
    inputs = ["2024-03-10 02:30:00", "2023-11-05 01:30:00", None]
    assert evaluate(spark, localized, inputs) == [
        utc(2024, 3, 10, 8, 30),
        utc(2023, 11, 5, 6, 30),
        None,
    ]


def test_epoch_millis_convert_to_utc_date(spark):
    day = dates.utc_date(dates.epoch_millis_to_timestamp("x"))
    expected = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    assert evaluate(spark, day, [-1, 86_399_999, 86_400_000], "x bigint") == expected


def test_sentinel_dates_become_null_and_use_default_partition(spark):
    days = [date(1899, 12, 31), date(1900, 1, 1), date(2024, 2, 29), None]
    assert evaluate(spark, dates.plausible("x"), days, "x date") == [None, *days[1:]]
    assert evaluate(spark, dates.month_partition("x"), days[2:], "x date") == [
        date(2024, 2, 1),
        date(1900, 1, 1),
    ]


def test_fiscal_year_starts_in_july(spark):
    period = array(dates.fiscal_year("x"), dates.fiscal_month("x"))
    days = [date(2024, 6, 30), date(2024, 7, 1), date(2024, 8, 31)]
    assert evaluate(spark, period, days, "x date") == [[2024, 12], [2025, 1], [2025, 2]]


def test_weekday_functions_handle_weekends(spark):
    friday, saturday, sunday, monday = (date(2024, 6, day) for day in range(7, 11))
    days = [friday, saturday, sunday]
    assert evaluate(spark, dates.saturday_on_or_after("x"), days, "x date") == [
        saturday,
        saturday,
        date(2024, 6, 15),
    ]
    assert evaluate(spark, dates.business_day_on_or_after("x"), days, "x date") == [
        friday,
        monday,
        monday,
    ]
    assert evaluate(spark, dates.weekday_ordinal("x"), days, "x date") == [1, 2, 2]


def test_count_business_days_matches_numpy(spark):
    days = [
        start + timedelta(days=offset)
        for start in (date(1969, 12, 25), date(2024, 2, 24))
        for offset in range(15)
    ]
    pairs = list(product(days, days))
    expected = [
        np.busday_count(a, b) if a <= b else -np.busday_count(b, a) for a, b in pairs
    ]
    actual = evaluate(
        spark,
        dates.count_business_days("a", "b"),
        [*pairs, (None, days[0])],
        "a date, b date",
    )
    assert actual == [*expected, 0]


def test_last_full_months_exclude_run_month(spark):
    days = [date(2023, 11, 30), date(2023, 12, 1), date(2024, 1, 31), date(2024, 2, 1)]
    is_recent = dates.is_in_last_full_months("x", date(2024, 2, 29), 2)
    assert evaluate(spark, is_recent, days, "x date") == [False, True, True, False]


def test_retention_is_measured_from_end_of_run_month(spark):
    is_expired = dates.is_past_retention("x", date(2024, 6, 12), 13)
    assert evaluate(
        spark, is_expired, [date(2023, 5, 30), date(2023, 5, 31)], "x date"
    ) == [True, False]
