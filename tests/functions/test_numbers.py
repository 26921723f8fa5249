import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from tarnhouse.functions import numbers
from tests.support import evaluate, to_sorted_rows


def test_integer_parsing_is_strict(spark):
    inputs = ["-007", "+5", "1.0", " 1", "1e3", "2147483648", "٣", "", None]
    assert evaluate(spark, numbers.whole_number("x", "int"), inputs) == [
        -7,
        5,
        *[None] * 7,
    ]


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(spark):
    actual = evaluate(
        spark,
        numbers.parse_decimal("x", "decimal(4,2)"),
        ["1.005", "-.5", "100", "1,5"],
    )
    assert actual == [Decimal("1.01"), Decimal("-0.50"), None, None]


def test_parse_float_rejects_non_numeric_strings(spark):
    assert evaluate(
        spark, numbers.parse_float("x"), ["1.5e2", "NaN", "Infinity", "1d"]
    ) == [150.0, None, None, None]


def test_parse_accounting_amount(spark):
    inputs = ["($1,234.50)", "-$12.5", "$ 7", "(-1)", "1.234", "(3", "n/a"]
    expected = [
        Decimal("-1234.50"),
        Decimal("-12.50"),
        Decimal(7),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numbers.parse_accounting_amount("x"), inputs) == expected


def test_normalize_integer_id_strips_zero_fraction_and_preserves_digits(spark):
    inputs = ["15691.000", "00123456789012345678901234", "1.", "A1"]
    assert evaluate(spark, numbers.normalize_integer_id("x"), inputs) == [
        "15691",
        inputs[1],
        None,
        None,
    ]


def test_divide_and_round_avoids_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)).scaleb(-6), Decimal(rng.randint(1, 400)))
        for _ in range(300)
    ]
    pairs += [
        (Decimal("49999999.99"), Decimal(10**10)),
        (Decimal(1), Decimal(8)),
        (Decimal(1), Decimal(-8)),
    ]
    expected = [(a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs]
    rounded = numbers.divide_and_round(col("a"), col("b"), scale=2)
    actual = evaluate(
        spark,
        rounded,
        [*pairs, (Decimal(1), Decimal(0))],
        "a decimal(24,6), b decimal(20,6)",
    )
    assert actual == [*expected, None]


def test_ratios_handle_zero_negative_and_null_denominators(spark):
    pairs = [(1, 4), (1, 0), (1, -4), (1, None)]
    assert evaluate(spark, numbers.safe_divide("a", "b"), pairs, "a int, b int") == [
        0.25,
        None,
        -0.25,
        None,
    ]
    assert evaluate(spark, numbers.share("a", "b"), pairs, "a int, b int") == [
        0.25,
        0.0,
        0.0,
        0.0,
    ]


def test_truncate_to_cents_avoids_rounding_and_floating_point_error(spark):
    expected = [Decimal("0.29"), Decimal("1.99"), Decimal("-1.99"), None]
    assert (
        evaluate(
            spark,
            numbers.truncate_to_cents("x"),
            [0.29, 1.999, -1.999, float("nan")],
            "x double",
        )
        == expected
    )


def test_out_of_range_and_non_finite_values_are_replaced(spark):
    assert evaluate(
        spark, numbers.clamp_non_negative("x"), [-2, 0, 3, None], "x int"
    ) == [0, 0, 3, None]
    assert evaluate(
        spark, numbers.positive_or_default("x", 1), [-2, 0, 3, None], "x int"
    ) == [1, 1, 3, 1]
    floats = [float("nan"), float("-inf"), -1.5]
    assert evaluate(spark, numbers.nan_to_null("x"), floats, "x double") == [
        None,
        float("-inf"),
        -1.5,
    ]
    assert evaluate(spark, numbers.finite_or_null("x"), floats, "x double") == [
        None,
        None,
        -1.5,
    ]


def test_total_is_zero_when_no_rows_match(frame):
    df = frame("x int", (1,), (2,), (None,))
    assert to_sorted_rows(
        df.agg(numbers.total("x"), numbers.total("x", col("x") > 5))
    ) == [(3, 0)]
