import pytest

from tarnhouse.functions import arrays
from tests.support import evaluate

SCHEMA = "x array<struct<kind string, size int>>"
ARRAYS = [
    [
        {"kind": kind, "size": size}
        for kind, size in [("a", 10), ("a", None), ("b", 50), ("a", 9), (None, 9)]
    ],
    [{"kind": "a", "size": None}],
    [],
    None,
]


def of_kind_a(entry):
    return entry.kind == "a"


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        pytest.param(lambda: arrays.array_size_or_zero("x"), [5, 1, 0, 0], id="count"),
        pytest.param(
            lambda: arrays.array_exists("x", of_kind_a),
            [True, True, False, False],
            id="any",
        ),
        pytest.param(
            lambda: arrays.array_field_max("x", "size", of_kind_a),
            [10, None, None, None],
            id="greatest",
        ),
        pytest.param(
            lambda: arrays.array_field_min("x", "size", of_kind_a),
            [9, None, None, None],
            id="least",
        ),
        pytest.param(
            lambda: arrays.array_field_sum("x", "size", of_kind_a, "bigint"),
            [19, None, None, None],
            id="sum",
        ),
        pytest.param(
            lambda: arrays.join_sorted_distinct("x.size", ", "),
            ["9, 10, 50", None, None, None],
            id="list",
        ),
    ],
)
def test_aggregates_ignore_nulls_and_handle_empty_or_null_arrays(
    spark, expression, expected
):
    assert evaluate(spark, expression(), ARRAYS, SCHEMA) == expected
