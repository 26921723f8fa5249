"""Tests for the deduplication, ordering, chain resolution and sampling operators."""

import random
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc

from tarnhouse.operators import dedup, ordering
from tarnhouse.operators.chains import resolve_chains
from tarnhouse.operators.sampling import sample_by_key
from tests.support import assert_rows, to_sorted_rows


@pytest.fixture
def readings() -> list[tuple]:
    """Return (group, time, value) rows sorted by group and time, with a null group and a skewed group spanning many partitions."""
    rng = random.Random(3)
    groups = [None] * 40 + ["hot"] * 300 + ["lone"] + ["small"] * 3
    return [
        (group, time, rng.choice([None, time])) for time, group in enumerate(groups)
    ]


def test_dedup_operators_select_by_key_and_batch(frame):
    df = frame(
        "k int, at int, v string",
        (1, 1, "z"),
        (1, 2, None),
        (1, None, "y"),
        (None, 1, "a"),
        (None, 2, "b"),
    )
    assert_rows(dedup.latest_per_key(df, "k", by="at"), [(1, 2, None), (None, 2, "b")])
    assert_rows(dedup.max_per_key(df, "k"), [(1, 2, "z"), (None, 2, "b")])
    assert_rows(dedup.duplicate_keys(df, "k"), [(1, 3), (None, 2)])
    assert_rows(dedup.latest_batch(df, "at"), [(1, 2, None), (None, 2, "b")])
    assert_rows(dedup.earliest_batch(df, "at"), [(1, 1, "z"), (None, 1, "a")])


def test_pivots_first_values_into_columns(frame):
    df = frame("k int, v string", (1, "c"), (1, "a"), (1, "b"), (2, "x"))
    assert_rows(
        dedup.pivot_first_values(df, "k", "v", "one, two", col("v")),
        [(1, "a", "b"), (2, "x", None)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions(frame, readings):
    df = frame("g string, t int, v int", *reversed(readings))
    assert_rows(
        ordering.number_rows(df, "n", [desc("t")]),
        [(*row, len(readings) - row[1]) for row in readings],
    )
    expected_per_group = [
        (*row, n)
        for _, group in groupby(readings, lambda row: row[0])
        for n, row in enumerate(group, 1)
    ]
    assert_rows(ordering.number_rows(df, "n", ["t"], within="g"), expected_per_group)


@pytest.mark.usefixtures("as_if_large")
def test_lag_and_lead_cross_partitions_but_not_groups(frame, readings):
    values_by_key = {(group, time): value for group, time, value in readings}
    expected = [
        (g, t, v, values_by_key.get((g, t - 1)), values_by_key.get((g, t + 1)))
        for g, t, v in readings
    ]
    df = frame("g string, t int, v int", *reversed(readings))
    assert_rows(ordering.with_lag_and_lead(df, "v", ["t"], within="g"), expected)


def test_period_ends_one_day_before_next_period_starts(frame):
    df = frame("k int, begin date", (1, date(2024, 3, 1)), (1, date(2024, 1, 1)))
    expected = [
        (1, date(2024, 1, 1), date(2024, 2, 29)),
        (1, date(2024, 3, 1), date(2999, 12, 12)),
    ]
    assert_rows(ordering.with_period_end(df, "k", "begin", "end"), expected)


def test_top_rows_are_numbered(spark):
    assert_rows(
        ordering.top_rows(spark.range(100), 2, "place", [desc("id")]),
        [(99, 1), (98, 2)],
    )


def test_resolve_chains_matches_brute_force_traversal(frame):
    rng = random.Random(4)
    edges = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 102,
        102: 101,
        103: 101,
    }
    edges |= {node: rng.randrange(200, 320) for node in range(200, 300)}

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops, False
            node = edges[node]
        return None, None, True

    assert_rows(
        resolve_chains(frame("node int, target int", *edges.items())),
        [(n, *traverse(n)) for n in edges],
    )


def test_sampling_depends_only_on_key_and_seed(spark):
    sample = to_sorted_rows(sample_by_key(spark.range(10_000), "id", 0.1))
    assert abs(len(sample) - 1000) < 150
    assert (
        to_sorted_rows(sample_by_key(spark.range(10_000).repartition(3), "id", 0.1))
        == sample
    )
    assert (
        to_sorted_rows(sample_by_key(spark.range(10_000), "id", 0.1, seed=1)) != sample
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_by_key(spark.range(1), "id", 10)
