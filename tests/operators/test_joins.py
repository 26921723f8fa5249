import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from tarnhouse.operators import joins
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(1, "one"), (1, "one"), (0, None), (None, None)]),
        ("left", True, [(1, "one"), (1, "one"), (0, None), (None, "none")]),
        ("inner", False, [(1, "one"), (1, "one")]),
        ("semi", True, [(1,), (1,), (None,)]),
        ("anti", False, [(0,), (None,)]),
    ],
)
def test_lookup_is_null_safe_only_when_requested(frame, how, match_nulls, expected):
    fact_df = frame("k int", (1,), (1,), (0,), (None,))
    dim_df = frame("k int, v string", (1, "one"), (None, "none"))
    assert_rows(joins.lookup(fact_df, dim_df, "k", how, match_nulls), expected)


def test_flag_matches_does_not_duplicate_fact_rows(frame):
    fact_df = frame("k int", (1,), (2,), (None,))
    lookup_df = frame("k int", (1,), (1,), (None,))
    assert_rows(
        joins.flag_matches(fact_df, lookup_df, "k", "found"),
        [(1, True), (2, False), (None, False)],
    )


def test_group_aggregates_and_min_with_ties_treat_null_as_a_group(frame):
    df = frame(
        "g string, x int",
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("a", None),
        (None, 5),
        (None, 6),
        ("b", None),
    )
    totals_df = (
        joins.with_group_aggregates(df, "g", F.sum("x").alias("sum"))
        .select("g", "sum")
        .distinct()
    )
    assert_rows(totals_df, [("a", 4), (None, 11), ("b", None)])
    assert_rows(
        joins.filter_min_with_ties(df, "g", "x"),
        [("a", 1), ("a", 1), (None, 5), ("b", None)],
    )


def test_point_in_time_join_matches_brute_force(frame):
    rng = random.Random(1)

    def random_date():
        return rng.choice(
            [
                None,
                *(
                    date(2024, 1, 1) + timedelta(days=rng.randrange(60))
                    for _ in range(9)
                ),
            ]
        )

    periods = [
        (rng.choice(["a", "b", None]), random_date(), random_date(), rank)
        for rank in range(40)
    ]
    facts = [(rng.choice(["a", "b", "c", None]), random_date()) for _ in range(200)]

    def find_best_rank(key, as_of):
        matching_periods = (
            p
            for p in periods
            if None not in (key, as_of, *p) and p[0] == key and p[1] <= as_of <= p[2]
        )
        return min((period[3] for period in matching_periods), default=None)

    joined_df = joins.point_in_time_join(
        frame("k string, day date", *facts),
        frame("k string, valid_from date, valid_to date, rank int", *periods),
        "k",
        "day",
        [col("rank")],
    )
    assert_rows(joined_df, [(*fact, find_best_rank(*fact)) for fact in facts])


def test_substring_join_matches_brute_force(frame):
    rng = random.Random(2)
    texts, substrings = (
        {"".join(rng.choices("a_%é", k=rng.randrange(size))) for _ in range(60)}
        for size in (9, 5)
    )
    joined_df = joins.substring_join(
        frame("text string", *zip([*texts, None])),
        "text",
        frame("part string", *zip([*substrings, None])),
        "part",
    )
    assert_rows(
        joined_df,
        [
            (text, substring)
            for text in texts
            for substring in substrings
            if substring in text
        ],
    )


def test_fits_broadcast_accepts_only_small_dataframes(spark):
    assert joins.fits_broadcast(spark.range(0))
    assert joins.fits_broadcast(spark.range(100_000))
    assert not joins.fits_broadcast(spark.range(2_000_000))
    assert not joins.fits_broadcast(
        spark.range(100).select(repeat(lit("x"), 1024**2).alias("long"))
    )
