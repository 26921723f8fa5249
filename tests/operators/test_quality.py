"""Tests for data quality checks and DataFrame comparisons."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tarnhouse.errors import DataQualityError, SchemaError
from tarnhouse.operators import compare, quality
from tarnhouse.operators.stamps import DELETED, add_audit_columns
from tests.support import assert_rows


def test_every_check_reports_even_if_others_fail(frame):
    df = add_audit_columns(frame("id int", (1,), (1,), (1,), (None,))).withColumn(
        DELETED, col("id").isNotNull()
    )
    results_df = quality.run_checks(df, quality.stored_table_checks("id"))
    expected_failures = [
        ("key_not_null", 1, False),
        ("key_unique", 2, False),
        ("deleted_share", 75, False),
    ]
    assert_rows(
        results_df,
        [("not_empty", 4, True), ("stamps_not_null", 0, True), *expected_failures],
    )
    with pytest.raises(DataQualityError, match="key_unique"):
        quality.require_passed(results_df)


def test_empty_table_fails_only_not_empty_check(frame):
    results_df = quality.run_checks(
        add_audit_columns(frame("id int")), quality.stored_table_checks("id")
    )
    assert_rows(results_df.filter("NOT passed"), [("not_empty", 0, False)])


def test_freshness_check_allows_seven_day_lag_per_group(frame):
    df = frame(
        "source string, day date",
        ("a", date(2024, 6, 5)),
        ("a", None),
        ("b", date(2024, 6, 4)),
    )
    results_df = quality.run_checks(
        df, [quality.fresh("fresh", "day", date(2024, 6, 12))], per="source"
    )
    assert_rows(results_df, [("a", "fresh", 0, True), ("b", "fresh", 1, False)])


def test_row_counts_reconcile_within_five_percent():
    assert quality.counts_reconcile(105, 100) and quality.counts_reconcile(0, 100)
    assert not quality.counts_reconcile(106, 100)


def test_referential_integrity_counts_null_and_orphan_keys_separately(frame):
    fact_df = frame("k int", (1,), (2,), (2,), (3,), (None,))
    dim_df = frame("k int", (1,), (1,), (None,))
    results_df = quality.check_referential_integrity(
        {"some": (fact_df, dim_df, "k"), "none": (fact_df.limit(0), dim_df, "k")}
    )
    assert_rows(results_df, [("some", 5, 1, 3, 2, False), ("none", 0, 0, 0, 0, True)])


def test_text_profile(frame):
    df = frame(
        "text string, n int",
        *((text, 1) for text in ["a", "a", "A", " ", "", "\t", None])
    )
    assert_rows(quality.profile_text(df), [("text", 7, 1, 2, 5)])
    assert_rows(quality.profile_text(df.limit(0)), [("text", 0, 0, 0, 0)])


def test_diff_rows_compares_occurrence_counts_on_both_sides(frame):
    left_df = frame("k int, v string", (1, None), (1, None), (2, "a"), (3, "same"))
    right_df = frame("v string, k int", (None, 1), ("A", 2), ("same", 3))
    assert_rows(
        compare.diff_rows(left_df, right_df),
        [(1, None, 2, 1), (2, "a", 1, 0), (2, "A", 0, 1)],
    )
    with pytest.raises(SchemaError, match="bigint"):
        compare.diff_rows(left_df, frame("k bigint, v string"))


def test_diff_cells_uses_null_safe_comparison(frame):
    left_df = frame(
        "k int, a string, b int", (1, "x", None), (2, None, 5), (3, "only left", 0)
    )
    right_df = frame(
        "k int, a string, b int", (1, "x ", 7), (2, None, 5), (4, "only right", 0)
    )
    assert_rows(
        compare.diff_cells(left_df, right_df, "k"),
        [(1, "a", "x", "x ", 1, 2), (1, "b", None, "7", None, 1)],
    )
