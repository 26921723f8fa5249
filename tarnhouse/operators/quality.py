"""Data quality checks. Results are returned as rows, so one failure doesn't mask others."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from tarnhouse.errors import DataQualityError
from tarnhouse.functions.logic import ColumnOrName, all_of, any_of, as_column, named
from tarnhouse.functions.numbers import share, total
from tarnhouse.operators.columns import (
    Names,
    columns_of_type,
    parse_column_names,
    union_by_name,
)
from tarnhouse.operators.joins import flag_matches
from tarnhouse.operators.schemas import create_single_row_df
from tarnhouse.operators.stamps import DELETED, LOADED_AT

MAX_DELETED_PERCENT = 50
MAX_COUNT_GAP_PERCENT = 5
MAX_AGE_DAYS = 7
_MAX_FAILURES_SHOWN = 20


@dataclass(frozen=True)
class Check:
    """A named metric and its pass condition, both as aggregate expressions."""

    name: str
    observed: Column
    passed: Column


def never(name: str, violation: Column) -> Check:
    """Check that no row meets the condition."""
    violation_count = count_if(violation)
    return Check(name, violation_count, violation_count == 0)


def not_empty() -> Check:
    """Check that there is at least one row."""
    return Check("not_empty", count("*"), count("*") > 0)


def not_null(columns: Names, name: str = "key_not_null") -> Check:
    """Check that the columns contain no nulls."""
    return never(
        name, any_of(named(column).isNull() for column in parse_column_names(columns))
    )


def unique(columns: Names) -> Check:
    """Check that non-null keys are unique. The metric is the number of duplicate rows beyond the first per key."""
    keys = [named(column) for column in parse_column_names(columns)]
    duplicate_count = count_if(
        all_of(key.isNotNull() for key in keys)
    ) - count_distinct(*keys)
    return Check("key_unique", duplicate_count, duplicate_count == 0)


def deleted_share(
    deleted_count: Column, total_count: Column, max_percent: int = MAX_DELETED_PERCENT
) -> Check:
    """Check for mass deletion, as caused by a truncated extract. The metric is the rounded percentage deleted."""
    percent = bround(share(deleted_count * 100, total_count))
    return Check("deleted_share", percent, percent <= max_percent)


def fresh(
    name: str,
    timestamp_col: ColumnOrName,
    run_date: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> Check:
    """Check that the latest row is at most ``max_age_days`` old. The metric is 1 if stale, otherwise 0."""
    age_days = datediff(lit(run_date), F.max(as_column(timestamp_col)).cast("date"))
    is_stale = coalesce(age_days > max_age_days, lit(False))
    return Check(name, is_stale.cast("int"), ~is_stale)


def counts_reconcile(
    source_count: Column | int, active_count: Column | int
) -> Column | bool:
    """Return whether the source row count exceeds the target's active row count by at most the tolerance."""
    return source_count * 100 <= active_count * (100 + MAX_COUNT_GAP_PERCENT)


def stored_table_checks(keys: Names) -> list[Check]:
    """Return the standard checks for a table with audit columns."""
    return [
        not_empty(),
        not_null(keys),
        unique(keys),
        not_null([LOADED_AT, DELETED], "stamps_not_null"),
        deleted_share(count_if(DELETED), count("*")),
    ]


def run_checks(df: DataFrame, checks: Iterable[Check], per: Names = ()) -> DataFrame:
    """Evaluate all checks in one aggregation, returning ``check_name``, ``observed`` and ``passed`` per group."""
    group_cols = parse_column_names(per)
    result_structs = (
        struct(
            lit(check.name).alias("check_name"),
            check.observed.cast("bigint").alias("observed"),
            check.passed.alias("passed"),
        )
        for check in checks
    )
    summary_df = df.groupBy(*group_cols).agg(array(*result_structs).alias("outcomes"))
    return summary_df.select(*group_cols, inline("outcomes"))


def require_passed(results_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any check failed, listing the first few failures."""
    failures = (
        results_df.filter(~col("passed")).drop("passed").take(_MAX_FAILURES_SHOWN)
    )
    if failures:
        raise DataQualityError(
            "Failed checks: " + "; ".join(str(row.asDict()) for row in failures)
        )


def check_referential_integrity(
    references: Mapping[str, tuple[DataFrame, DataFrame, Names]],
) -> DataFrame:
    """Count null and orphaned foreign keys for each named ``(fact_df, dim_df, join_keys)``.

    Facts are pre-aggregated by key, so only distinct keys are joined.
    """

    def check_foreign_key(
        name: str, fact_df: DataFrame, dim_df: DataFrame, on: Names
    ) -> DataFrame:
        keys = parse_column_names(on)
        key_counts_df = flag_matches(
            fact_df.groupBy(*keys).agg(count("*").alias("facts")), dim_df, keys, "found"
        )
        has_null_key = any_of(col(key).isNull() for key in keys)
        is_orphan = ~has_null_key & ~col("found")
        return key_counts_df.agg(
            lit(name).alias("check_name"),
            total("facts").alias("checked_rows"),
            total("facts", has_null_key).alias("null_rows"),
            total("facts", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    results_df = union_by_name(
        check_foreign_key(name, *reference) for name, reference in references.items()
    )
    return results_df.withColumn("passed", col("null_rows") + col("orphan_rows") == 0)


def profile_text(df: DataFrame) -> DataFrame:
    """Compute exact total, null, blank and distinct counts for every string column in a single scan."""
    columns = columns_of_type(df, StringType)
    unpivoted_df = df.unpivot(
        [], [named(name) for name in columns], "column_name", "value"
    )
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("cells")
    )
    # Add an uncounted placeholder row per column so that an empty table's columns still appear in the result.
    placeholder_df = create_single_row_df(
        df.sparkSession, explode(lit(columns)).alias("column_name")
    )
    value = col("value")
    return (
        union_by_name([value_counts_df, placeholder_df])
        .groupBy("column_name")
        .agg(
            total("cells").alias("row_count"),
            total("cells", value.isNull()).alias("null_count"),
            total("cells", trim(value) == "").alias("empty_count"),
            count(value).alias("distinct_count"),
        )
    )
