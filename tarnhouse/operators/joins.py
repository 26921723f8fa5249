"""Joins of facts to dimensions, validity periods and keywords.

These joins never force a broadcast without measuring the input first. Spark broadcasts an input that is below its
broadcast threshold, and otherwise shuffles both inputs and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
)

from tarnhouse.functions.logic import all_of, named
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.dedup import duplicate_keys, first_per_key
from tarnhouse.operators.staging import stage

MAX_BROADCAST_BYTES = 64 * 1024**2
_BYTES_PER_ROW, _BYTES_PER_VALUE = 32, 16


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Return a conservative estimate of the broadcast size of the given columns, in bytes per row."""
    lengths = (
        coalesce(octet_length(named(name).cast("string")), lit(0)) for name in columns
    )
    return sum(lengths, lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(columns)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the DataFrame and return whether it is small enough to broadcast."""
    return (
        rows.agg(F.sum(estimate_row_bytes(rows.columns))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def drop_null_rows(rows: DataFrame, columns: Names) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(
        all_of(named(name).isNotNull() for name in parse_column_names(columns))
    )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Names,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a dimension on same-named columns, in a way that allows skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if no other operator relies on the join's
    shuffles. A plain equi-join shares them with any upstream or downstream aggregate or window on the same key,
    leaving the skewed key in one task. A null-safe join is planned on derived keys, so its shuffles are never
    shared. Null keys still don't match unless ``match_nulls`` is set.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    join_keys = parse_column_names(on)
    if not match_nulls:
        dim_df = drop_null_rows(dim_df, join_keys)
        if how in ("inner", "semi"):
            fact_df = drop_null_rows(fact_df, join_keys)
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(join_keys)}
    join_condition = all_of(
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return fact_df.join(dim_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_matches(
    fact_df: DataFrame,
    reference_df: DataFrame,
    on: Names,
    flag: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a boolean column for whether each fact's key exists in ``reference_df``, without duplicating facts."""
    keys_df = (
        reference_df.select(*map(named, parse_column_names(on)))
        .distinct()
        .withColumn(flag, lit(True))
    )
    return lookup(fact_df, keys_df, on, match_nulls=match_nulls).withColumn(
        flag, col(flag).isNotNull()
    )


def drop_duplicate_rows(rows: DataFrame, keys: Names) -> DataFrame:
    """Deduplicate like ``distinct``, optimized for wide rows with few duplicate keys.

    If the duplicate keys fit in a broadcast, only rows with those keys are shuffled in full.
    """
    dup_keys_df = stage(duplicate_keys(rows, keys).drop("copies"), "repeated")
    if not fits_broadcast(dup_keys_df):
        return rows.distinct()
    unique_df, dup_df = (
        lookup(rows, broadcast(dup_keys_df), keys, how, match_nulls=True)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(dup_df.distinct())


def with_group_aggregates(rows: DataFrame, by: Names, *aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group.

    Aggregates and joins back, because a window would shuffle an entire group to one task.
    """
    return lookup(
        rows,
        rows.groupBy(*parse_column_names(by)).agg(*aggregates),
        by,
        match_nulls=True,
    )


def filter_min_with_ties(rows: DataFrame, by: Names, value: str) -> DataFrame:
    """Keep all rows with their group's minimum value: a skew-safe ``rank() = 1`` with nulls last."""
    with_min_df = with_group_aggregates(rows, by, F.min(value).alias("_smallest"))
    return with_min_df.filter(col(value).eqNullSafe(col("_smallest"))).drop("_smallest")


def point_in_time_join(
    fact_df: DataFrame,
    periods_df: DataFrame,
    on: Names,
    day: str,
    prefer: Sequence[Column],
) -> DataFrame:
    """Left join each fact to the period that is valid on its date.

    ``periods_df`` contains the ``on`` columns and inclusive ``valid_from`` and ``valid_to`` dates. If periods
    overlap, the first in ``prefer`` order is used. The range condition is evaluated once per distinct key and
    date, so its cost per key is bounded by the number of dates rather than the number of facts.
    """
    keys = parse_column_names(on)
    probe_keys = [*keys, day]
    bounds = ["valid_from", "valid_to"]
    unique_periods_df = first_per_key(
        drop_null_rows(periods_df, bounds), [*keys, *bounds], *prefer
    )
    dates_df = drop_null_rows(fact_df.select(*probe_keys), probe_keys).distinct()
    matched_df = lookup(unique_periods_df, dates_df, keys, "inner").filter(
        col(day).between(*map(col, bounds))
    )
    return lookup(
        fact_df,
        stage(first_per_key(matched_df, probe_keys, *prefer).drop(*bounds), "valid"),
        probe_keys,
    )


def substring_join(
    text_df: DataFrame, text: str, keyword_df: DataFrame, part: str
) -> DataFrame:
    """Inner join ``text_df`` to ``keyword_df`` where the ``part`` column is a literal substring of ``text``.

    To avoid a cross join, each text is exploded into its substrings of every keyword length, which are then
    equi-joined. This suits short values such as names, codes and numbers. The texts are rebalanced first
    because each one explodes into many rows.
    """
    text_col = col(text)

    def extract_substrings(length: Column) -> Column:
        starts = sequence(lit(1), F.length(text_col) - length + 1)
        return transform(starts, lambda start: substring(text_col, start, length))

    valid_lengths = F.filter("_lengths", lambda length: length <= F.length(text_col))
    substrings_df = (
        text_df.hint("rebalance")
        .withColumn("_lengths", keyword_df.agg(collect_set(F.length(part))).scalar())
        .withColumn(
            part,
            explode(
                array_distinct(flatten(transform(valid_lengths, extract_substrings)))
            ),
        )
        .drop("_lengths")
    )
    return lookup(substrings_df, keyword_df, part, "inner")
