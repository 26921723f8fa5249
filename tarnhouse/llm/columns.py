"""Spark expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_count,
    translate,
)
from pyspark.sql.types import ArrayType, DataType

from tarnhouse.functions.logic import named

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    """Return a document's text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def word_count() -> Column:
    """Return the number of words in a document's text, or 0 if the text is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``doc_id`` and ``text`` into the ``others`` struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(named, docs.drop("doc_id", "text").columns)).alias("others"),
    )


def unpack_extra_columns(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_extra_columns``, dropping any columns added after packing."""
    return packed.select("doc_id", "text", "others.*").select(*map(named, columns))


def attach(
    df: DataFrame, lookup_df: DataFrame, on: dict[str, Column], struct_name: str
) -> DataFrame:
    """Left join ``lookup_df`` as a single struct column, null for unmatched rows, to avoid name collisions.

    ``on`` maps the join keys of ``lookup_df`` to expressions on ``df``. The join is null-safe. Its shuffles aren't
    shared with other operators, so adaptive query execution can split skewed partitions.
    """
    packed = lookup_df.select(F.struct(*lookup_df.columns).alias(struct_name))
    return df.join(
        packed,
        [value.eqNullSafe(col(struct_name)[key]) for key, value in on.items()],
        "left",
    )


def array_literal(value: object, data_type: str | DataType) -> Column:
    """Build a single constant expression from a list of any length and nesting depth."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small config table in the query plan as a literal, so that reading it doesn't start a Python worker."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, ArrayType(struct)))
    )


def sample_lowest_hashes(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic training sample: the rows with the lowest ``draw`` (a 64-bit hash), in ascending order.

    Rows with hashes far above the expected cutoff are filtered out first, so that tasks don't each send a full sample.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(1, df.count()))
    return (
        df.filter(col("draw") <= 2.0**63 * (2 * fraction - 1))
        .orderBy("draw")
        .limit(sample_size)
    )
