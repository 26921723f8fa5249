"""Parsers for delimited and fixed-width landing files. All fields are strings, and empty fields are null."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    inline,
    lit,
    lpad,
    nullif,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from tarnhouse.errors import SchemaError
from tarnhouse.functions.logic import named
from tarnhouse.functions.text import null_if_in, trim_to_null
from tarnhouse.sources.landing import FILE_COLUMNS, POSITION, lines

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Dialect:
    """A feed's field separator and the escape character for double quotes inside quoted fields."""

    separator: str = ","
    escape: str = '"'

    @property
    def _cell_pattern(self) -> str:
        # Possessive quantifiers never backtrack, so long fields match in linear time without growing the stack.
        escape = re.escape(self.escape)
        inner_pattern = (
            '[^"]++|""' if self.escape == '"' else f'[^"{escape}]++|{escape}(?s:.)'
        )
        return rf'(?:"(?:{inner_pattern})*+")?[^{re.escape(self.separator)}\r\n]*+'

    @property
    def _record_pattern(self) -> str:
        return rf"(?=[^\r\n]){self._cell_pattern}(?:{re.escape(self.separator)}{self._cell_pattern})*+"

    def first_record(self, content: Column) -> Column:
        """Extract a file's first non-empty record without scanning the remaining content."""
        return regexp_extract(content, self._record_pattern, 0)

    def records(self, content: Column) -> Column:
        """Split file content into non-empty records, preserving line breaks inside quoted fields."""
        quoted_records = regexp_extract_all(content, lit(self._record_pattern), 0)
        return when(content.contains('"'), quoted_records).otherwise(lines(content))

    def cells(self, record: Column) -> Column:
        """Split a record into a variable-length array of unquoted, unescaped fields."""
        separator = re.escape(self.separator)
        escape = re.escape(self.escape)

        def unquote(field: Column) -> Column:
            inner = regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
            return when(
                field.startswith('"'),
                regexp_replace(inner, f'{escape}(["{escape}])', "$1"),
            ).otherwise(field)

        terminated_record = concat(record, lit(self.separator))
        unquoted = transform(
            regexp_extract_all(
                terminated_record, lit(f"({self._cell_pattern}){separator}")
            ),
            unquote,
        )
        fields = when(record.contains('"'), unquoted).otherwise(
            split(record, separator)
        )
        return transform(fields, lambda field: null_if_in(field, [""]))


CSV = Dialect()


def parse_with_columns(
    files_df: DataFrame,
    columns: Sequence[str],
    dialect: Dialect = CSV,
    header: bool = True,
) -> DataFrame:
    """Parse files into the given columns by position. Missing fields are null and extra fields are ignored."""
    records_df = files_df.select(
        *FILE_COLUMNS,
        posexplode(dialect.records(col("content"))).alias(POSITION, "record"),
    )
    schema = ", ".join(f"`{name}` string" for name in columns)
    parsed = from_csv(
        "record", schema, {"sep": dialect.separator, "escape": dialect.escape}
    )
    data_df = records_df.filter(col(POSITION) >= int(header))
    # The generator blocks predicate pushdown, so each record is parsed once regardless of downstream use.
    return data_df.select(*FILE_COLUMNS, POSITION, inline(array(parsed)))


def parse_with_headers(
    files_df: DataFrame, dialect: Dialect = CSV, first_heading: str | None = None
) -> DataFrame:
    """Parse files with varying columns, returning each row's ``cells`` and its file's ``header`` as arrays.

    The header is the first record or, if ``first_heading`` is set, the first record anywhere in the file whose
    first field equals it. Files without a header produce no rows.
    """
    parsed_df = files_df.select(
        *FILE_COLUMNS,
        transform(dialect.records(col("content")), dialect.cells).alias("rows"),
    )

    def is_header(fields: Column, position: Column) -> Column:
        return (
            position == 0
            if first_heading is None
            else get(fields, 0).eqNullSafe(first_heading)
        )

    with_header_df = parsed_df.withColumn("header", get(F.filter("rows", is_header), 0))
    records_df = with_header_df.select(
        *FILE_COLUMNS, "header", posexplode_outer("rows").alias(POSITION, "cells")
    )
    # One predicate over both the generator's input and output prevents pushdown, which would parse each file again.
    is_data = when(col("header").isNotNull(), ~is_header(col("cells"), col(POSITION)))
    return records_df.filter(is_data)


def get_header_columns(files_df: DataFrame, dialect: Dialect = CSV) -> list[str]:
    """Return the distinct column names in the files' first records, ordered by position."""
    header = dialect.cells(dialect.first_record(col("content")))
    header_fields_df = files_df.select(
        posexplode(header).alias("place", "heading")
    ).dropna()
    column_positions = (
        header_fields_df.groupBy("heading")
        .agg(F.min("place").alias("place"))
        .take(MAX_COLUMNS + 1)
    )
    if len(column_positions) > MAX_COLUMNS:
        raise SchemaError(
            f"The files name over {MAX_COLUMNS} columns; they seem to lack their header lines."
        )
    return [
        row.heading
        for row in sorted(column_positions, key=lambda row: (row.place, row.heading))
    ]


def cell_under(*headings: str) -> Column:
    """Return the field for the first of ``headings`` present in a ``parse_with_headers`` row's header, or null."""
    positions = (
        nullif(array_position("header", heading), lit(0)) for heading in headings
    )
    return try_element_at("cells", coalesce(*positions).cast("int"))


def split_fixed_width(
    df: DataFrame, line_col: str, widths: Mapping[str, int]
) -> DataFrame:
    """Replace ``line_col`` with its fixed-width fields, trimmed of spaces. Widths are in characters."""
    start_positions = dict(
        zip(widths, accumulate(widths.values(), initial=1), strict=False)
    )
    fields = {
        name: trim_to_null(substring(line_col, start_positions[name], width))
        for name, width in widths.items()
    }
    return df.withColumns(fields).drop(line_col)


def parse_fixed_width(files_df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Parse headerless fixed-width files. Widths are in characters."""
    lines_df = files_df.select(
        *FILE_COLUMNS, posexplode(lines(col("content"))).alias(POSITION, "_line")
    )
    return split_fixed_width(lines_df, "_line", widths)


def format_fixed_width(widths: Mapping[str, int]) -> Column:
    """Format columns as a right-aligned fixed-width line. Values that don't fit raise an error and are never truncated."""

    def pad_field(name: str, width: int) -> Column:
        text = coalesce(named(name).cast("string"), lit(""))
        error_expr = raise_error(
            concat(
                lit(f"{name} must be one line of up to {width} characters, unlike: "),
                text,
            )
        )
        return when(
            text.rlike(rf"^[^\r\n]{{0,{width}}}\z"), lpad(text, width, " ")
        ).otherwise(error_expr)

    return concat(*(pad_field(name, width) for name, width in widths.items()))
