"""Cleaning and normalization of string columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from tarnhouse.functions.logic import ColumnOrName, as_column, case_when, label

# Manually entered placeholders for missing values; matched case-insensitively.
PLACEHOLDERS = ("", "-", "n/a", "not provided", "not avail")
# Null markers written by export tools; matched exactly.
NULL_LITERALS = ("null", "NaN", "\\N")
# Characters that are not allowed in a column name or product code.
NON_IDENTIFIER_PATTERN = "[^A-Za-z0-9_]"


def null_if_in(
    text: ColumnOrName, exact: Sequence[str] = (), any_case: Sequence[str] = ()
) -> Column:
    """Replace values listed in ``exact`` (case-sensitive) or ``any_case`` (case-insensitive) with null."""
    text = as_column(text)
    is_match = text.isin(list(exact))
    if any_case:
        is_match |= lower(text).isin([value.lower() for value in any_case])
    return when(~is_match, text)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim spaces and replace empty strings with null."""
    return null_if_in(trim(text), [""])


def trim_or_unknown(text: ColumnOrName) -> Column:
    """Trim spaces and replace nulls and empty strings with ``Unknown``."""
    return coalesce(trim_to_null(text), lit("Unknown"))


def tidy(text: ColumnOrName) -> Column:
    """Trim spaces and replace empty strings and the string ``null`` with null."""
    return null_if_in(trim(text), ["", "null"])


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def clean_cell(
    text: ColumnOrName,
    exact: Sequence[str] = NULL_LITERALS,
    any_case: Sequence[str] = PLACEHOLDERS,
) -> Column:
    """Clean a manually entered value: normalize whitespace, then replace placeholders with null."""
    return null_if_in(normalize_whitespace(text), exact, any_case)


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    return translate(text, characters, "")


def sanitize_identifier(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and underscores."""
    return regexp_replace(text, NON_IDENTIFIER_PATTERN, "")


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of cased letters, so ``o'neil-smith`` gives ``O'Neil-Smith``.

    Spark's ``initcap`` starts a word only after a space.
    """

    def capitalize(token: Column) -> Column:
        initial = substring(token, 1, 1)
        # Lowercase the whole token to preserve context-sensitive casing rules, such as the Greek final sigma.
        return concat(upper(initial), substr(lower(token), length(lower(initial)) + 1))

    tokens = regexp_extract_all(text, lit(r"\p{LC}+|\P{LC}+"), 0)
    cased = transform(
        tokens,
        lambda token: when(token.rlike(r"^\p{LC}"), capitalize(token)).otherwise(token),
    )
    return array_join(cased, "")


def starts_with_any(text: ColumnOrName, *prefixes: str) -> Column:
    """Return whether the string starts with any of the prefixes."""
    text = as_column(text)
    has_prefix = text.startswith(prefixes[0])
    for prefix in prefixes[1:]:
        has_prefix |= text.startswith(prefix)
    return has_prefix


def get_path_level(path: ColumnOrName, level: int, separator: str = ">") -> Column:
    """Extract a level (1-based) from a path like ``Region > Country > City``; null if missing or blank."""
    return trim_to_null(split_part(as_column(path), lit(separator), lit(level)))


def build_whole_word_regex(phrase: str) -> str:
    """Build a case-insensitive, whole-word regex for a phrase, allowing any separators between its words."""
    words = re.findall(r"[^\W_]+", phrase)
    if not words:
        raise ValueError(f"There is no word in {phrase!r}.")
    return (
        r"(?iu)(?<![\p{L}\p{N}])" + r"[^\p{L}\p{N}]+".join(words) + r"(?![\p{L}\p{N}])"
    )


def classify(
    text: ColumnOrName,
    patterns: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
    default: str | None = None,
) -> Column:
    """Label a string using an exact-match override, falling back to the first matching regex, then the default."""
    text = as_column(text)
    pattern_label = case_when(
        ((text.rlike(pattern), name) for pattern, name in patterns.items()), default
    )
    return label(text, overrides or {}, pattern_label)
