"""URL filtering with any number of allow and block rules, using only native Spark expressions.

A pattern is a host with an optional path prefix, such as ``example.com/en/``. It matches that host and all its
subdomains. ``*`` matches any characters within the host or within the path. Each rule is indexed by the literal
token that appears in the fewest URLs. Joining a URL's tokens to this index yields candidate rules, and only their
regular expressions are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from tarnhouse.llm.columns import ascii_lower, attach, unique_column_name
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token next to a wildcard may match only part of a URL token, so it can't be used as an index key.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens. Used as the index key for rules with no complete token.
_CATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if missing or null."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``, without normalising it."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )


def _explode_url_tokens(addresses_df: DataFrame) -> DataFrame:
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN_PATTERN), 0))
    return addresses_df.withColumn(
        "token", explode(array_append(tokens, _CATCH_ALL_TOKEN))
    )


def index_rules(rules_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``expression`` and least frequent ``token`` in the addresses."""
    host = ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    path_regex = when(path == "", lit(r"(?:/|\z)")).otherwise(
        _wildcard_to_regex(path, ".*")
    )
    prefix_pattern = concat(host, path, when(path == "", "").otherwise("*"))
    tokens = array_append(
        regexp_extract_all(prefix_pattern, lit(_WHOLE_TOKEN_PATTERN), 0),
        _CATCH_ALL_TOKEN,
    )
    rule_tokens_df = rules_df.filter(
        (col("rule") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        "rule",
        "verdict",
        concat(
            lit(r"(?s)\A(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"), path_regex
        ).alias("expression"),
        explode(tokens).alias("token"),
    )
    counts_df = (
        lookup(
            _explode_url_tokens(addresses_df),
            rule_tokens_df.select("token"),
            "token",
            "semi",
        )
        .groupBy("token")
        .count()
    )
    order_by = (
        col("token") == _CATCH_ALL_TOKEN,
        col("count").asc_nulls_first(),
        -length("token"),
        col("token"),
    )
    return first_per_key(
        lookup(rule_tokens_df, counts_df, "token"), ["rule", "verdict"], *order_by
    ).drop("count")


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, otherwise: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each row's ``url``.

    ``rules_df`` has a ``rule`` pattern and a ``verdict`` (allow or block); rows missing either are ignored. Ties on
    length prefer block rules, then the rule that sorts last. If nothing matches, as for a null URL, the rule is null
    and the verdict defaults to ``otherwise``. Addresses are deduplicated, so each host and path is evaluated once.
    """
    url = col("url")
    temp_column = unique_column_name(pages_df, "match")
    address = concat(url_host(url), url_path(url))
    addresses_df = stage(
        pages_df.select(address.alias("address"))
        .filter(col("address") != "")
        .distinct(),
        "urls",
    )
    candidates_df = lookup(
        _explode_url_tokens(addresses_df),
        stage(index_rules(rules_df, addresses_df), "url-rules"),
        "token",
        "inner",
    )
    matched_df = candidates_df.filter(regexp_instr("address", col("expression")) > 0)
    longest_df = matched_df.groupBy("address").agg(
        F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    )
    # Not staged: URLs compress so well that file-based size estimates would make Spark broadcast too many rows.
    verdicts_df = longest_df.select("address", "best.rule", "best.verdict")
    rule = col(temp_column)["rule"]
    verdict = coalesce(col(temp_column)["verdict"], lit(otherwise))
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": rule,
        "verdict": verdict,
    }
    return (
        attach(pages_df, verdicts_df, {"address": address}, temp_column)
        .withColumns(new_columns)
        .drop(temp_column)
    )
