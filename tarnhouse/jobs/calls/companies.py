"""Match calls to customer companies by phone number.

Phone numbers are deduplicated before matching, and every rule uses an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    explode,
    inline,
    length,
    lit,
    ltrim,
    struct,
    substr,
    upper,
)

from tarnhouse.functions.hashing import hash_key
from tarnhouse.functions.logic import label
from tarnhouse.functions.phones import normalize_entered_number
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import with_standard_country
from tarnhouse.jobs.calls.records import get_active_sessions
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import substring_join, lookup, drop_null_rows
from tarnhouse.operators.staging import stage
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.dimensions import upsert_dimension
from tarnhouse.tables.warehouse import Warehouse

# Number of leading digits (e.g. a country code) each rule strips from the (call, directory) numbers.
PREFIX_RULES = {1: (0, 0), 2: (0, 1), 3: (0, 2), 4: (2, 0)}
CONTAINMENT_RULE = 5
# Shorter numbers would produce false-positive substring matches.
MIN_CONTAINMENT_DIGITS = 8


def extract_customer_numbers(records: DataFrame) -> DataFrame:
    """Return each active session's ``call_number``: the caller's if inbound, the dialled number if outbound."""
    number = label("call_direction", {"inbound": col("ani"), "outdial": col("dnis")})
    return get_active_sessions(records).select(
        "sid", normalize_entered_number(number).alias("call_number")
    )


def build_phone_directory(accounts: DataFrame) -> DataFrame:
    """Map each contact's ``listed_number`` to the most recently modified account that lists it."""
    raw_number = explode(concat("contacts.phone", "contacts.mobile")).alias("typed")
    numbers = accounts.select("account_id", "modified_at", raw_number).withColumn(
        "listed_number", normalize_entered_number("typed")
    )
    sort_order = (desc_nulls_last("modified_at"), asc("account_id"))
    directory = first_per_key(
        drop_null_rows(numbers, "listed_number"), "listed_number", *sort_order
    )
    return directory.select("listed_number", "account_id")


def _match_by_prefix(numbers: DataFrame, directory: DataFrame) -> DataFrame:
    def explode_variants(column_name: str, side_index: int) -> Column:
        variants = (
            struct(
                lit(rule).alias("match_rule"),
                substr(column_name, lit(prefix_lengths[side_index] + 1)).alias(
                    "digits"
                ),
            )
            for rule, prefix_lengths in PREFIX_RULES.items()
        )
        return inline(array(*variants))

    call_variants = numbers.select("call_number", explode_variants("call_number", 0))
    directory_variants = directory.select(
        "account_id", explode_variants("listed_number", 1)
    )
    return lookup(
        call_variants, directory_variants, "match_rule, digits", "inner"
    ).drop("digits")


def _match_by_containment(numbers: DataFrame, directory: DataFrame) -> DataFrame:
    long_numbers = numbers.filter(length("call_number") >= MIN_CONTAINMENT_DIGITS)
    forward_matches = substring_join(
        long_numbers, "call_number", directory, "listed_number"
    )
    reverse_matches = substring_join(
        directory, "listed_number", long_numbers, "call_number"
    )
    return (
        union_by_name([forward_matches, reverse_matches])
        .groupBy("call_number")
        .agg(F.min("account_id").alias("lowest"), F.max("account_id").alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select(
            "call_number",
            lit(CONTAINMENT_RULE).alias("match_rule"),
            col("lowest").alias("account_id"),
        )
    )


def match_companies(calls: DataFrame, directory: DataFrame) -> DataFrame:
    """Link each call to an account using the first matching rule."""
    numbers = drop_null_rows(calls.select("call_number"), "call_number").distinct()
    sort_order = asc("match_rule"), asc("account_id")
    prefix_matches = stage(
        first_per_key(_match_by_prefix(numbers, directory), "call_number", *sort_order)
    )
    matches = union_by_name(
        [
            prefix_matches,
            _match_by_containment(
                numbers.join(prefix_matches, "call_number", "anti"), directory
            ),
        ]
    )
    return lookup(calls, matches, "call_number", "inner").select(
        "sid", "account_id", "match_rule"
    )


@job
def call_company_bridge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link calls to CRM accounts by exact number, then with prefixes stripped, then by unambiguous substring match."""
    inputs = Inputs(spark, input_dir)
    calls = stage(extract_customer_numbers(inputs["call_records"]))
    directory = stage(build_phone_directory(filter_by_source(inputs.accounts, ["CRM"])))
    return (
        Warehouse(spark, output_dir)
        .table("silver_call_companies")
        .overwrite(match_companies(calls, directory))
    )


def build_company_dimension(accounts: DataFrame, control: ControlSheet) -> DataFrame:
    """Return accounts that have a name, with a surrogate key and standardized country.

    Leading question marks in names are encoding artifacts and are stripped.
    """
    return (
        with_standard_country(accounts, control)
        .select(
            hash_key("account_id", "source_system").alias("company_key"),
            "account_id",
            upper(ltrim("account_name", lit("?"))).alias("company_name"),
            coalesce("country", lit("Unknown")).alias("country"),
        )
        .filter(col("company_name") != "")
    )


@job
def call_company_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company dimension from CRM accounts for use with the call-company bridge table."""
    inputs = Inputs(spark, input_dir)
    companies = build_company_dimension(
        filter_by_source(inputs.accounts, ["CRM"]), inputs.control
    )
    return upsert_dimension(
        Warehouse(spark, output_dir).table("silver_companies"),
        companies,
        "company_key",
        source="CRM",
    )
