"""Cleaning of raw telephony records: customer sessions and agent activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from tarnhouse.functions.dates import utc_date, epoch_millis_to_timestamp
from tarnhouse.functions.numbers import clamp_non_negative
from tarnhouse.functions.phones import normalize_dialled_number
from tarnhouse.functions.text import null_if_in, remove_characters
from tarnhouse.jobs import job
from tarnhouse.operators.columns import (
    columns_of_type,
    map_columns,
    rename_columns,
    union_by_name,
    upper_snake_case,
)
from tarnhouse.session import run_concurrently
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

SOURCE_NAME = "CTI"
SESSION, ACTIVITY = "CSR", "AAR"
CLEAN_TABLES = {SESSION: "silver_clean_sessions", ACTIVITY: "silver_clean_activities"}
# Placeholders that the telephony system writes for missing values and for characters it can't encode.
NULL_LITERALS = ("null", "NA", "na")
ENCODING_ERROR_CHARACTERS = "?\N{REPLACEMENT CHARACTER}"


def normalize_nulls(records: DataFrame) -> DataFrame:
    """Replace ``NULL_LITERALS`` with null in all string columns except ``sid`` and ``record_type``."""
    string_columns = set(columns_of_type(records, StringType)) - {"sid", "record_type"}
    return map_columns(
        records, string_columns, lambda column: null_if_in(column, NULL_LITERALS)
    )


def get_records_by_type(records: DataFrame, record_type: str) -> DataFrame:
    """Return records of the given type, deduplicated by ``sid`` and with nulls normalized."""
    return normalize_nulls(
        records.filter(col("record_type") == record_type).dropDuplicates(["sid"])
    )


def get_active_sessions(records: DataFrame) -> DataFrame:
    """Return the customer sessions that are not soft-deleted."""
    return get_records_by_type(
        records.filter(coalesce("deleted_record", lit(0)) == 0), SESSION
    )


def call_date() -> Column:
    """Return the UTC date of a record's start timestamp."""
    return utc_date(epoch_millis_to_timestamp("cstts"))


def clean_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates, parse epoch timestamps, and normalize nulls, durations, agent names and phone numbers."""
    cleaned_columns = {
        "started_at": epoch_millis_to_timestamp("cstts"),
        "ended_at": epoch_millis_to_timestamp("cetts"),
        "duration": clamp_non_negative("duration"),
        "agent_name": remove_characters("agent_name", ENCODING_ERROR_CHARACTERS),
        "ani": normalize_dialled_number("ani"),
        "dnis": normalize_dialled_number("dnis"),
    }
    return (
        normalize_nulls(records.distinct())
        .withColumns(cleaned_columns)
        .drop("cstts", "cetts")
    )


@job
def call_records_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the call records and write one table per record type, with upper-case column names.

    Unrecognized record types go to a catch-all table, so no data is lost if the telephony system adds new ones.
    """
    warehouse = Warehouse(spark, output_dir)
    records = rename_columns(
        clean_records(Inputs(spark, input_dir)["call_records"]), upper_snake_case
    )
    record_type = col("RECORD_TYPE")
    table_filters = {
        table_name: record_type == type_code
        for type_code, table_name in CLEAN_TABLES.items()
    }
    table_filters["silver_clean_other_call_records"] = ~record_type.isin(*CLEAN_TABLES)

    def write_table(table_name: str) -> DataFrame:
        return warehouse.table(table_name).overwrite(
            records.filter(table_filters[table_name])
        )

    written_records = union_by_name(run_concurrently(spark, write_table, table_filters))
    value_columns = (
        "record_type",
        "started_at",
        "ended_at",
        "duration",
        "agent_name",
        "ani",
        "dnis",
    )
    return rename_columns(written_records, str.lower).select("sid", *value_columns)
