"""Profiling reports on raw source data, including duplicates and superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    month,
    sort_array,
    struct,
    year,
)
from pyspark.sql.types import StringType

from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.operators.columns import columns_of_type, union_by_name
from tarnhouse.operators.compare import diff_cells, diff_rows
from tarnhouse.operators.dedup import earliest_batch, latest_batch
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.quality import profile_text
from tarnhouse.operators.schemas import Schema, detect_schema_drift
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs, current_accounts
from tarnhouse.tables.warehouse import Warehouse

EXTRACT_KEY = ("source_system", "extract_no", "account_id")
COMPARED_COLUMNS = ("account_name", "status")
SAMPLE_KEYS = 50
# The date column that determines the reporting period for each interface.
PERIOD_DATES = {
    "order_extracts": "request_date",
    "inventory_lots": "snapshot_date",
    "supply_orders": "exported_at",
}
EXPECTED_CLAIM_SCHEMA = {
    "claim_id": "bigint",
    "distributor": "string",
    "postal_code": "int",
    "invoiced_on": "date",
    "quantity": "int",
    "amount": "decimal(18,2)",
    "currency": "string",
}


def find_duplicate_accounts(extracts: DataFrame) -> DataFrame:
    """Return rows with duplicate keys within an extract, flagging the one that deduplication keeps on load."""
    values = struct(*COMPARED_COLUMNS)
    key_stats = extracts.groupBy(*EXTRACT_KEY).agg(
        count("*").alias("copies"),
        F.max("row_id").alias("last_row"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    duplicates = lookup(
        extracts,
        key_stats.filter(col("copies") > 1),
        EXTRACT_KEY,
        "inner",
        match_nulls=True,
    )
    is_latest = col("row_id") == col("last_row")
    return duplicates.select(
        "row_id", *EXTRACT_KEY, "copies", is_latest.alias("kept"), "conflicting"
    )


@job
def duplicate_key_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report accounts that an extract holds more than once, with a short summary for the source's owners."""
    warehouse = Warehouse(spark, output_dir)
    duplicates = find_duplicate_accounts(Inputs(spark, input_dir)["account_extracts"])
    report = warehouse.table("quality_duplicate_accounts").overwrite(duplicates)
    top_duplicate_keys = (
        report.filter("kept").orderBy(desc("copies"), *EXTRACT_KEY).limit(SAMPLE_KEYS)
    )
    sample = top_duplicate_keys.agg(
        sort_array(collect_list(struct(*EXTRACT_KEY, "copies")))
    ).scalar()
    summary = report.agg(
        count("*").alias("duplicate_rows"), count_if("kept").alias("duplicate_keys")
    )
    warehouse.table("quality_duplicate_accounts_summary").overwrite(
        summary.withColumn("sample", sample)
    )
    return report


@job
def column_null_profile(
    spark: SparkSession, input_dir: str, table: str = "order_extracts"
) -> DataFrame:
    """Count the null, blank and distinct values in every string column of a raw table."""
    return profile_text(Inputs(spark, input_dir)[table])


@job
def control_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return counts and total quantities per interface and month for reconciliation with the source system."""
    inputs = Inputs(spark, input_dir)

    def aggregate_by_month(interface: str, date_col: str) -> DataFrame:
        group_cols = (
            lit(interface).alias("interface_name"),
            year(date_col).alias("period_year"),
        )
        return (
            inputs[interface]
            .groupBy(*group_cols, month(date_col).alias("period_month"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("item_code").alias("item_count"),
                total("quantity").alias("quantity_total"),
            )
        )

    return union_by_name(
        aggregate_by_month(interface, date_col)
        for interface, date_col in PERIOD_DATES.items()
    )


@job
def extract_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report rows added or removed between the first and last account extracts, counting duplicates."""
    extracts = Inputs(spark, input_dir)["account_extracts"]
    first = earliest_batch(extracts, "extract_no")
    last = latest_batch(extracts, "extract_no")
    return diff_rows(
        first.select(*ACCOUNT_KEY, *COMPARED_COLUMNS),
        last.select(*ACCOUNT_KEY, *COMPARED_COLUMNS),
    )


@job
def extract_cell_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each string value that changed between the first and last extracts, for accounts present in both."""
    extracts = Inputs(spark, input_dir)["account_extracts"]
    first, last = (
        current_accounts(get_batch(extracts, "extract_no")).select(
            "account_id", *columns_of_type(extracts, StringType)
        )
        for get_batch in (earliest_batch, latest_batch)
    )
    return diff_cells(first, last, ACCOUNT_KEY)


@job
def schema_drift_report(
    spark: SparkSession,
    input_dir: str,
    table: str = "pos_claims",
    declared: Schema = EXPECTED_CLAIM_SCHEMA,
) -> DataFrame:
    """Compare a raw table with its declared schema and count the values that would be lost in casting."""
    return detect_schema_drift(Inputs(spark, input_dir)[table], declared)
