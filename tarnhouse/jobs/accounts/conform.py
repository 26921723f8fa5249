"""The silver account dimension: accounts from all source systems with a common schema and surrogate key."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substr, trim, when

from tarnhouse.functions.dates import parse_date, plausible
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import normalize_integer_id
from tarnhouse.functions.text import tidy
from tarnhouse.jobs import job
from tarnhouse.operators.cleaning import clean_values, standardise_codes
from tarnhouse.operators.columns import reorder_columns
from tarnhouse.operators.dedup import duplicate_keys, latest_batch, latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import (
    DELETED,
    filter_active_rows,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.plans.deliveries import DELIVERED_ROWS, deliveries
from tarnhouse.sources.control import ControlSheet, first_in_sheet_order
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs, filter_by_source
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

ALL_ACCOUNTS = "silver_all_accounts"
ACCOUNT_KEYS = EntityKeys(
    "account_key", "account_id", {"parent_key": "parent_id"}, source="source_system"
)
ACCOUNT_SCHEMA = {
    "account_key": "string",
    "parent_key": "string",
    "source_system": "string",
    "extract_no": "int",
    "account_id": "bigint",
    "account_number": "string",
    "account_name": "string",
    "parent_name": "string",
    "customer_type": "string",
    "status": "string",
    "forecast_group": "string",
    "ecommerce": "boolean",
    "country": "string",
    "sales_region": "string",
    "global_region": "string",
    "market_type": "string",
    "created_on": "date",
    "modified_at": "timestamp_ntz",
}
# Date formats used by the source systems.
DATE_PATTERNS = ("yyyy-MM-dd", "dd-MM-yyyy", "M/d/yyyy")
# Each source has a country mapping in the control sheet, identified by this prefix plus the source name.
COUNTRY_LIST_PREFIX = "COUNTRY_"
REGION_LISTS = {"global_region": "REGIONS", "market_type": "MARKET_TYPE"}


def is_internal_customer() -> Column:
    """Return whether a raw account is an intercompany customer."""
    return is_true(trim("customer_type") == "I")


def customer_group() -> Column:
    """Return the account's group for demand forecasts and rebate agreements, defaulting to ``Other``."""
    return coalesce(tidy("forecast_group"), lit("Other")).alias("forecast_group")


def conform_accounts(
    accounts: DataFrame, date_patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Clean raw accounts, add surrogate keys and cast to the dimension schema."""
    derived_columns = {
        "account_number": normalize_integer_id("account_number"),
        "customer_type": when(is_internal_customer(), "Internal").otherwise("External"),
        "forecast_group": customer_group(),
        "ecommerce": is_true(col("ecommerce_flag") == "YES"),
        "created_on": plausible(parse_date("created_on", *date_patterns)),
    }
    cleaned = clean_values(accounts, but=[*ACCOUNT_KEY, *REGION_LISTS]).withColumns(
        derived_columns
    )
    return conform_to_schema(ACCOUNT_KEYS.attach(cleaned), ACCOUNT_SCHEMA)


def with_standard_country(accounts: DataFrame, control: ControlSheet) -> DataFrame:
    """Standardize country names using each source's mapping in the control sheet."""
    source = substr("table_id", lit(len(COUNTRY_LIST_PREFIX) + 1))
    country_mapping = (
        control.rows.filter(col("table_id").startswith(COUNTRY_LIST_PREFIX))
        .groupBy(source.alias("source_system"), col("key_value").alias("country"))
        .agg(first_in_sheet_order("cvalue").alias("standard"))
    )
    return standardise_codes(
        accounts, "country", country_mapping, within="source_system"
    )


def read_accounts_with_id(inputs: Inputs, *sources: str) -> DataFrame:
    """Read extract rows with a non-null account id, optionally filtered by source."""
    return filter_by_source(
        drop_null_rows(inputs["account_extracts"], "account_id"), sources
    )


@job
def erp_account_conform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: str = "ERP1",
    incremental: bool = True,
    date_patterns: Sequence[str] = DATE_PATTERNS[:1],
) -> DataFrame:
    """Conform and upsert one ERP's accounts one extract at a time, soft-deleting those missing from an extract.

    An incremental run loads only extracts that arrived since the last run. A full refresh rebuilds the table from
    the first extract and publishes it atomically. Duplicate accounts within an extract are reported, and the
    latest row is kept.
    """
    extracts = read_accounts_with_id(Inputs(spark, input_dir), source)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(f"silver_{source.lower()}_accounts")
    duplicates_table = warehouse.table(
        f"{table.name}_duplicates", partition_by="extract_no", gather=False
    )
    natural_key = ["extract_no", "account_id"]
    conformed = conform_accounts(
        latest_per_key(extracts, natural_key, by="row_id"), date_patterns
    )
    accounts = reorder_columns(add_audit_columns(conformed, source=source))
    watermarks = warehouse.watermarks(table.name)
    is_incremental_load = incremental and table.exists()
    with nullcontext() if is_incremental_load else table.as_one_change("rebuild"):
        if not is_incremental_load:
            watermarks.reset()
            table.overwrite(
                with_unknown_member(accounts.limit(0), "unknown"),
                audit=make_metrics_audit(**{DELIVERED_ROWS: {}}),
            )
        for extract in deliveries(extracts, "extract_no", new_to=table):
            duplicates_table.replace_partitions(
                duplicate_keys(extracts.filter(extract.rows), natural_key)
            )
            table.upsert(
                accounts.filter(extract.rows),
                "account_key",
                missing="flag",
                audit=make_metrics_audit(**extract.notes),
            )
    new_extracts = watermarks.numbered_after(extracts, "source_system", "extract_no")
    watermarks.advance(new_extracts, lit(source), "modified_at", "extract_no")
    attributes = (
        "account_number",
        "account_name",
        "customer_type",
        "forecast_group",
        "ecommerce",
        "created_on",
    )
    return table.read().select(
        "account_key", "account_id", *attributes, col(DELETED).alias("deleted")
    )


def conform_crm_accounts(extract: DataFrame, control: ControlSheet) -> DataFrame:
    """Deduplicate and conform one CRM extract, adding region, market type and parent account name."""
    accounts = latest_per_key(extract, "account_id", by="row_id")
    parents = accounts.select(
        col("account_id").alias("parent_id"), col("account_name").alias("parent_name")
    )
    enriched = control.with_labels(accounts, "sales_region", **REGION_LISTS)
    return conform_accounts(lookup(enriched, parents, "parent_id"))


@job
def crm_account_conform(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform and upsert the latest CRM account extract, soft-deleting accounts missing from it."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    extract = latest_batch(read_accounts_with_id(inputs, "CRM"), "extract_no")
    warehouse.table("silver_crm_accounts_duplicates").overwrite(
        duplicate_keys(extract, "account_id")
    )
    accounts = reorder_columns(
        add_audit_columns(conform_crm_accounts(extract, inputs.control), source="CRM")
    )
    merged = warehouse.table("silver_crm_accounts").upsert(
        with_unknown_member(accounts, "unknown"), "account_key", missing="flag"
    )
    attributes = ("account_name", "global_region", "market_type", "parent_name")
    return filter_active_rows(merged, "account_key").select(
        "account_id", "account_key", *attributes
    )


def get_latest_extract_numbers(extracts: DataFrame) -> DataFrame:
    """Return the latest extract number per source as ``last_extract``."""
    return stage(
        extracts.groupBy("source_system").agg(F.max("extract_no").alias("last_extract"))
    )


def get_latest_account_states(extracts: DataFrame, control: ControlSheet) -> DataFrame:
    """Return the latest record per account, flagged as deleted if missing from its source's latest extract."""
    latest = conform_accounts(
        latest_per_key(extracts, ACCOUNT_KEY, by="extract_no, row_id")
    )
    accounts = lookup(
        add_audit_columns(with_standard_country(latest, control)),
        get_latest_extract_numbers(extracts),
        "source_system",
    )
    return accounts.withColumn(DELETED, col("extract_no") < col("last_extract")).drop(
        "last_extract"
    )


@job
def account_source_union(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Combine the accounts of all source systems into one dimension, partitioned by source.

    If ``sources`` is given, only those sources are reloaded; other sources' partitions are left untouched.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    extracts = read_accounts_with_id(inputs, *sources)
    accounts = reorder_columns(get_latest_account_states(extracts, inputs.control))
    table = warehouse.table(ALL_ACCOUNTS, partition_by="source_system", gather=False)
    table.replace_partitions(with_unknown_member(accounts, "unknown"))
    warehouse.watermarks(table.name).advance(
        extracts, col("source_system"), "modified_at", "extract_no"
    )
    attributes = (
        "account_name",
        "country",
        "created_on",
        col(DELETED).alias("deleted"),
    )
    return table.read().select("account_key", *ACCOUNT_KEY, *attributes)


def retire_account_source(
    spark: SparkSession, warehouse_dir: str, source: str
) -> DataFrame:
    """Delete a decommissioned source from the combined account dimension and return the table history."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(ALL_ACCOUNTS)
    table.delete_where(col("source_system") == source)
    warehouse.watermarks(ALL_ACCOUNTS).reset(source)
    return table.history()
