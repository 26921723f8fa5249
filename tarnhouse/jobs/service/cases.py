"""Service cases, quality complaints, defects, credit notes and lost business, conformed across source systems.

The five silver tables share one schema. A complaint references its case, and a defect or credit note its
complaint, through a foreign key. The parent record may come from a different source system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, upper, when

from tarnhouse.functions.hashing import UNKNOWN_KEY, hash_key
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import divide_and_round
from tarnhouse.functions.text import classify, null_if_in, trim_or_unknown, tidy
from tarnhouse.jobs import job
from tarnhouse.jobs.orders.terms import MONEY_TYPE
from tarnhouse.jobs.products.dimension import ERP_SOURCES
from tarnhouse.operators.columns import drop_internal, union_by_name
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import (
    flag_matches,
    lookup,
    point_in_time_join,
    drop_null_rows,
)
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import (
    filter_active_rows,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.session import run_concurrently
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.warehouse import Warehouse

# Record IDs are only unique within a source system.
RECORD_KEY_COLUMNS = ("source_system", "record_id")
PARENT_KEY_COLUMNS = ("parent_source", "parent_id")
RECORD_TYPES = ("CASE", "COMPLAINT", "DEFECT", "CREDIT_NOTE", "LOST_BUSINESS")
# Prefix patterns for terminal statuses in all source systems. Any other status is treated as open.
FINAL_STATES = {"(?i)^ *closed": "Closed", "(?i)^ *cancelled": "Cancelled"}


def get_latest_active_records(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, excluding deleted records. Ties go to the last row to arrive."""
    latest = latest_per_key(
        drop_null_rows(versions, "record_id"),
        RECORD_KEY_COLUMNS,
        by="modified_at, row_id",
    )
    return latest.filter(~is_true("deleted"))


def conform_records(
    records: DataFrame, accounts: DataFrame, control: ControlSheet
) -> DataFrame:
    """Add surrogate keys, customer names and USD amounts (at the creation date's CRM rate) to active records.

    A record without an active parent references the unknown member. A missing region defaults to the customer's.
    """
    customers = filter_by_source(accounts, ["CRM"]).select(
        "account_id", "account_name", col("sales_region").alias("home")
    )
    rates = (
        control.entries("CRM_RATE")
        .filter(col("nvalue") > 0)
        .withColumnRenamed("key_value", "currency")
    )
    with_rates = point_in_time_join(
        records.withColumn("created_on", to_date("created_at")),
        rates.select("currency", "nvalue", "valid_from", "valid_to", "row_no"),
        "currency",
        "created_on",
        prefer=[col("row_no")],
    )
    region = coalesce(
        *(null_if_in(upper(tidy(name)), ["ALL"]) for name in ("sales_region", "home"))
    )
    parent_key = when(
        col("has_parent"), hash_key("parent_id", "parent_source")
    ).otherwise(UNKNOWN_KEY)
    flagged = flag_matches(
        with_rates,
        records.select(*RECORD_KEY_COLUMNS).toDF(*PARENT_KEY_COLUMNS),
        PARENT_KEY_COLUMNS,
        "has_parent",
    )
    return lookup(flagged, customers, "account_id").select(
        hash_key("record_id", "source_system").alias("record_key"),
        parent_key.alias("parent_key"),
        hash_key("account_id", lit("CRM")).alias("account_key"),
        hash_key("item_code", lit(ERP_SOURCES[0])).alias("item_key"),
        "record_kind",
        *RECORD_KEY_COLUMNS,
        trim_or_unknown("account_name").alias("account_name"),
        trim_or_unknown(region).alias("sales_region"),
        trim_or_unknown("category").alias("category"),
        classify("status", FINAL_STATES, default="Open").alias("state"),
        "created_on",
        divide_and_round(col("amount"), col("nvalue"), scale=2)
        .cast(MONEY_TYPE)
        .alias("amount_usd"),
        "modified_at",
    )


@job
def service_case_conform(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform service cases, quality complaints, defects, credit notes and lost business from all source systems.

    Each record type is upserted into its own table with an unknown member. Records deleted at the source are
    soft-deleted. Returns the active records from all five tables.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    active_records = stage(
        get_latest_active_records(inputs["service_records"].drop("history"))
    )
    conformed = stage(conform_records(active_records, inputs.accounts, inputs.control))

    def upsert_records(record_type: str) -> DataFrame:
        members = with_unknown_member(
            add_audit_columns(conformed.filter(col("record_kind") == record_type))
        )
        table = warehouse.table(
            f"silver_service_{record_type.lower()}",
            partition_by="source_system",
            gather=False,
        )
        return table.upsert(members, "record_key", missing="flag")

    stored = union_by_name(run_concurrently(spark, upsert_records, RECORD_TYPES))
    warehouse.watermarks("silver_service").advance(
        active_records, col("source_system"), "modified_at"
    )
    return drop_internal(filter_active_rows(stored, "record_key"))
