"""Supply planning feeds: open orders and opening stock."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array_size, col, last_day, lit, trunc

from tarnhouse.functions.logic import case_when
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.orders.terms import has_status, is_booked
from tarnhouse.jobs.products.catalogue import PLANNED_ITEM_TYPES
from tarnhouse.jobs.products.successors import substitute_items
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

OPEN_STATUSES = ("BOOKED", "AWAITING_SHIPPING")
INBOUND_KINDS = ("PURCHASE", "TRANSFER")
# Expiry only matters within the planning horizon; lots expiring later share one placeholder date beyond it.
HORIZON_MONTHS = 18
BEYOND_HORIZON_OFFSET = timedelta(days=734)


def build_supply_documents(
    order_lines: DataFrame, supply_plan: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Union open customer, purchase and transfer orders into one schema, mapping items to their successors."""
    inbound_orders = supply_plan.filter(col("order_kind").isin(*INBOUND_KINDS)).select(
        col("order_kind").alias("doc_type"),
        col("plan_order_id").alias("doc_id"),
        "item_code",
        col("location_dc").alias("warehouse"),
        "quantity",
        "uom",
        col("source_location").alias("vendor"),
    )
    customer_orders = order_lines.filter(
        is_booked() & has_status(*OPEN_STATUSES)
    ).select(
        lit("CUSTOMER").alias("doc_type"),
        col("line_id").alias("doc_id"),
        "item_code",
        "warehouse",
        "quantity",
        "uom",
    )
    documents = union_by_name([inbound_orders, customer_orders]).filter(
        col("quantity") > 0
    )
    superseded_items = products.filter(array_size("successors") > 0).select(
        "item_code", "successors"
    )
    substituted = substitute_items(
        lookup(documents, superseded_items, "item_code"), run_date
    )
    flagged = lookup(
        substituted,
        products.select("item_code", lit(True).alias("in_master")),
        "item_code",
    )
    return flagged.fillna({"in_master": False}).withColumnRenamed(
        "warehouse", "location_code"
    )


@job
def supply_documents_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export all open orders to supply planning; copy those with no product master match to an error table."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    documents = build_supply_documents(
        inputs.order_lines, inputs.supply_plan, inputs.products, run_date
    )
    exported = warehouse.table("interface_supply_documents").overwrite(documents)
    warehouse.table("interface_supply_document_errors").overwrite(
        exported.filter(~col("in_master"))
    )
    return exported


def calculate_opening_stock(
    lots: DataFrame, products: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Sum the run month's usable stock by item, warehouse and expiry date, mapping items to their successors."""
    as_of_date = lit(run_date)
    expiry = col("expiry_date")
    usable_lots = drop_null_rows(lots, "subinventory").filter(
        col("snapshot_date").between(trunc(as_of_date, "month"), last_day(as_of_date))
        & (col("quantity") > 0)
        & (expiry.isNull() | (expiry >= as_of_date))
    )
    available_lots = lookup(
        usable_lots,
        control.members("EXCLUDED_STOCK", "subinventory", run_date),
        "subinventory",
        "anti",
    )
    planned_items = products.filter(
        col("item_type").isNull() | col("item_type").isin(*PLANNED_ITEM_TYPES)
    )
    stock = lookup(
        available_lots,
        planned_items.select("item_code", "successors"),
        "item_code",
        "inner",
    )
    horizon_end = add_months(as_of_date, HORIZON_MONTHS)
    planned_expiry = case_when(
        [
            (expiry.isNull(), horizon_end),
            (expiry > horizon_end, run_date + BEYOND_HORIZON_OFFSET),
        ],
        expiry,
    )
    return (
        substitute_items(stock, run_date, keep_discontinued=True)
        .groupBy("item_code", "warehouse", planned_expiry.alias("expiry_date"))
        .agg(F.sum("quantity").alias("quantity"))
    )


@job
def opening_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export available stock to supply planning, excluding lots that are expired, on hold or in transit."""
    inputs = Inputs(spark, input_dir)
    stock = calculate_opening_stock(
        inputs.lots, inputs.products, inputs.control, run_date
    )
    return (
        Warehouse(spark, output_dir)
        .table("interface_opening_inventory")
        .overwrite(stock)
    )
