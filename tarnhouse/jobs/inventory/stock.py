"""Current inventory, by lot for the warehouses and by item for the catalogues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count_if, inline, lit, year

from tarnhouse.functions.logic import case_when, is_true
from tarnhouse.functions.numbers import safe_divide
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.products.costs import cost_per_piece
from tarnhouse.jobs.products.units import (
    CASE,
    fixed_unit_size,
    pieces_per_standard_unit,
)
from tarnhouse.operators.columns import drop_internal, reorder_columns
from tarnhouse.operators.dedup import latest_batch
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.stamps import SOURCE, add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.key_map import KeyMap
from tarnhouse.tables.warehouse import Warehouse

AVAILABLE, IN_TRANSIT = "AVAIL", "TRANSIT"
# Customers reject lots with less remaining shelf life than this.
MIN_SHELF_MONTHS = 6
LOT_KEY = (
    "snapshot_date",
    "source_system",
    "warehouse",
    "subinventory",
    "item_code",
    "lot_number",
    "expiry_date",
)
SITE = ("item_code", "warehouse")


def get_lots_on_hand(
    lots: DataFrame, products: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Return quantities and value at cost per lot in the latest snapshot, excluding in-transit and unknown items."""
    on_hand = (
        latest_batch(lots, "snapshot_date")
        .filter(~is_true(col("subinventory") == IN_TRANSIT))
        .groupBy(*LOT_KEY)
        .agg(F.sum("quantity").alias("pieces"))
    )
    items = products.select(
        "item_code",
        "std_uom",
        "costs",
        fixed_unit_size(control, CASE).alias("per_case"),
    )
    pieces = col("pieces")
    expiry = col("expiry_date")
    today = lit(run_date)
    status_rules = [
        (expiry < today, "Expired"),
        (expiry <= add_months(today, MIN_SHELF_MONTHS), "Hold"),
    ]
    return lookup(on_hand.filter(pieces != 0), items, "item_code", "inner").select(
        *on_hand.columns,
        (pieces / pieces_per_standard_unit()).alias("std_quantity"),
        safe_divide(pieces, "per_case").alias("cases"),
        (pieces * cost_per_piece(year("snapshot_date")))
        .cast("decimal(28,4)")
        .alias("stock_value"),
        case_when(status_rules, "Good").alias("lot_status"),
    )


@job
def lot_stock_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report on-hand lots with their value and expiry status, preserving earlier snapshot partitions."""
    inputs = Inputs(spark, input_dir)
    table = Warehouse(spark, output_dir).table(
        "gold_lot_stock", partition_by="snapshot_date", gather=False
    )
    return table.replace_partitions(
        get_lots_on_hand(inputs.lots, inputs.products, inputs.control, run_date)
    )


def get_product_sites(products: DataFrame) -> DataFrame:
    """Return the configured item-warehouse pairs; a pair is inactive if any of its entries is inactive."""
    site_entries = drop_null_rows(
        products.select("item_code", "std_uom", inline("sites")), "warehouse"
    )
    return site_entries.groupBy(*SITE, "std_uom").agg(
        (count_if(col("status") == "Inactive") == 0).alias("active")
    )


def with_available_stock(sites: DataFrame, lots: DataFrame) -> DataFrame:
    """Add the quantity available for sale in the latest snapshot, in the item's standard unit."""
    available_lots = latest_batch(lots, "snapshot_date").filter(
        col("subinventory") == AVAILABLE
    )
    site_stock = lookup(
        sites,
        available_lots.groupBy(*SITE).agg(F.sum("quantity").alias("available")),
        SITE,
    )
    return site_stock.withColumn(
        "available", coalesce("available", lit(0)) / pieces_per_standard_unit()
    )


@job
def product_warehouse_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert available stock per item and warehouse for the catalogues, using a short, stable surrogate key."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    sites = add_audit_columns(get_product_sites(inputs.products), source="SITE")
    key_map = KeyMap(warehouse, "site_key_map")
    key_map.extend(sites, SITE, SOURCE)
    keyed_stock = reorder_columns(
        key_map.attach(
            with_available_stock(sites, inputs.lots), SITE, SOURCE, "site_key"
        )
    )
    return drop_internal(
        warehouse.table("gold_product_warehouses").upsert(
            keyed_stock, "site_key", missing="flag"
        )
    )
