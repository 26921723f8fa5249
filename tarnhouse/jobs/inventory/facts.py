"""Silver fact tables for inventory and purchase orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from tarnhouse.functions.dates import parse_compact_date, plausible
from tarnhouse.functions.logic import any_of
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.jobs.products.costs import cost_per_piece, is_markup
from tarnhouse.jobs.products.units import with_unit_size
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.stamps import DELETED, MONTH, add_audit_columns
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

STOCK = "silver_inventory"
PURCHASES = "silver_purchase_orders"
LOT_KEY = ("item_code", "warehouse", "subinventory", "lot_number", "snapshot_date")
STOCK_KEYS = EntityKeys(
    "stock_key",
    LOT_KEY,
    {"item_key": "item_code", "warehouse_key": "warehouse"},
    "source_system",
)
STOCK_SCHEMA = {
    "stock_key": "string",
    "item_key": "string",
    "warehouse_key": "string",
    "item_code": "string",
    "warehouse": "string",
    "subinventory": "string",
    "lot_number": "string",
    "snapshot_date": "date",
    "source_system": "string",
    "pieces": "bigint",
    "expiry_date": "date",
    "unit_cost": "decimal(18,4)",
}
PURCHASE_KEYS = EntityKeys(
    "line_key",
    "plan_order_id",
    {
        "item_key": "item_code",
        "warehouse_key": "location_dc",
        "supplier_key": "source_location",
    },
    source="source_system",
)
PURCHASE_SCHEMA = {
    "plan_order_id": "bigint",
    "line_key": "string",
    "item_key": "string",
    "warehouse_key": "string",
    "supplier_key": "string",
    "ship_date": "date",
    "pieces": "double",
    "amount_usd": "decimal(32,4)",
    "source_system": "string",
    "exported_at": "timestamp_ntz",
}


def conform_stock(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate stock by lot and snapshot, and add the snapshot year's standard cost per piece, excluding markup."""
    stock = (
        drop_null_rows(lots, "item_code, warehouse")
        .fillna("Unknown", ["subinventory", "lot_number"])
        .groupBy(*LOT_KEY, "source_system")
        .agg(
            total("quantity").alias("pieces"), F.max("expiry_date").alias("expiry_date")
        )
    )
    unit_cost = cost_per_piece(
        year("snapshot_date"), lambda component: ~is_markup(component)
    )
    costed_stock = lookup(
        stock, products.select("item_code", "costs"), "item_code"
    ).withColumn("unit_cost", unit_cost)
    return conform_to_schema(
        STOCK_KEYS.attach(
            rebalance_by_month(costed_stock, "snapshot_date", "source_system")
        ),
        STOCK_SCHEMA,
    )


@job
def inventory_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = (),
    snapshot: date | None = None,
) -> DataFrame:
    """Conform the stock snapshots of all ERP systems into a lot-level fact table.

    Each source's snapshot fully replaces its stored version. Pass ``sources`` or ``snapshot`` to limit the reload.
    """
    inputs = Inputs(spark, input_dir)
    lots = (
        inputs.lots.filter(col("snapshot_date") == snapshot)
        if snapshot
        else inputs.lots
    )
    stock = add_audit_columns(
        conform_stock(filter_by_source(lots, sources), inputs.products),
        month_of="snapshot_date",
    )
    table = Warehouse(spark, output_dir).table(
        STOCK, partition_by=["source_system", MONTH], gather=False
    )
    table.upsert(
        stock,
        "stock_key",
        missing="delete",
        within=["source_system", MONTH, "snapshot_date"],
    )
    return drop_internal(table.read())


def conform_purchases(
    exports: DataFrame, products: DataFrame, control: ControlSheet, source: str
) -> DataFrame:
    """Return the latest exported version of each purchase order, with surrogate keys, piece count and USD amount."""
    orders = latest_per_key(
        exports.filter(col("order_kind") == "PURCHASE"),
        "plan_order_id",
        by="exported_at",
    )
    enriched_orders = with_unit_size(
        lookup(orders, products.select("item_code", "uom_rates"), "item_code"), control
    )
    derived_columns = {
        "source_system": lit(source),
        "ship_date": plausible(parse_compact_date("ship_date")),
        "pieces": col("quantity") * col("unit_size"),
        "amount_usd": col("quantity") * col("unit_price"),
    }
    return conform_to_schema(
        PURCHASE_KEYS.attach(
            rebalance_by_month(
                enriched_orders.withColumns(derived_columns), "ship_date"
            )
        ),
        PURCHASE_SCHEMA,
    )


@job
def purchase_order_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: str = "ERP1",
) -> DataFrame:
    """Upsert purchase orders from new planning exports, and soft-delete those missing from the latest export."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    exports = inputs["supply_orders"]

    def build_orders(df: DataFrame) -> DataFrame:
        return add_audit_columns(
            conform_purchases(df, inputs.products, inputs.control, source),
            month_of="ship_date",
        )

    table = warehouse.table(PURCHASES, ["source_system", MONTH], gather=False).create(
        build_orders(exports).schema
    )
    if new_batches := list(
        deliveries(exports, "exported_at", new_to=table, merge_late=True)
    ):
        new_records = exports.filter(any_of(batch.rows for batch in new_batches))
        latest_batch = new_batches[-1]
        orders = build_orders(new_records).withColumn(DELETED, ~latest_batch.rows)
        table.upsert(
            orders,
            "line_key",
            missing="flag",
            audit=make_metrics_audit(**latest_batch.notes),
        )
        warehouse.watermarks(table.name).advance(
            new_records, lit(source), "exported_at"
        )
    return drop_internal(table.read().withColumn("deleted", col(DELETED))).drop(
        "source_system", "exported_at"
    )
