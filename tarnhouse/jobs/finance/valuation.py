"""Inventory valuation and purchase price variance at standard cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tarnhouse.functions.arrays import ElementPredicate
from tarnhouse.functions.numbers import safe_divide, total
from tarnhouse.jobs import job
from tarnhouse.jobs.inventory.stock import AVAILABLE
from tarnhouse.jobs.orders.terms import MONEY_TYPE
from tarnhouse.jobs.products.costs import cost_per_piece, is_costed, is_markup
from tarnhouse.jobs.products.units import pieces_per_standard_unit, with_unit_size
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse


def calculate_stock_value(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Value the stock of each item in ``products`` by snapshot and warehouse, at the snapshot year's standard cost."""
    stock = lots.groupBy("snapshot_date", "warehouse", "item_code").agg(
        total("quantity").alias("total_pieces"),
        total("quantity", col("subinventory") == AVAILABLE).alias("available_pieces"),
    )
    pieces = col("total_pieces")
    year = F.year("snapshot_date")
    return lookup(
        stock, products.select("item_code", "std_uom", "costs"), "item_code", "inner"
    ).select(
        *stock.columns,
        (pieces / pieces_per_standard_unit()).alias("std_quantity"),
        (pieces * cost_per_piece(year)).cast("decimal(28,4)").alias("stock_value"),
        (pieces * cost_per_piece(year, is_markup))
        .cast("decimal(28,4)")
        .alias("markup_value"),
    )


@job
def inventory_valuation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value month-end stock at standard cost, and report the markup to eliminate on consolidation."""
    inputs = Inputs(spark, input_dir)
    stock = add_audit_columns(
        calculate_stock_value(inputs.lots, inputs.products), month_of="snapshot_date"
    )
    return drop_internal(
        Warehouse(spark, output_dir)
        .table("gold_inventory_valuation", MONTH)
        .overwrite(stock)
    )


def calculate_price_variances(
    supply_plan: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Calculate each purchase order's price variance against the item's standard cost, excluding markup."""
    purchases = supply_plan.filter(col("order_kind") == "PURCHASE")
    matched_purchases = lookup(
        purchases,
        products.select("item_code", "uom_rates", "costs"),
        "item_code",
        "inner",
    )
    year = F.year("exported_at")

    def sum_costs(component_filter: ElementPredicate) -> Column:
        return when(
            is_costed(year), coalesce(cost_per_piece(year, component_filter), lit(0))
        )

    cost_columns = {
        "standard_cost": sum_costs(lambda component: ~is_markup(component)),
        "markup": sum_costs(is_markup),
    }
    variance = col("quantity") * (
        col("unit_price") - col("unit_size") * col("standard_cost")
    )
    return (
        with_unit_size(matched_purchases, control)
        .withColumns(cost_columns)
        .select(
            "plan_order_id",
            *cost_columns,
            safe_divide("unit_price", "unit_size").alias("piece_price"),
            variance.cast(MONEY_TYPE).alias("price_variance"),
        )
    )


@job
def purchase_price_variance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the price variance of each planned purchase against its standard cost."""
    inputs = Inputs(spark, input_dir)
    variances = calculate_price_variances(
        inputs.supply_plan, inputs.products, inputs.control
    )
    return (
        Warehouse(spark, output_dir)
        .table("gold_purchase_price_variance")
        .overwrite(variances)
    )
