"""Reports on the planning system's latest supply plan for warehouses, buyers and carriers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    last_day,
    lit,
    md5,
    min_by,
    to_date,
    when,
)

from tarnhouse.functions.dates import (
    parse_compact_date,
    calendar_months_between,
    is_past_retention,
    saturday_on_or_after,
    weekday_ordinal,
)
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.planning.masters import is_location_type, get_transit_routes
from tarnhouse.jobs.planning.supply import INBOUND_KINDS
from tarnhouse.operators.joins import (
    lookup,
    filter_min_with_ties,
    with_group_aggregates,
    drop_null_rows,
)
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

HORIZON = range(1, 13)
# Only plans generated in the first weeks of a month are reported.
REPORTED_WEEKS = 2


def aggregate_planned_quantities(supply_plan: DataFrame) -> DataFrame:
    """Pivot planned quantities per item and warehouse by horizon month, using each month's largest source."""
    date_cols = {
        "generation_date": saturday_on_or_after("exported_at"),
        "ship_date": parse_compact_date("ship_date"),
    }
    orders = drop_null_rows(
        supply_plan.withColumns(date_cols), "item_code, location_dc, ship_date"
    ).filter(
        (col("order_kind") == "PLANNED")
        & (weekday_ordinal("generation_date") <= REPORTED_WEEKS)
    )
    group_key = ("item_code", "location_dc", "uom", "generation_date")
    month_offset = calendar_months_between("generation_date", "ship_date").alias(
        "offset"
    )
    source_totals = orders.groupBy(*group_key, "source_location", month_offset).agg(
        F.sum("quantity").alias("quantity")
    )
    month_cols = (
        F.max(when(col("offset") == month, col("quantity"))).alias(f"m{month}")
        for month in HORIZON
    )
    return source_totals.groupBy(*group_key).agg(*month_cols)


@job
def planned_order_horizon(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report planned order quantities for the next twelve months, ignoring exports from a month's later weeks."""
    horizon = aggregate_planned_quantities(Inputs(spark, input_dir).supply_plan)
    table = Warehouse(spark, output_dir).table(
        "gold_planned_order_horizon", "generation_date", gather=False
    )
    return table.replace_partitions(horizon)


def aggregate_monthly_plan(supply_plan: DataFrame) -> DataFrame:
    """Aggregate planned orders by route, resource and ship month."""
    date_cols = {
        "generation_date": saturday_on_or_after("exported_at"),
        "ship_date": parse_compact_date("ship_date"),
    }
    orders = drop_null_rows(
        supply_plan.filter(col("order_kind") == "PLANNED").withColumns(date_cols),
        "ship_date",
    )
    route_key = ("item_code", "location_dc", "source_location")
    month = last_day("ship_date").alias("planned_month")
    return orders.groupBy(
        "generation_date", *route_key, "resource_id", "uom", month
    ).agg(total("quantity").alias("quantity"), count("*").alias("order_count"))


@job
def planned_order_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retention_months: int = 13,
) -> DataFrame:
    """Store the latest plan's monthly totals as a weekly snapshot to track plan drift; purge expired snapshots."""
    table = Warehouse(spark, output_dir).table(
        "silver_planned_order_summary", "generation_date", gather=False
    )
    stored = table.replace_partitions(
        aggregate_monthly_plan(Inputs(spark, input_dir).supply_plan)
    )
    table.delete_where(is_past_retention("generation_date", run_date, retention_months))
    return stored


def consolidate_purchase_proposals(supply_plan: DataFrame) -> DataFrame:
    """Group purchase proposals by destination, vendor, planner and shipment.

    Warehouse transfers and drop shipments are excluded because they are ordered through other processes.
    """
    proposals = supply_plan.filter(
        (col("order_kind") == "PURCHASE")
        & ~is_location_type("source_location", "Warehouse")
        & ~is_location_type("location_dc", "Drop ship")
    )
    planner = coalesce("planner_id", lit(""))
    shipment = coalesce("shipment_id", col("plan_order_id").cast("string"))
    group_id = md5(
        concat_ws("|", "location_dc", "source_location", planner, shipment)
    ).alias("group_id")
    lines = proposals.groupBy(group_id, "item_code", "uom").agg(
        total("quantity").alias("quantity"),
        count("*").alias("order_count"),
        F.max(parse_compact_date("ship_date")).alias("ship_date"),
    )
    return with_group_aggregates(
        lines, "group_id", F.max("ship_date").alias("need_by_date")
    ).drop("ship_date")


@job
def purchase_order_grouping(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group purchase proposals into purchase orders, each with one need-by date, for upload to the ERP."""
    orders = consolidate_purchase_proposals(Inputs(spark, input_dir).supply_plan)
    return (
        Warehouse(spark, output_dir)
        .table("interface_purchase_orders")
        .overwrite(orders)
    )


def build_purchase_date_history(
    supply_orders: DataFrame, supply_plan: DataFrame
) -> DataFrame:
    """Compare each open purchase order's current ship date with its first exported ship date."""
    parsed_orders = supply_orders.withColumn(
        "ship_date", parse_compact_date("ship_date")
    )
    original_dates = parsed_orders.groupBy("plan_order_id").agg(
        to_date(F.min("exported_at")).alias("first_planned_on"),
        min_by(
            "ship_date", when(col("ship_date").isNotNull(), col("exported_at"))
        ).alias("first_ship_date"),
    )
    orders = supply_plan.filter(
        (col("order_kind") == "PURCHASE") & (col("quantity") > 0)
    ).select(
        "plan_order_id",
        "item_code",
        col("source_location").alias("vendor"),
        "location_dc",
        "quantity",
        "uom",
        parse_compact_date("ship_date").alias("ship_date"),
    )
    days_slipped = datediff("ship_date", "first_ship_date")
    return orders.join(original_dates, "plan_order_id", "left").withColumn(
        "days_slipped", days_slipped
    )


@job
def purchase_order_dates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish open purchase orders for buyers, with slippage against the original ship date."""
    inputs = Inputs(spark, input_dir)
    orders = build_purchase_date_history(inputs["supply_orders"], inputs.supply_plan)
    return Warehouse(spark, output_dir).publish("gold_purchase_order_dates", orders)


def get_shipments_in_transit(
    supply_plan: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Return shipped inbound orders, estimating arrival from the route's longest valid transit time."""
    as_of_date = lit(run_date)
    inbound = supply_plan.filter(col("order_kind").isin(*INBOUND_KINDS))
    shipped = inbound.withColumn("shipped_on", parse_compact_date("ship_date")).filter(
        col("shipped_on") <= as_of_date
    )
    routes = (
        get_transit_routes(control)
        .filter(
            as_of_date.between(
                coalesce("valid_from", as_of_date), coalesce("valid_to", as_of_date)
            )
        )
        .groupBy("source_location", col("destination").alias("location_dc"))
        .agg(F.max("days").cast("int").alias("transit_days"))
    )
    expected_on = date_add("shipped_on", col("transit_days"))
    return (
        lookup(shipped, routes, "source_location, location_dc")
        .select(
            "plan_order_id",
            "item_code",
            "location_dc",
            "quantity",
            "shipped_on",
            "transit_days",
        )
        .fillna({"transit_days": 0})
        .withColumns({"expected_on": expected_on, "overdue": expected_on < as_of_date})
    )


@job
def in_transit_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report shipped purchase and transfer orders with their expected arrival date and an overdue flag."""
    inputs = Inputs(spark, input_dir)
    shipments = get_shipments_in_transit(inputs.supply_plan, inputs.control, run_date)
    return Warehouse(spark, output_dir).table("gold_in_transit").overwrite(shipments)


def find_lowest_offers(supply_plan: DataFrame) -> DataFrame:
    """Return all lowest-priced vendors per item and unit, with the savings from buying all volume at that price."""
    price = col("unit_price")
    item_key = ("item_code", "uom")
    orders = supply_plan.filter(
        (col("order_kind") == "PURCHASE") & (col("quantity") > 0) & (price > 0)
    )
    valid_orders = drop_null_rows(
        orders.withColumnRenamed("source_location", "vendor"), [*item_key, "vendor"]
    )
    offers = valid_orders.groupBy(*item_key, "vendor").agg(
        F.min(price).alias("unit_price"),
        F.sum("quantity").alias("quantity"),
        F.sum(col("quantity") * price).alias("spend"),
    )
    savings = F.sum("spend") - F.sum("quantity") * F.min(price)
    aggregates = count("*").alias("vendor_count"), savings.cast("decimal(32,4)").alias(
        "possible_saving_usd"
    )
    return filter_min_with_ties(
        with_group_aggregates(offers, item_key, *aggregates), item_key, "unit_price"
    ).drop("spend")


@job
def cheapest_vendors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest plan's lowest-priced vendors per item for buyers, including ties."""
    offers = find_lowest_offers(Inputs(spark, input_dir).supply_plan)
    return Warehouse(spark, output_dir).publish("gold_cheapest_vendors", offers)
