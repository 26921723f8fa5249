"""Master data feeds for the planning system: locations, sourcing rules and bills of materials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    posexplode,
    when,
)

from tarnhouse.functions.arrays import array_field_max, array_exists
from tarnhouse.functions.logic import case_when
from tarnhouse.functions.numbers import divide_and_round
from tarnhouse.functions.text import starts_with_any, trim_to_null
from tarnhouse.jobs import job
from tarnhouse.jobs.products.units import with_unit_size
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.dedup import max_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.control import ControlSheet, first_in_sheet_order
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

# Location code prefixes by location type.
LOCATION_PREFIXES = {"Plant": ("PL", "EM"), "Warehouse": ("DC",), "Drop ship": ("DS",)}
# Default lead times when the control sheet has none. The second is a sentinel meant to stand out to planners.
DAYS_BETWEEN_WAREHOUSES = 7
DAYS_ON_UNKNOWN_ROUTE = 222


def is_location_type(code_col: str, location_type: str) -> Column:
    """Return whether the code in ``code_col`` belongs to the given location type."""
    return starts_with_any(code_col, *LOCATION_PREFIXES[location_type])


def build_locations(
    order_extracts: DataFrame, inventory_lots: DataFrame, supply_orders: DataFrame
) -> DataFrame:
    """Return each distinct location code with its type and flags for the sources that reference it."""
    codes_by_source = {
        "in_orders": order_extracts.select("warehouse"),
        "in_inventory": inventory_lots.select("warehouse"),
        "in_supply": supply_orders.select(
            explode(array("location_dc", "source_location"))
        ),
    }
    codes = union_by_name(
        df.toDF("code").withColumn("seen", lit(flag))
        for flag, df in codes_by_source.items()
    ).distinct()
    location_type = case_when(
        ((is_location_type("location_code", name), name) for name in LOCATION_PREFIXES),
        "Other",
    )
    source_flags = (
        bool_or(col("seen") == flag).alias(flag) for flag in codes_by_source
    )
    return (
        drop_null_rows(
            codes.withColumn("location_code", trim_to_null("code")), "location_code"
        )
        .groupBy("location_code")
        .agg(location_type.alias("location_type"), *source_flags)
    )


@job
def location_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every location referenced by orders, inventory or plans, so the planning system rejects none."""
    inputs = Inputs(spark, input_dir)
    locations = build_locations(
        inputs["order_extracts"], inputs["inventory_lots"], inputs["supply_orders"]
    )
    return (
        Warehouse(spark, output_dir).table("interface_locations").overwrite(locations)
    )


def get_transit_routes(control: ControlSheet) -> DataFrame:
    """Return the control sheet's transit times, in whole ``days``, from ``source_location`` to ``destination``."""
    routes = control.entries("TRANSIT").withColumnsRenamed(
        {"key_value": "source_location", "cvalue": "destination"}
    )
    return routes.withColumn("days", col("nvalue").cast("bigint"))


def build_lanes(control: ControlSheet) -> DataFrame:
    """Deduplicate routes, keeping the transit days of the first entry in sheet order."""
    routes = drop_null_rows(get_transit_routes(control), "source_location, destination")
    return routes.groupBy("source_location", "destination").agg(
        first_in_sheet_order("days").alias("days")
    )


def routings(products: DataFrame) -> DataFrame:
    """Return the hours per unit for each item and resource, taking the maximum if entries conflict."""
    entries = drop_null_rows(
        products.select("item_code", inline("routings")), "resource_id"
    )
    return max_per_key(entries, "item_code, resource_id")


def _is_manufacturing_site(site: Column) -> Column:
    return site.make_buy == "Make"


def _get_active_sites(products: DataFrame) -> DataFrame:
    """Return one row per item and warehouse with no inactive entry, filtering ``sites`` to that warehouse."""
    warehouses = array_distinct(array_compact("sites.warehouse"))
    return (
        products.select(
            "item_code", "origin", "sites", explode(warehouses).alias("warehouse")
        )
        .withColumn(
            "sites", F.filter("sites", lambda site: site.warehouse == col("warehouse"))
        )
        .filter(~array_exists("sites", lambda site: site.status == "Inactive"))
    )


def build_sourcing_rules(products: DataFrame, control: ControlSheet) -> DataFrame:
    """Resolve the source per item and active warehouse: made on site, else exception source, else default plant."""
    sources = {
        "make": when(array_exists("sites", _is_manufacturing_site), col("warehouse")),
        "exception": array_min("sites.exception_source"),
        "default": col("origin"),
    }
    sourcing_cols = {
        "scenario": case_when(
            ((source.isNotNull(), name) for name, source in sources.items()),
            "unsourced",
        ),
        "source_location": coalesce(*sources.values()),
    }
    routes = build_lanes(control).withColumnRenamed("destination", "warehouse")
    is_warehouse_transfer = is_location_type(
        "source_location", "Warehouse"
    ) & is_location_type("warehouse", "Warehouse")
    default_days = when(is_warehouse_transfer, DAYS_BETWEEN_WAREHOUSES).otherwise(
        DAYS_ON_UNKNOWN_ROUTE
    )
    lead_time_rules = [
        (
            col("scenario") == "make",
            array_field_max("sites", "lead_days", _is_manufacturing_site),
        ),
        (col("source_location").isNotNull(), coalesce("days", default_days)),
    ]
    return lookup(
        _get_active_sites(products).withColumns(sourcing_cols),
        routes,
        "source_location, warehouse",
    ).select(
        "item_code",
        "warehouse",
        *sourcing_cols,
        case_when(lead_time_rules).alias("lead_days"),
    )


@job
def sourcing_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the make-or-buy scenario, source location and lead time for each item and warehouse."""
    inputs = Inputs(spark, input_dir)
    table = Warehouse(spark, output_dir).table("interface_sourcing")
    return table.overwrite(build_sourcing_rules(inputs.products, inputs.control))


def build_bill_of_materials(products: DataFrame, control: ControlSheet) -> DataFrame:
    """Build a single-level BOM per active manufacturing site, with usage in component pieces per parent piece."""
    manufacturing_sites = F.filter(
        "sites", lambda site: _is_manufacturing_site(site) & (site.status == "Active")
    )
    bom_lines = (
        products.withColumn(
            "warehouses", array_distinct(array_compact(manufacturing_sites.warehouse))
        )
        .filter(array_size("warehouses") > 0)
        .select(
            "item_code",
            "warehouses",
            "uom_rates",
            posexplode("components").alias("place", "entry"),
        )
        .select(
            col("item_code").alias("parent_item"),
            "warehouses",
            "uom_rates",
            "place",
            "entry.*",
        )
    )
    with_parent_size = with_unit_size(
        drop_null_rows(bom_lines, "component_code"),
        control,
        "parent_uom",
        "parent_size",
    )
    component_rates = products.select(
        col("item_code").alias("component_code"), "uom_rates"
    )
    with_component_size = with_unit_size(
        lookup(with_parent_size.drop("uom_rates"), component_rates, "component_code"),
        control,
    )
    usage_rate = divide_and_round(
        col("quantity") * col("unit_size"),
        col("parent_quantity") * col("parent_size"),
        scale=5,
    )
    return with_component_size.select(
        "parent_item",
        explode("warehouses").alias("warehouse"),
        (col("place") + 1).alias("sequence_no"),
        col("component_code").alias("component_item"),
        usage_rate.cast("decimal(20,5)").alias("usage_rate"),
    )


@job
def product_structure_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export BOMs of manufactured items to supply planning, with both parents and components measured in pieces."""
    inputs = Inputs(spark, input_dir)
    bom = build_bill_of_materials(inputs.products, inputs.control)
    return (
        Warehouse(spark, output_dir)
        .table("interface_product_structures")
        .overwrite(bom)
    )
