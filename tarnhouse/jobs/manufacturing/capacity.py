"""Production line capacity and its consumption by the supply plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tarnhouse.functions.arrays import array_field_max
from tarnhouse.functions.dates import parse_date, saturday_on_or_after
from tarnhouse.functions.numbers import whole_number
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.planning.masters import is_location_type
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.dedup import pivot_first_values
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.ordering import with_period_end
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.delimited import parse_with_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import deduplicate_by_arrival
from tarnhouse.tables.warehouse import Warehouse

PRODUCTION_LINE_KEY = ("line", "plant", "style")
VERSION_KEY = (*PRODUCTION_LINE_KEY, "begin_date")
CAPACITY_COLUMNS = (
    *PRODUCTION_LINE_KEY,
    "effective_date",
    "daily_output",
    "secondary_link",
    "third_link",
)
LINKED_RESOURCE_COLUMNS = ("second_resource", "third_resource")


def build_capacity_periods(files: DataFrame, run_date: date) -> DataFrame:
    """Convert capacity versions to validity periods, adding linked-resource rows for the current version."""
    versions = parse_with_columns(files, CAPACITY_COLUMNS).withColumn(
        "begin_date", parse_date("effective_date")
    )
    periods = with_period_end(
        deduplicate_by_arrival(drop_null_rows(versions, VERSION_KEY), VERSION_KEY),
        PRODUCTION_LINE_KEY,
        "begin_date",
        "end_date",
    )
    is_current = lit(run_date).between(col("begin_date"), col("end_date"))
    resources = {
        "Primary": col("line"),
        "Secondary": when(is_current, col("secondary_link")),
        "Sec Secondary": when(is_current, col("third_link")),
    }
    daily_output = coalesce(whole_number("daily_output"), lit(0)).alias("daily_output")
    return (
        periods.withColumns(resources)
        .unpivot(
            [*VERSION_KEY, "end_date", "daily_output"],
            list(resources),
            "resource_type",
            "resource_id",
        )
        .dropna(subset="resource_id")
        .select(*VERSION_KEY, "resource_type", "end_date", "resource_id", daily_output)
    )


@job
def capacity_master_validity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert capacity per production line and style as validity periods without gaps or overlaps."""
    periods = add_audit_columns(
        build_capacity_periods(
            Inputs(spark, input_dir).landing("capacity_csv"), run_date
        )
    )
    table = Warehouse(spark, output_dir).table("silver_capacity")
    return drop_internal(
        table.upsert(periods, [*VERSION_KEY, "resource_type"], missing="flag")
    )


def get_resource_links(control: ControlSheet) -> DataFrame:
    """Return the distinct pairs of primary and secondary resources that are used together."""
    links = control.entries("SECONDARY_RESOURCE").select("key_value", "cvalue")
    return links.toDF("resource_id", "linked_resource").dropna().distinct()


def calculate_resource_hours(
    supply_plan: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Calculate the hours each production order at a plant requires on its primary and linked resources."""
    linked_resources = pivot_first_values(
        get_resource_links(control),
        "resource_id",
        "linked_resource",
        LINKED_RESOURCE_COLUMNS,
        col("linked_resource"),
    )
    orders = lookup(
        supply_plan.filter(col("order_kind") == "PRODUCTION"),
        linked_resources,
        "resource_id",
    )
    is_plant = is_location_type("location_dc", "Plant")

    def calculate_hours(resource_column: str) -> Column:
        hours_per_unit = array_field_max(
            "routings",
            "hours_per_unit",
            lambda routing: routing.resource_id == col(resource_column),
        )
        return when(is_plant, coalesce(col("quantity") * hours_per_unit, lit(0))).cast(
            "decimal(28,6)"
        )

    return lookup(orders, products.select("item_code", "routings"), "item_code").select(
        "plan_order_id",
        *(when(is_plant, col(name)).alias(name) for name in LINKED_RESOURCE_COLUMNS),
        calculate_hours("resource_id").alias("primary_hours"),
        calculate_hours("second_resource").alias("second_hours"),
        calculate_hours("third_resource").alias("third_hours"),
        saturday_on_or_after("exported_at").alias("_week"),
    )


@job
def capacity_consumption(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the machine hours required by the latest plan; a re-exported week overwrites its partition."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(
        "gold_capacity_consumption", partition_by="_week", gather=False
    )
    result = table.replace_partitions(
        calculate_resource_hours(inputs.supply_plan, inputs.products, inputs.control)
    )
    warehouse.watermarks(table.name).advance(
        inputs["supply_orders"], lit("supply_orders"), "exported_at"
    )
    return drop_internal(result)
