"""Demand planning feeds: order history, item changes and forecast series for successor products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
)

from tarnhouse.functions.dates import to_month_key
from tarnhouse.functions.numbers import cast_if_matches, total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.orders.terms import is_booked, is_cancelled
from tarnhouse.jobs.planning.forecasts import SERIES, identified
from tarnhouse.jobs.products.catalogue import PLANNED_ITEM_TYPES
from tarnhouse.jobs.products.successors import (
    CURRENT,
    NOT_APPLICABLE,
    is_applicable_successor,
    substitute_items,
)
from tarnhouse.operators.compare import with_changes
from tarnhouse.operators.dedup import max_per_key, latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.archive import Archive
from tarnhouse.tables.warehouse import Warehouse

DEMAND_KEY = ("item_code", "warehouse", "channel", "uom", "demand_period")
EXPORTED_ATTRIBUTES = ("description", "brand", "std_uom")


def get_period_setting(control: ControlSheet, name: str, run_date: date) -> Column:
    """Return a yyyyMM setting from the control sheet, falling back to the run month unless it is six digits."""
    period = cast_if_matches(control.setting(name, run_date), r"\d{6}", "int")
    return coalesce(period, to_month_key(lit(run_date)))


def aggregate_monthly_demand(
    order_lines: DataFrame,
    products: DataFrame,
    control: ControlSheet,
    run_date: date,
    date_col: str = "request_date",
) -> DataFrame:
    """Aggregate booked order lines for planned items by month of ``date_col``, mapping items to their successors.

    The control sheet configures the source systems and the start period.
    """
    sources = control.setting_rows("SOURCE_SYSTEM", run_date).select(
        col("cvalue").alias("source_system")
    )
    since_start = col("demand_period") >= get_period_setting(
        control, "START_PERIOD", run_date
    )
    monthly_demand = (
        lookup(
            order_lines.withColumn("demand_period", to_month_key(date_col)),
            sources,
            "source_system",
            "semi",
        )
        .filter(is_booked() & ~is_cancelled() & since_start)
        .groupBy(*DEMAND_KEY)
        .agg(F.sum("quantity").alias("quantity"), count("*").alias("order_lines"))
    )
    planned_items = products.filter(col("item_type").isin(*PLANNED_ITEM_TYPES)).select(
        "item_code", "successors"
    )
    return (
        substitute_items(
            lookup(monthly_demand, planned_items, "item_code", "inner"), run_date
        )
        .groupBy(*DEMAND_KEY)
        .agg(
            total("quantity").alias("quantity"),
            F.sum("order_lines").alias("order_lines"),
        )
    )


def is_historical_period(control: ControlSheet, run_date: date) -> Column:
    """Return whether the demand period precedes the current period set in the control sheet."""
    return col("demand_period") < get_period_setting(
        control, "CURRENT_PERIOD", run_date
    )


@job
def demand_history_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export monthly demand history to the planning system and archive the export.

    Demand for superseded products is reassigned to their successors, which would otherwise have no history.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    demand = aggregate_monthly_demand(
        inputs.order_lines, inputs.products, inputs.control, run_date
    )
    exported = warehouse.table("interface_demand_history").overwrite(
        demand.filter(is_historical_period(inputs.control, run_date))
    )
    Archive(warehouse, "interface_demand_history", DEMAND_KEY, "day").add(
        exported, run_date, complete=True
    )
    return exported


def find_changed_series(exports: DataFrame, products: DataFrame) -> DataFrame:
    """Return series whose last exported attributes differ from the product master, with the master's values."""
    exported = identified(exports).select(*SERIES, "asof_date", *EXPORTED_ATTRIBUTES)
    latest_exports = latest_per_key(
        max_per_key(exported, [*SERIES, "asof_date"]), SERIES, by="asof_date"
    )
    return (
        with_changes(
            latest_exports,
            products,
            "item_code",
            EXPORTED_ATTRIBUTES,
            other_as="master",
        )
        .filter(array_size("changed") > 0)
        .select(*SERIES, "master.*", array_join("changed", ",").alias("changed"))
    )


@job
def item_change_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-export forecast series whose description, brand or unit of measure has changed in the product master."""
    inputs = Inputs(spark, input_dir)
    changes = find_changed_series(inputs["forecast_exports"], inputs.products)
    return (
        Warehouse(spark, output_dir).table("interface_item_changes").overwrite(changes)
    )


def build_successor_series(
    exports: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Map each forecast series to its item's current successors, excluding series that already exist."""
    existing_series = drop_null_rows(exports.select(*SERIES), SERIES).distinct()
    entries = products.select("item_code", explode("successors").alias("entry")).select(
        "*", "entry.warehouse"
    )
    successor_mapping = (
        entries.filter(
            is_applicable_successor(col("entry"), CURRENT, run_date)
            & (col("entry.successor") != NOT_APPLICABLE)
        )
        .select("item_code", "warehouse", "entry.successor")
        .distinct()
    )
    candidate_series = (
        lookup(existing_series, successor_mapping, "item_code, warehouse", "inner")
        .groupBy("successor", "warehouse", "customer_group")
        .agg(F.min("item_code").alias("predecessor"))
        .withColumnRenamed("successor", "item_code")
    )
    new_series = lookup(candidate_series, existing_series, SERIES, "anti")
    return lookup(
        new_series, products.select("item_code", "description", "brand"), "item_code"
    )


@job
def successor_forecast_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Create forecast series for successor products wherever their predecessors are forecast."""
    inputs = Inputs(spark, input_dir)
    series = build_successor_series(
        inputs["forecast_exports"], inputs.products, run_date
    )
    return (
        Warehouse(spark, output_dir)
        .table("interface_successor_series")
        .overwrite(series)
    )
