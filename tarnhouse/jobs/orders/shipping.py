"""Shipping facts, on-time shipping metrics and drop shipment fulfilment dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
)

from tarnhouse.functions.arrays import array_size_or_zero
from tarnhouse.functions.dates import business_day_on_or_after, month_start, plausible
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import share, total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.orders.terms import (
    DROP_SHIP_CHANNEL,
    ORDER_KEY,
    active_holds,
    is_booked,
    is_open,
)
from tarnhouse.jobs.products.units import with_unit_size
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup, with_group_aggregates, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

SHIPPING_KEYS = EntityKeys(
    "shipping_key",
    "line_id, delivery_id",
    {"line_key": "line_id"},
    source="source_system",
)
# Due dates that shipments are measured against, and the delay thresholds in days for the on-time report.
DUE_DATES = {"request": "request_date", "promise": "promise_date"}
TOLERANCE_DAYS = (2, 5, 10)


def _days_late(due_date_column: str) -> Column:
    return datediff("shipped_on", plausible(due_date_column))


def build_shipping_lines(lines: DataFrame) -> DataFrame:
    """Return one row per order line and delivery, with its lot count and delay against each due date."""
    line_columns = (*ORDER_KEY, "line_id", "item_code", "warehouse")
    exploded_lines = lines.select(
        *line_columns, *DUE_DATES.values(), inline("deliveries")
    )
    deliveries = exploded_lines.groupBy(
        *line_columns, "delivery_id", *DUE_DATES.values()
    ).agg(
        F.max("delivery_date").alias("shipped_on"),
        count_distinct("lot_number").alias("lot_count"),
    )
    delay_columns = {
        f"days_after_{name}": _days_late(column) for name, column in DUE_DATES.items()
    }
    return SHIPPING_KEYS.attach(
        rebalance_by_month(
            deliveries.withColumns(delay_columns).drop(*DUE_DATES.values()),
            "shipped_on",
        )
    )


@job
def shipping_line_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per order line and delivery, soft-deleting those no longer present in the ERP."""
    lines = add_audit_columns(
        build_shipping_lines(Inputs(spark, input_dir).order_lines),
        month_of="shipped_on",
    )
    table = Warehouse(spark, output_dir).table(
        "silver_shipping_lines", partition_by=MONTH, gather=False
    )
    return drop_internal(table.upsert(lines, "shipping_key", missing="flag"))


def calculate_on_time_metrics(lines: DataFrame) -> DataFrame:
    """Count on-time lines and pieces, and lines within each delay threshold, based on each line's last delivery.

    Returns (negative quantities) are excluded because they are inbound. Requires a ``unit_size`` column.
    """
    outbound_lines = lines.filter(~is_true(col("quantity") < 0))
    shipped_lines = outbound_lines.withColumn(
        "shipped_on", array_max("deliveries.delivery_date")
    )
    pieces = (col("quantity") * col("unit_size")).alias("pieces")
    id_columns = [
        "source_system",
        "warehouse",
        month_start("shipped_on").alias("ship_month"),
        pieces,
    ]
    delay_columns = [
        _days_late(column).alias(name) for name, column in DUE_DATES.items()
    ]
    days_late = col("days_late")
    return (
        drop_null_rows(
            shipped_lines.unpivot(id_columns, delay_columns, "due_by", "days_late"),
            "days_late",
        )
        .groupBy("source_system", "warehouse", "ship_month", "due_by")
        .agg(
            count("*").alias("line_count"),
            count_if(days_late <= 0).alias("on_time"),
            *(
                count_if(days_late <= days).alias(f"within_{days}_days")
                for days in TOLERANCE_DAYS
            ),
            total("pieces").cast("double").alias("pieces"),
            total("pieces", days_late <= 0).cast("double").alias("on_time_pieces"),
        )
        .withColumn("on_time_share", share("on_time", "line_count"))
    )


@job
def on_time_shipping(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on-time shipping per warehouse and month against the requested and promised dates."""
    inputs = Inputs(spark, input_dir)
    lines = lookup(
        inputs.order_lines,
        inputs.products.select("item_code", "uom_rates"),
        "item_code",
    )
    report = calculate_on_time_metrics(with_unit_size(lines, inputs.control))
    return Warehouse(spark, output_dir).publish("gold_on_time_shipping", report)


def calculate_fulfilment_dates(lines: DataFrame) -> DataFrame:
    """Schedule an order's open drop ship lines for the first business day on or after their latest due date.

    The whole order is excluded if any of these lines has an active hold.
    """
    due_date = coalesce(plausible("promise_date"), plausible("request_date")).alias(
        "due"
    )
    drop_ship_lines = lines.filter(
        is_booked() & is_open() & (col("channel") == DROP_SHIP_CHANNEL)
    ).select(
        *ORDER_KEY,
        "line_id",
        "item_code",
        due_date,
        array_size_or_zero(active_holds()).alias("holds"),
    )
    enriched_lines = with_group_aggregates(
        drop_ship_lines,
        ORDER_KEY,
        F.max("due").alias("last_due"),
        F.sum("holds").alias("all_holds"),
    )
    released_lines = drop_null_rows(enriched_lines, "last_due").filter(
        col("all_holds") == 0
    )
    return released_lines.select(
        *ORDER_KEY,
        "line_id",
        "item_code",
        business_day_on_or_after("last_due").alias("fulfil_on"),
    )


@job
def drop_ship_fulfilment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append drop shipment fulfilment dates to the ERP interface table, skipping lines already sent."""
    lines = calculate_fulfilment_dates(Inputs(spark, input_dir).order_lines).withColumn(
        "sent_on", lit(run_date)
    )
    table = (
        Warehouse(spark, output_dir)
        .table("interface_drop_ship_dates")
        .create(lines.schema)
    )
    table.append(lookup(lines, table.read(), "line_id", "anti"))
    return table.read()
