"""Order holds, cancellations and backlog ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    desc_nulls_last,
    lit,
    max_by,
    struct,
    to_date,
    transform,
    upper,
    when,
)

from tarnhouse.functions.arrays import array_size_or_zero
from tarnhouse.functions.dates import OPEN_END_DATE
from tarnhouse.functions.logic import label
from tarnhouse.jobs import job
from tarnhouse.jobs.orders.terms import ORDER_KEY, active_holds, is_cancelled, is_open
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.ordering import number_rows
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

STATUS_PRIORITIES = {"AWAITING_SHIPPING": 1, "BOOKED": 2, "BLOCKED": 3}
LOWEST_PRIORITY = 4


def get_blocking_holds(lines: DataFrame) -> DataFrame:
    """Return each line of orders on hold, with the latest active hold at line and order level."""

    def build_recency_sort_key(hold: Column) -> Column:
        return struct(
            hold.changed_at.isNull().alias("undated"),
            (lit(OPEN_END_DATE).cast("timestamp_ntz") - hold.changed_at).alias("age"),
            hold.hold_name.alias("name"),
            hold.changed_at.alias("changed_at"),
        )

    named_holds = F.filter(active_holds(), lambda hold: hold.hold_name.isNotNull())
    line_holds = lines.select(
        "line_id",
        *ORDER_KEY,
        array_size_or_zero(named_holds).alias("active_holds"),
        array_min(transform(named_holds, build_recency_sort_key)).alias("of_line"),
    )
    order_holds = (
        drop_null_rows(line_holds, "of_line")
        .groupBy(*ORDER_KEY)
        .agg(F.min("of_line").alias("of_order"))
    )
    return lookup(line_holds, order_holds, ORDER_KEY, "inner", match_nulls=True).select(
        "line_id",
        "order_id",
        "active_holds",
        col("of_line.name").alias("line_hold"),
        col("of_order.name").alias("order_hold"),
        col("of_order.changed_at").alias("order_hold_at"),
    )


@job
def order_active_holds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the hold currently blocking each order and order line, for customer service."""
    return get_blocking_holds(Inputs(spark, input_dir).order_lines)


def find_cancellations(extracts: DataFrame) -> DataFrame:
    """Find each line's first cancelled version, its prior status and whether it is still cancelled."""
    details = struct(
        "extract_no",
        "order_id",
        "item_code",
        "currency",
        "updated_at",
        "quantity",
        "amount",
    )
    line_histories = extracts.groupBy("line_id").agg(
        F.min(when(is_cancelled(), details)).alias("first"),
        # The set size is bounded: a line has one version per extract, regardless of duplicate rows.
        collect_set(struct("extract_no", "status")).alias("statuses"),
        max_by(is_cancelled(), "extract_no").alias("still_cancelled"),
    )
    prior_statuses = F.filter(
        "statuses", lambda version: version.extract_no < col("first.extract_no")
    )
    return drop_null_rows(line_histories, "first").select(
        "line_id",
        "first.order_id",
        "first.item_code",
        "first.currency",
        to_date("first.updated_at").alias("cancelled_on"),
        col("first.quantity").alias("cancelled_qty"),
        col("first.amount").alias("cancelled_amount"),
        array_max(prior_statuses).status.alias("prior_status"),
        "still_cancelled",
    )


@job
def order_cancellations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cancellation fact table from the version history of order lines."""
    extracts = Inputs(spark, input_dir)["order_extracts"]
    return (
        Warehouse(spark, output_dir)
        .table("silver_order_cancellations")
        .overwrite(find_cancellations(extracts))
    )


def rank_backlog(lines: DataFrame) -> DataFrame:
    """Rank open lines by status priority, then request date, then descending amount."""
    priority = label(upper("status"), STATUS_PRIORITIES, LOWEST_PRIORITY).alias(
        "priority"
    )
    backlog = lines.filter(is_open()).select(
        "line_id", priority, "request_date", "amount"
    )
    sort_order = [
        "priority",
        asc_nulls_last("request_date"),
        desc_nulls_last("amount"),
        "line_id",
    ]
    return number_rows(backlog, "place", sort_order).select(
        "line_id", "place", "priority", "request_date", "amount"
    )


@job
def order_backlog_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank open order lines from all source systems in a single prioritised backlog."""
    return rank_backlog(Inputs(spark, input_dir).order_lines)
