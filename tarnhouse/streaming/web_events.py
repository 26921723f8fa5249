"""Streaming jobs for the shop's web events. The transformations also work on batch DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, window

from tarnhouse.functions.dates import utc_date
from tarnhouse.jobs import job
from tarnhouse.jobs.shop.traffic import active_users, event_time, is_mobile, is_purchase
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.streaming.control import (
    STATE_PARTITIONS,
    running_streams,
    build_stateful_session,
)
from tarnhouse.streaming.file_sources import MAX_BATCH_BYTES, read_table_stream
from tarnhouse.tables.warehouse import Warehouse

VISIT_SCHEMA = {
    "user_id": "string",
    "event_timestamp": "bigint",
    "traffic_source": "string",
    "device": "string",
}
CART_SCHEMA = {
    "user_id": "string",
    "event_timestamp": "bigint",
    "event_name": "string",
    "cart_items": (
        "array<struct<coupon:string,item_id:string,item_name:string,"
        "item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>>"
    ),
}
WATERMARK_DELAY = "2 hours"


def email_visits(events: DataFrame) -> DataFrame:
    """Filter to events from email campaigns and add a ``mobile`` flag."""
    email_events = events.filter(col("traffic_source") == "email")
    return email_events.select(
        "user_id", "event_timestamp", is_mobile().alias("mobile")
    )


def coupon_sales(events: DataFrame) -> DataFrame:
    """Return one row per item purchased with a coupon."""
    items = events.filter(is_purchase()).select(
        "user_id", "event_timestamp", inline("cart_items")
    )
    item_columns = ("coupon", "item_id", "quantity", "item_revenue_in_usd")
    return drop_null_rows(items, "coupon").select(
        "user_id", "event_timestamp", *item_columns
    )


def _append_events(
    inputs: Inputs,
    warehouse: Warehouse,
    name: str,
    schema: dict[str, str],
    transform: Callable[[DataFrame], DataFrame],
    batch_bytes: int,
) -> DataFrame:
    with running_streams(warehouse) as streams:
        df = transform(
            read_table_stream(
                inputs, "web_events", schema, streams.folder(name, "input"), batch_bytes
            )
        )
        streams.append(name, df)
    return streams.written(name, df)


@job
def stream_email_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream email campaign events to a Parquet sink and return its full contents."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    return _append_events(
        inputs, warehouse, "email_traffic", VISIT_SCHEMA, email_visits, batch_bytes
    )


@job
def stream_coupon_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream items purchased with a coupon to a Parquet sink and return its full contents."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    return _append_events(
        inputs, warehouse, "coupon_sales", CART_SCHEMA, coupon_sales, batch_bytes
    )


def _traffic_metrics() -> tuple[Column, Column]:
    return count("*").alias("event_count"), active_users().alias("active_users")


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events and users per traffic source and hour. A window's state is evicted once the watermark passes it."""
    return (
        events.withColumn("event_time", event_time())
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy("traffic_source", window("event_time", "1 hour"))
        .agg(*_traffic_metrics())
        .select(
            "traffic_source",
            col("window.start").alias("hour_start"),
            "event_count",
            "active_users",
        )
    )


@job
def stream_hourly_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain the ``hourly_traffic`` table of event counts and approximate user counts per source and hour.

    Each micro-batch upserts the windows it updated, so open windows are queryable and replaying a batch
    after a failure is idempotent. Files are processed in arrival order; events more than two hours older
    than the latest event of an earlier batch may be dropped as late data.
    """
    inputs = Inputs(build_stateful_session(spark, state_partitions), input_dir)
    warehouse = Warehouse(spark, output_dir)

    def with_audit_columns(hourly_df: DataFrame) -> DataFrame:
        return add_audit_columns(hourly_df, month_of=utc_date("hour_start"))

    table = warehouse.table("hourly_traffic", partition_by=MONTH)
    table.create(with_audit_columns(hourly_traffic(inputs["web_events"])).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            with_audit_columns(batch_df), "traffic_source, hour_start", within=MONTH
        )
        table.register()

    with running_streams(warehouse) as streams:
        events = read_table_stream(
            inputs,
            "web_events",
            VISIT_SCHEMA,
            streams.folder(table.name, "input"),
            batch_bytes,
        )
        streams.start(
            table.name,
            hourly_traffic(events)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch),
        )
    return drop_internal(table.register())


def users_by_source(events: DataFrame) -> DataFrame:
    """Count events and users per traffic source. State is limited to one small cardinality sketch per source."""
    return events.groupBy("traffic_source").agg(*_traffic_metrics())


@job
def stream_users_by_source(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Overwrite ``users_by_source`` after each micro-batch with event counts and approximate user counts per source."""
    inputs = Inputs(build_stateful_session(spark, state_partitions), input_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("users_by_source")

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.overwrite(batch_df)
        table.register()

    with running_streams(warehouse) as streams:
        events = read_table_stream(
            inputs,
            "web_events",
            VISIT_SCHEMA,
            streams.folder(table.name, "input"),
            batch_bytes,
        )
        totals = users_by_source(events)
        table.create(totals.schema)
        streams.start(
            table.name,
            totals.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        )
    return table.register()
