"""Stream mobile game events through the bronze and silver layers into a gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, weekofyear

from tarnhouse.functions.dates import parse_iso_timestamp, utc_date
from tarnhouse.jobs import job
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.schemas import export_schema
from tarnhouse.sources.delimited import parse_with_columns
from tarnhouse.sources.documents import read_json_lines
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import POSITION, deduplicate_by_arrival
from tarnhouse.streaming.control import running_streams
from tarnhouse.streaming.file_sources import (
    MAX_BATCH_BYTES,
    read_folder_stream,
    read_landing_stream,
)
from tarnhouse.tables.warehouse import Warehouse

BRONZE = "game_events_bronze"
SILVER = "game_events_silver"
EVENT_FIELDS = """
    eventName string,
    eventParams struct<
        game_keyword string, app_name string, scoreAdjustment int, platform string, app_version string,
        device_id string, client_event_time string, amount double
    >
"""


def build_bronze_events(files: DataFrame) -> DataFrame:
    """Flatten JSON events and add their UTC date, dropping malformed events and those without a valid timestamp."""
    events = read_json_lines(files, EVENT_FIELDS).select(
        "file_path", POSITION, "eventName", "eventParams.*"
    )
    parsed_df = events.withColumn(
        "client_event_time", parse_iso_timestamp("client_event_time")
    )
    return drop_null_rows(parsed_df, "client_event_time").withColumn(
        "event_date", utc_date("client_event_time")
    )


def get_registered_devices(files: DataFrame) -> DataFrame:
    """Return one row per registered device with its latest device type."""
    devices = drop_null_rows(
        parse_with_columns(files, ["device_id", "device_type"]), "device_id"
    )
    return deduplicate_by_arrival(devices, "device_id").select(
        "device_id", "device_type"
    )


def count_weekly_users(events: DataFrame) -> DataFrame:
    """Count distinct devices and total events per ISO week number."""
    return events.groupBy(weekofyear("event_date").alias("week")).agg(
        count_distinct("device_id").alias("wau"), count("*").alias("event_count")
    )


@job
def stream_game_weekly_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream game events to bronze, load those from registered devices to silver, and publish ``gold_weekly_game_users``.

    The device join runs in ``foreachBatch``, where Spark can split skewed partitions. Gold is recomputed
    from the silver table, so counts are exact and late events are never dropped.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    devices = warehouse.table("silver_game_devices").overwrite(
        get_registered_devices(inputs.landing("device_csv"))
    )
    silver_table = warehouse.table(
        "silver_game_events", partition_by="_batch", gather=False
    )

    def enrich_events(events: DataFrame, batch_id: int) -> DataFrame:
        return lookup(events, devices, "device_id", "inner").withColumn(
            "_batch", lit(batch_id).cast("bigint")
        )

    def append_to_silver(events: DataFrame, batch_id: int) -> None:
        silver_table.replace_partitions(enrich_events(events, batch_id))

    with running_streams(warehouse) as streams:
        bronze_df = build_bronze_events(
            read_landing_stream(
                inputs, "game_json", streams.folder(BRONZE, "input"), batch_bytes
            )
        )
        streams.append(BRONZE, bronze_df).awaitTermination()
        silver_table.create(enrich_events(bronze_df, 0).schema)
        bronze_stream = read_folder_stream(
            spark,
            streams.folder(BRONZE, "output"),
            export_schema(bronze_df),
            batch_bytes,
        )
        streams.start(SILVER, bronze_stream.writeStream.foreachBatch(append_to_silver))
    return warehouse.publish(
        "gold_weekly_game_users", count_weekly_users(silver_table.read())
    )
