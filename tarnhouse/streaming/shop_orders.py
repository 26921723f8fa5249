"""Stream shop order files into an order table and a line item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tarnhouse.jobs import job
from tarnhouse.jobs.shop.orders import HEADER_COLUMNS, ITEM_COLUMNS, parse_json_orders
from tarnhouse.operators.schemas import export_schema
from tarnhouse.operators.stamps import LOADED_AT, add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.streaming.control import running_streams
from tarnhouse.streaming.file_sources import (
    MAX_BATCH_BYTES,
    read_folder_stream,
    read_landing_stream,
)
from tarnhouse.tables.warehouse import Warehouse

ORDERS = "shop_orders"
LINE_ITEMS = "shop_line_items"


@job
def stream_order_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append each order file to the order and line item tables, and return the two tables joined.

    Files are parsed once: each order retains its products array, which a second stream explodes into line items.
    The join key is the source file path, so an order that is sent twice remains two separate orders.
    """
    with running_streams(Warehouse(spark, output_dir)) as streams:
        files = read_landing_stream(
            Inputs(spark, input_dir),
            "order_json",
            streams.folder(ORDERS, "input"),
            batch_bytes,
        )
        orders = add_audit_columns(parse_json_orders(files))
        streams.append(
            ORDERS, orders, partition_by="submitted_yyyy_mm"
        ).awaitTermination()
        orders_stream = read_folder_stream(
            spark, streams.folder(ORDERS, "output"), export_schema(orders), batch_bytes
        )
        line_items = orders_stream.select(
            "file_path", "ingest_file_name", "order_id", inline("products"), LOADED_AT
        )
        streams.append(LINE_ITEMS, line_items)
    items = streams.written(LINE_ITEMS, line_items).select("file_path", *ITEM_COLUMNS)
    address_columns = ("shipping_address_state", "shipping_address_zip")
    joined_df = streams.written(ORDERS, orders).join(items, "file_path", "left")
    return joined_df.select(
        "ingest_file_name", *HEADER_COLUMNS, *address_columns, *ITEM_COLUMNS
    )
