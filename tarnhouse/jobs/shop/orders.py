"""Shop orders: three years of flat-file backups in three formats, followed by one JSON file per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, struct, timestamp_seconds, transform

from tarnhouse.functions.dates import format_year_month, parse_iso_timestamp, utc_date
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import (
    cast_if_matches,
    parse_decimal,
    total,
    whole_number,
)
from tarnhouse.functions.text import null_if_in, tidy, remove_characters
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal, map_columns, union_by_name
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.session import run_concurrently
from tarnhouse.sources.delimited import (
    CSV,
    Dialect,
    parse_with_columns,
    parse_fixed_width,
)
from tarnhouse.sources.documents import read_json_documents
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.file_ledger import FileLedger
from tarnhouse.tables.warehouse import Warehouse

# Fields shared by all backup formats, mapped to their widths in the fixed-width format.
BACKUP_FIELDS = {
    "submitted_at": 15,
    "order_id": 40,
    "customer_id": 40,
    "sales_rep_id": 40,
    "sales_rep_ssn": 15,
    "sales_rep_first_name": 15,
    "sales_rep_last_name": 15,
    "sales_rep_address": 40,
    "sales_rep_city": 20,
    "sales_rep_state": 2,
    "sales_rep_zip": 5,
    "shipping_address_attention": 30,
    "shipping_address_address": 40,
    "shipping_address_city": 20,
    "shipping_address_state": 2,
    "shipping_address_zip": 5,
    "product_id": 40,
    "product_quantity": 5,
    "product_sold_price": 20,
}
DELIMITED_BACKUPS = {"backup_tsv": Dialect("\t"), "backup_csv": CSV}
BACKUP_FEEDS = ("backup_fixed", *DELIMITED_BACKUPS)
ORDER_FIELDS = """
    orderId string, customerId string, salesRepId string, submittedAt string,
    shippingAddress struct<attention string, address string, city string, state string, zip string>,
    products array<struct<productId string, quantity string, soldPrice string>>
"""
PRICE_TYPE = "decimal(10,2)"
REP_COLUMNS = tuple(name for name in BACKUP_FIELDS if name.startswith("sales_rep_"))
ADDRESS_COLUMNS = tuple(
    name for name in BACKUP_FIELDS if name.startswith("shipping_address_")
)
ITEM_COLUMNS = tuple(name for name in BACKUP_FIELDS if name.startswith("product_"))
HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "sales_rep_id",
    "submitted_at",
    "submitted_yyyy_mm",
)


def parse_raw_backup_lines(files: DataFrame) -> DataFrame:
    """Parse landed files in all three backup formats into a common schema of string columns."""
    names = list(BACKUP_FIELDS)
    by_feed = {feed: files.filter(F.col("feed") == feed) for feed in BACKUP_FEEDS}
    delimited = union_by_name(
        parse_with_columns(by_feed[feed], names, dialect)
        for feed, dialect in DELIMITED_BACKUPS.items()
    )
    fixed_width = parse_fixed_width(by_feed["backup_fixed"], BACKUP_FIELDS)
    lines = union_by_name(
        [
            fixed_width,
            map_columns(delimited, names, lambda col: null_if_in(col, ["null"])),
        ]
    )
    return lines.select(
        *names,
        F.col("file_name").alias("ingest_file_name"),
        F.col("file_path").alias("_file_path"),
    )


@job
def order_backup_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the fixed-width, TSV and CSV order backups into one bronze table.

    Values are not cast yet. Only new files are read; if a retry reprocesses a file, its existing rows are replaced.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("bronze_shop_order_lines")
    ledger = FileLedger(warehouse.table("bronze_shop_order_files"))
    new_files = ledger.unseen(Inputs(spark, input_dir).landing(*BACKUP_FEEDS))
    if not table.exists() or not new_files.isEmpty():
        table.replace_groups(
            add_audit_columns(parse_raw_backup_lines(new_files)), "_file_path"
        )
        ledger.record(new_files)
    return drop_internal(table.read())


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "submitted_yyyy_mm", format_year_month(utc_date("submitted_at"))
    )


def backup_lines(inputs: Inputs) -> DataFrame:
    """Return cleaned and typed backup lines; ``error_ssn_format`` flags SSNs that contain hyphens."""
    typed_columns = {
        "submitted_at": timestamp_seconds(
            cast_if_matches("submitted_at", r"[+-]?0*\d{1,11}", "bigint")
        ),
        "error_ssn_format": is_true(F.col("sales_rep_ssn").contains("-")),
        "sales_rep_ssn": whole_number(remove_characters("sales_rep_ssn", "-")),
        "sales_rep_zip": whole_number("sales_rep_zip", "int"),
        "shipping_address_zip": whole_number("shipping_address_zip", "int"),
        "product_quantity": whole_number("product_quantity", "int"),
        "product_sold_price": parse_decimal("product_sold_price", PRICE_TYPE),
    }
    lines = parse_raw_backup_lines(inputs.landing(*BACKUP_FEEDS))
    return _with_month(
        map_columns(lines, BACKUP_FIELDS, tidy).withColumns(typed_columns)
    )


def parse_json_orders(files: DataFrame) -> DataFrame:
    """Parse each valid order file into a typed row with the backup column names and a ``products`` array."""

    def parse_line_item(product: Column) -> Column:
        return struct(
            product.productId.alias("product_id"),
            whole_number(product.quantity, "int").alias("product_quantity"),
            parse_decimal(product.soldPrice, PRICE_TYPE).alias("product_sold_price"),
        )

    address = F.col("shippingAddress")
    orders = read_json_documents(files, ORDER_FIELDS).select(
        "file_path",
        F.col("file_name").alias("ingest_file_name"),
        F.col("orderId").alias("order_id"),
        F.col("customerId").alias("customer_id"),
        F.col("salesRepId").alias("sales_rep_id"),
        parse_iso_timestamp("submittedAt").alias("submitted_at"),
        *(
            address[name.removeprefix("shipping_address_")].alias(name)
            for name in ADDRESS_COLUMNS
        ),
        transform("products", parse_line_item).alias("products"),
    )
    return _with_month(
        orders.withColumn(
            "shipping_address_zip", whole_number("shipping_address_zip", "int")
        )
    )


def aggregate_lines_to_orders(lines: DataFrame) -> DataFrame:
    """Aggregate typed backup lines to the order level."""
    return lines.groupBy(*HEADER_COLUMNS, *ADDRESS_COLUMNS).agg(
        count("*").alias("line_count"),
        total(F.col("product_quantity") * F.col("product_sold_price"))
        .cast("decimal(24,2)")
        .alias("order_value"),
        bool_or("error_ssn_format").alias("error_ssn_format"),
    )


@job
def order_backup_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the flat backups into ``shop_sales_reps``, ``shop_line_items`` and ``shop_orders``."""
    lines = stage(backup_lines(Inputs(spark, input_dir)))
    warehouse = Warehouse(spark, output_dir)
    tables = [
        ("shop_orders", aggregate_lines_to_orders(lines), "submitted_yyyy_mm"),
        (
            "shop_line_items",
            lines.select("order_id", *ITEM_COLUMNS, "ingest_file_name"),
        ),
        ("shop_sales_reps", lines.select(*REP_COLUMNS, "error_ssn_format").distinct()),
    ]
    orders, *_ = run_concurrently(
        spark, lambda table: warehouse.publish(*table), tables
    )
    return orders
