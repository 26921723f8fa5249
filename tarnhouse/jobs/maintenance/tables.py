"""Table archiving, versioning, schema migration, metrics and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import ArrayType

from tarnhouse.folders import Folder
from tarnhouse.functions.arrays import array_size_or_zero
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.jobs.products.catalogue import PRODUCT_SCHEMA
from tarnhouse.jobs.shop.traffic import is_mobile
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import lookup, drop_duplicate_rows
from tarnhouse.operators.schemas import conform_to_schema, to_struct_type
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables import alter
from tarnhouse.tables.archive import Archive
from tarnhouse.tables.compaction import (
    DEFAULT_RETENTION,
    compact,
    files_per_partition,
    remove_superseded,
)
from tarnhouse.tables.metrics import (
    METRIC_NAMES,
    collect_write_metrics,
    upsert_with_metrics,
)
from tarnhouse.tables.table import Table, make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

CORE_TABLES = (
    "order_extracts",
    "account_extracts",
    "product_master",
    "inventory_lots",
    "supply_orders",
    "ledger_lines",
)
PRODUCT_MIGRATION = (
    alter.add_column("lifecycle", "string", default="Active", after="item_type"),
    alter.backfill("color", "Unknown"),
    alter.rename_column("size_code", "size_no"),
    alter.retype_column("size_no", "int"),
    alter.select_columns("item_code, item_type, lifecycle, color, size_no"),
)


@job
def monthly_snapshot_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    grain: str = "month",
) -> DataFrame:
    """Archive each supply plan export by ``month`` or ``day`` so that historical plans can be compared."""
    exports = Inputs(spark, input_dir)["supply_orders"]
    archive = Archive(
        Warehouse(spark, output_dir), "supply_orders", "plan_order_id", grain
    )
    archive.create_for(exports)
    for exported_at, export_filter, metadata in deliveries(
        exports, "exported_at", new_to=archive.table
    ):
        archive.add(
            exports.filter(export_filter).distinct(),
            exported_at.date(),
            audit=make_metrics_audit(**metadata),
        )
    value_columns = ("exported_at", "order_kind", "item_code", "quantity")
    return archive.table.read().select(
        archive.stamp_column, "plan_order_id", *value_columns
    )


def count_events_per_version(table: Table) -> DataFrame:
    """Count rows and cart items per device for every version of a web events table."""

    def summarize_version(version: int) -> DataFrame:
        events = table.read(version)
        is_array = isinstance(events.schema["cart_items"].dataType, ArrayType)
        return events.groupBy(lit(version).alias("version"), "device").agg(
            count("*").alias("row_count"),
            total(array_size_or_zero("cart_items") if is_array else "cart_items").alias(
                "item_count"
            ),
            lit(len(events.columns)).alias("column_count"),
        )

    return union_by_name(map(summarize_version, range(table.current().number + 1)))


@job
def versioned_table_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a mobile events table from web events in four overwrites and return counts for every version."""
    table = Warehouse(spark, output_dir).table("silver_mobile_events")
    events = table.overwrite(Inputs(spark, input_dir)["web_events"], partition_by=())
    events_with_state = table.overwrite(
        events.withColumn("state", col("geo.state")), partition_by="state"
    )
    mobile_events = table.overwrite(events_with_state.filter(is_mobile()))
    table.overwrite(
        mobile_events.withColumn("cart_items", array_size_or_zero("cart_items"))
    )
    return count_events_per_version(table)


def compact_events(table: Table, retention: timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Compact a partitioned web events table and report row, user and file counts per partition."""
    partition_columns = table.current().files.partition_by
    files_before = stage(files_per_partition(table, "files_before"))
    compact(table)
    remove_superseded(table, retention)
    aggregates = (
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
    )
    file_counts = lookup(
        files_before,
        files_per_partition(table, "files_after"),
        partition_columns,
        match_nulls=True,
    )
    return lookup(
        table.read().groupBy(*partition_columns).agg(*aggregates),
        file_counts,
        partition_columns,
        match_nulls=True,
    )


@job
def table_schema_change(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test a release's schema and partitioning changes on a clone of the product table instead of the original."""
    products = Inputs(spark, input_dir).products
    warehouse = Warehouse(spark, output_dir)
    original = warehouse.table("silver_products").create(to_struct_type(PRODUCT_SCHEMA))
    original.overwrite(conform_to_schema(products, PRODUCT_SCHEMA))
    clone = alter.clone_table(original, warehouse.table("silver_products_next_release"))
    alter.alter_table(clone, PRODUCT_MIGRATION, partition_by="size_no")
    return clone.read()


@job
def merge_history_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order extracts in arrival order and record inserted, updated and unchanged row counts for each.

    A high unchanged count indicates that a source sends redundant data. Previously merged extracts are skipped;
    if late-arriving rows cause an extract to be merged again, its latest merge is reported.
    """
    extracts = Inputs(spark, input_dir)["order_extracts"]
    warehouse = Warehouse(spark, output_dir)
    lines = add_audit_columns(extracts, month_of="ordered_at")
    table = warehouse.table("bronze_raw_order_lines", partition_by=MONTH).create(
        lines.schema
    )
    for extract in deliveries(extracts, "extract_no", new_to=table):
        metadata = extract.notes | {
            "batch": extract.value,
            "raw_rows": extract.raw_rows,
        }
        batch_lines = drop_duplicate_rows(lines.filter(extract.rows), "line_id")
        upsert_with_metrics(
            table, batch_lines, "line_id", ignore="extract_no", **metadata
        )
    metrics = collect_write_metrics([table], warehouse.table("write_metrics"))
    merge_metrics = metrics.filter(
        (col("table_name") == table.name) & col("batch").isNotNull()
    )
    return latest_per_key(merge_metrics, "batch", "version").select(
        col("batch").cast("int").alias("extract_no"), *METRIC_NAMES
    )


def describe_registered_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> DataFrame:
    """Return the row count, columns, location and size of registered tables, given a name-to-path mapping."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(name)
        location = Folder(spark, paths[name])
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(",".join(df.columns)).alias("column_names"),
            lit(location.path).alias("table_location"),
            lit(location.size()).cast("bigint").alias("size_bytes"),
        )

    return union_by_name(map(describe_table, paths))


@job
def table_inventory_report(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Register the raw tables as temporary views and report their size and location."""
    inputs = Inputs(spark, input_dir)
    for name in tables:
        inputs[name].createOrReplaceTempView(name)
    return describe_registered_tables(
        spark, {name: inputs.path(name) for name in tables}
    )
