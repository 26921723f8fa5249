"""Order lines and headers in the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper

from tarnhouse.functions.dates import month_partition, plausible
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.jobs.orders.terms import MONEY_TYPE, ORDER_KEY, amount_usd, is_cancelled
from tarnhouse.jobs.products.units import with_unit_size
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.sampling import sample_by_key
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.stamps import (
    MONTH,
    filter_active_rows,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.plans.deliveries import DELIVERY, deliveries
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs, current_lines, filter_by_source
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

ORDER_LINES = "silver_order_lines"
LINE_KEYS = EntityKeys(
    "line_key",
    "line_id",
    {
        "order_key": "order_id",
        "account_key": "account_id",
        "item_key": "item_code",
        "warehouse_key": "warehouse",
    },
    source="source_system",
)
LINE_SCHEMA = {
    "line_id": "bigint",
    "line_key": "string",
    "order_key": "string",
    "account_key": "string",
    "item_key": "string",
    "warehouse_key": "string",
    "status": "string",
    "request_date": "date",
    "pieces": "double",
    "amount_usd": "double",
    "source_system": "string",
    "ordered_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}


def conform_order_lines(
    lines: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Conform order lines to the silver schema, adding hash keys, quantity in pieces and amount in USD."""
    lines_with_unit_size = with_unit_size(
        lookup(lines, products.select("item_code", "uom_rates"), "item_code"), control
    )
    derived_columns = {
        "status": upper("status"),
        "request_date": plausible("request_date"),
        "pieces": col("quantity") * col("unit_size"),
        "amount_usd": amount_usd(),
    }
    enriched_lines = rebalance_by_month(
        lines_with_unit_size.withColumns(derived_columns), "ordered_at", "source_system"
    )
    return conform_to_schema(LINE_KEYS.attach(enriched_lines), LINE_SCHEMA)


@job
def order_line_conform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = (),
) -> DataFrame:
    """Conform the order lines of all ERP systems, or of the named ``sources``, into one fact table."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = conform_order_lines(
        filter_by_source(inputs.order_lines, sources), inputs.products, inputs.control
    )
    table = warehouse.table(
        ORDER_LINES, partition_by=["source_system", MONTH], gather=False
    )
    loaded_lines = table.upsert(
        with_unknown_member(add_audit_columns(lines, "ordered_at")),
        "line_key",
        within="source_system",
    )
    warehouse.watermarks(table.name).advance(
        filter_active_rows(loaded_lines, "line_key"), col("source_system"), "updated_at"
    )
    return (
        filter_active_rows(table.read(), "line_key")
        .select(*LINE_SCHEMA)
        .drop("source_system", "ordered_at", "updated_at")
    )


def build_order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines into order headers, taking the maximum where header values conflict."""
    return lines.groupBy(*ORDER_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("account_id", "currency", "customer_po", "ordered_at")
        ),
        F.max(plausible("request_date")).alias("request_date"),
        count("*").alias("line_count"),
        count_if(is_cancelled()).alias("cancelled_lines"),
        total("amount", ~is_cancelled()).cast(MONEY_TYPE).alias("order_amount"),
    )


@job
def order_header_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive order headers from order lines, since the ERP systems don't export headers."""
    headers = add_audit_columns(
        build_order_headers(Inputs(spark, input_dir).order_lines)
    )
    table = Warehouse(spark, output_dir).table(
        "silver_order_headers", partition_by="source_system", gather=False
    )
    return drop_internal(table.upsert(headers, ORDER_KEY))


@job
def incremental_watermark_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    look_back_days: int = 30,
) -> DataFrame:
    """Incrementally load changed order lines into silver after each extract, using watermarks.

    Each source system has its own watermark. The look-back window captures lines that were committed late; older
    lines are missed until that watermark is reset. An interrupted job resumes from its last extract.

    Bronze stores current lines partitioned by update month, so the watermark filter prunes most of its files.
    """
    extracts = Inputs(spark, input_dir)["order_extracts"]
    warehouse = Warehouse(spark, output_dir)
    columns = (
        "line_id",
        "source_system",
        "extract_no",
        "status",
        "quantity",
        "updated_at",
    )
    versions = extracts.select(*columns, month_partition("updated_at").alias(MONTH))
    bronze = warehouse.table("bronze_order_changes", MONTH)
    silver = warehouse.table("silver_order_changes", MONTH).create(
        versions.withColumn("last_run", lit(0)).schema
    )
    watermarks = warehouse.watermarks(silver.name)

    def upsert_changes(extract_no: int) -> None:
        changed_lines = watermarks.changed_since(
            bronze.read(), "source_system", "updated_at", look_back_days
        )
        loaded_lines = silver.upsert(
            changed_lines.withColumn("last_run", lit(extract_no)), "line_id"
        )
        watermarks.advance(loaded_lines, col("source_system"), "updated_at", "last_run")

    if bronze.exists():
        upsert_changes(bronze.last_noted(DELIVERY))
    for extract in deliveries(versions, "extract_no", new_to=bronze, merge_late=True):
        bronze.upsert(
            current_lines(versions.filter(extract.rows)),
            "line_id",
            audit=make_metrics_audit(**extract.notes),
        )
        upsert_changes(extract.value)
    return drop_internal(silver.read())


@job
def order_line_sample(
    spark: SparkSession, input_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample order lines for development runs; the sample is deterministic for a given seed."""
    sampled_lines = sample_by_key(
        Inputs(spark, input_dir)["order_extracts"], "line_id", fraction, seed
    )
    return current_lines(sampled_lines).select(
        "line_id", "source_system", "status", "amount"
    )
