"""Incrementally load the silver vendor dimension from the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tarnhouse.functions.dates import plausible
from tarnhouse.functions.numbers import parse_decimal
from tarnhouse.functions.text import clean_cell
from tarnhouse.jobs import job
from tarnhouse.jobs.bronze.vendors import CREATED, VENDORS, load_vendor_batches
from tarnhouse.operators.columns import drop_internal, reorder_columns
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.stamps import DELETED, LOADED_AT, SOURCE, with_unknown_member
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

VENDOR_KEYS = EntityKeys("vendor_key", "vendor_no")


def conform_vendors(bronze_vendors: DataFrame) -> DataFrame:
    """Clean and cast vendor columns and add keys, preserving the bronze soft-delete flag and load timestamp."""
    vendors = bronze_vendors.select(
        "vendor_no",
        *(
            clean_cell(name).alias(name)
            for name in ("vendor_name", "address", "pay_terms")
        ),
        parse_decimal("credit_limit", "decimal(18,2)").alias("credit_limit"),
        plausible(CREATED).alias("created_on"),
        lit("VENDORS").alias(SOURCE),
        DELETED,
        LOADED_AT,
    )
    return reorder_columns(VENDOR_KEYS.attach(vendors))


@job
def vendor_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new vendor batches into bronze, then upsert rows changed since the last watermark into silver."""
    warehouse = Warehouse(spark, output_dir)
    changes = load_vendor_batches(
        Inputs(spark, input_dir).landing("vendor_csv"), warehouse
    )
    table = warehouse.table("silver_vendors")
    watermarks = warehouse.watermarks(table.name)
    if (last_watermark := watermarks.last_sequence()) is not None:
        changes = changes.filter(col(LOADED_AT) > timestamp_micros(lit(last_watermark)))
    table.upsert(with_unknown_member(conform_vendors(changes)), "vendor_key")
    watermarks.advance(changes, lit(VENDORS.table), sequence=unix_micros(LOADED_AT))
    return drop_internal(table.read().withColumn("deleted", col(DELETED)))
