"""The product dimension, referenced by item key from the order, stock and purchase facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tarnhouse.functions.text import trim_or_unknown
from tarnhouse.jobs import job
from tarnhouse.jobs.products.units import CASE, fixed_unit_size, with_unit_size
from tarnhouse.operators.columns import reorder_columns
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.dimensions import upsert_dimension
from tarnhouse.tables.warehouse import Warehouse

PRODUCTS = "silver_product_dimension"
ERP_SOURCES = ("ERP1", "ERP2", "ERP3")
ITEM_KEYS = EntityKeys("item_key", "item_code", source="source_system")
DESCRIPTIVE_COLUMNS = (
    "description",
    "item_type",
    "style",
    "brand",
    "std_uom",
    "origin",
)


def conform_products(
    products: DataFrame, control: ControlSheet, sources: Sequence[str]
) -> DataFrame:
    """Return one row per item and source system, since facts key their items by code and source."""
    members = with_unit_size(products, control, "std_uom").select(
        explode(lit(sorted(set(sources))).cast("array<string>")).alias("source_system"),
        "item_code",
        *(trim_or_unknown(name).alias(name) for name in DESCRIPTIVE_COLUMNS),
        fixed_unit_size(control, CASE).cast("double").alias("pieces_per_case"),
        col("unit_size").cast("double").alias("pieces_per_std"),
    )
    return reorder_columns(ITEM_KEYS.attach(members))


@job
def product_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = ERP_SOURCES,
) -> DataFrame:
    """Upsert the dimension for the ``sources`` that share the product master, soft-deleting removed items."""
    inputs = Inputs(spark, input_dir)
    table = Warehouse(spark, output_dir).table(
        PRODUCTS, partition_by="source_system", gather=False
    )
    return upsert_dimension(
        table, conform_products(inputs.products, inputs.control, sources), ITEM_KEYS.key
    )
