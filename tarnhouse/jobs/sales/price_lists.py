"""Price list resolution and reporting. The ERP can export several conflicting attribute rows per list line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarnhouse.functions.numbers import parse_decimal, safe_divide, whole_number
from tarnhouse.jobs import job
from tarnhouse.jobs.products.units import pieces_per_standard_unit, with_unit_size
from tarnhouse.operators.columns import drop_internal, map_columns
from tarnhouse.operators.dedup import max_per_key, latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.delimited import parse_with_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

PRICE_COLUMNS = (
    "row_id",
    "list_line_id",
    "line_type",
    "operand",
    "item_code",
    "uom",
    "attribute",
    "excluder_flag",
)
# Price list lines and price break headers; the other line types are discounts.
PRICE_LINE_TYPES = ("PLL", "PBH")
PRICING_ATTRIBUTE = "ATTRIBUTE11"


def resolve_prices(files: DataFrame) -> DataFrame:
    """Price each line from its latest pricing attribute row, falling back to non-excluder rows with no attribute."""
    parsed = map_columns(
        parse_with_columns(files, PRICE_COLUMNS), "row_id, list_line_id", whole_number
    )
    has_pricing_attribute = col("attribute") == PRICING_ATTRIBUTE
    is_fallback = col("attribute").isNull() & (col("excluder_flag") == "N")
    candidates = (
        drop_null_rows(parsed, "row_id, list_line_id")
        .filter(
            col("line_type").isin(*PRICE_LINE_TYPES)
            & (has_pricing_attribute | is_fallback)
        )
        .select(
            "list_line_id",
            when(has_pricing_attribute, col("row_id")).alias("precedence"),
            "item_code",
            "uom",
            parse_decimal("operand", "decimal(14,2)").alias("price"),
        )
    )
    deduplicated = max_per_key(candidates, "list_line_id, precedence")
    latest_prices = latest_per_key(deduplicated, "list_line_id", by="precedence")
    return latest_prices.withColumn("by_attribute", col("precedence").isNotNull()).drop(
        "precedence"
    )


@job
def price_list_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each price list line with exactly one item, unit and price."""
    prices = add_audit_columns(
        resolve_prices(Inputs(spark, input_dir).landing("price_csv"))
    )
    table = Warehouse(spark, output_dir).table("silver_price_list_lines")
    return drop_internal(table.upsert(prices, "list_line_id"))


def normalize_prices(
    prices: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Enrich list lines with item attributes and convert prices to the item's standard unit where possible."""
    items = products.select("item_code", "style", "brand", "std_uom", "uom_rates")
    std_unit_price = safe_divide(col("price") * pieces_per_standard_unit(), "unit_size")
    return with_unit_size(lookup(prices, items, "item_code"), control).select(
        "list_line_id",
        "item_code",
        "style",
        "brand",
        "uom",
        "price",
        "std_uom",
        when(col("std_uom").isNotNull(), std_unit_price).alias("std_price"),
    )


@job
def price_list_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish list prices with style and brand, converted to standard units so the pricing team can compare them."""
    inputs = Inputs(spark, input_dir)
    prices = normalize_prices(
        resolve_prices(inputs.landing("price_csv")), inputs.products, inputs.control
    )
    return Warehouse(spark, output_dir).publish("gold_list_prices", prices)
