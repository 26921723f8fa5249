"""Unit of measure conversions in pieces per unit. Item-specific factors override the global defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tarnhouse.functions.arrays import array_field_max
from tarnhouse.functions.numbers import safe_divide
from tarnhouse.jobs import job
from tarnhouse.operators.joins import lookup
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

PAIR, CASE = "PR", "CA"
PUBLISHED_UNITS = {
    "per_pair": PAIR,
    "per_box": "BX",
    "per_case": CASE,
    "per_gross": "GR",
}


def pieces_per_standard_unit() -> Column:
    """Return 2 for items stocked in pairs and 1 for all others, which are stocked as single pieces."""
    return when(col("std_uom") == PAIR, 2).otherwise(1)


def item_unit_size(unit: Column) -> Column:
    """Return pieces per unit from the item's ``uom_rates``, taking the maximum if entries conflict."""
    return array_field_max(
        "uom_rates", "pieces", lambda rate: (rate.uom == unit) & (rate.pieces > 0)
    )


def _get_global_unit_sizes(control: ControlSheet) -> DataFrame:
    return control.entries("UOM").filter(col("nvalue") > 0)


def fixed_unit_size(control: ControlSheet, unit: str) -> Column:
    """Return pieces per unit for a fixed unit code. Requires the item's ``uom_rates`` column."""
    default = (
        _get_global_unit_sizes(control)
        .filter(col("key_value") == unit)
        .agg(F.max("nvalue"))
        .scalar()
    )
    return coalesce(item_unit_size(lit(unit)), default)


def with_unit_size(
    df: DataFrame, control: ControlSheet, uom_col: str = "uom", name: str = "unit_size"
) -> DataFrame:
    """Add pieces per unit for each row's unit, or null if unknown. Requires the item's ``uom_rates`` column."""
    defaults = (
        _get_global_unit_sizes(control)
        .groupBy(col("key_value").alias(uom_col))
        .agg(F.max("nvalue").alias(name))
    )
    return lookup(df, defaults, uom_col).withColumn(
        name, coalesce(item_unit_size(col(uom_col)), name)
    )


def build_unit_conversions(products: DataFrame, control: ControlSheet) -> DataFrame:
    """Return each item's pieces per pair, box, case and gross, and its standard units per case."""
    size_cols = {
        name: fixed_unit_size(control, unit).cast("double")
        for name, unit in PUBLISHED_UNITS.items()
    }
    df = with_unit_size(products, control, "std_uom", "per_standard_unit").withColumns(
        size_cols
    )
    return df.select(
        "item_code",
        *size_cols,
        safe_divide("per_case", "per_standard_unit").alias("std_per_case"),
    )


@job
def uom_conversion_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each item's conversion factors so that reports can convert quantities with a single lookup."""
    inputs = Inputs(spark, input_dir)
    table = Warehouse(spark, output_dir).table("silver_product_units")
    return table.overwrite(build_unit_conversions(inputs.products, inputs.control))
