"""The shop's product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get

from tarnhouse.functions.numbers import parse_float
from tarnhouse.functions.text import null_if_in
from tarnhouse.jobs import job
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.staging import stage
from tarnhouse.sources.documents import extract_xml_elements, parse_xml_elements
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

# The price is declared as an array because Spark can't otherwise distinguish an empty element from a missing one.
PRODUCT_FIELDS = """
    _product_id string, color string, model_name string, model_number string, size string,
    price array<struct<_base_price string, _color_adj string, _size_adj string, usd string>>
"""


def get_products_for_sale(files: DataFrame) -> DataFrame:
    """Return one flattened row per priced catalogue entry. Products without a price aren't for sale yet."""
    return _parse_priced_products(extract_xml_elements(files, "product"))


def _parse_priced_products(elements: DataFrame) -> DataFrame:
    def clean_string_field(field: str) -> Column:
        return null_if_in(field, [""]).alias(field.lstrip("_"))

    price = get("price", 0)
    return drop_null_rows(
        parse_xml_elements(elements, "product", PRODUCT_FIELDS), "price"
    ).select(
        *map(
            clean_string_field,
            ("_product_id", "color", "model_name", "model_number", "size"),
        ),
        *(
            parse_float(price[f"_{name}"]).alias(name)
            for name in ("base_price", "color_adj", "size_adj")
        ),
        parse_float(price.usd).alias("price"),
    )


@job
def catalog_xml_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the XML catalogue into ``shop_products``, excluding products that aren't for sale yet.

    Malformed files are recorded with their parse errors in ``shop_products_unreadable``.
    """
    warehouse = Warehouse(spark, output_dir)
    elements = stage(
        extract_xml_elements(Inputs(spark, input_dir).landing("catalog_xml"), "product")
    )
    warehouse.table("shop_products_unreadable").overwrite(
        drop_null_rows(elements, "error").drop("content")
    )
    return warehouse.publish("shop_products", _parse_priced_products(elements))
