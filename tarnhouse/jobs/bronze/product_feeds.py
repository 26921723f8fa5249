"""Ingest product data from the product information system and the product hub."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, posexplode, struct, translate

from tarnhouse.functions.text import (
    clean_cell,
    normalize_whitespace,
    trim_to_null,
    remove_characters,
)
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal, map_columns, merge_case_variants
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.reshape import flatten_wrappers
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.delimited import Dialect, cell_under, parse_with_headers
from tarnhouse.sources.documents import read_json_documents, find_malformed_json
from tarnhouse.sources.files import delimited
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import ARRIVAL_ORDER, POSITION, deduplicate_by_arrival
from tarnhouse.tables.warehouse import Warehouse

PRODUCT_FIELDS = """
    Products array<struct<
        MdmId string,
        Name struct<Value string>,
        AntiStatic struct<Value string>,
        Antistatic struct<Value string>,
        Image struct<url string>,
        Sizes array<string>
    >>
"""
PRODUCT_COLUMN_MAPPING = {
    "MdmId": "mdm_id",
    "Name": "product_name",
    "AntiStatic": "anti_static",
    "Image": "image_url",
    "Sizes": "sizes",
}
# Characters that downstream catalogues can't display in product text.
UNWANTED_CHARACTERS = '\r\n;)(*&^%$#@!©<>,’”/"|'

# Accepted header names for each hub column, and the placeholders the hub uses for missing values.
HUB_HEADER_ALIASES = {
    "item": ("ITEM", "ITEM_NAME"),
    "description": ("DESCRIPTION",),
    "brand": ("BRAND",),
    "status": ("STATUS",),
    "origin": ("ORIGIN",),
}
HUB_PLACEHOLDERS = ("", "-", "EMPTY", "NO DATA")
HUB_CASE_INSENSITIVE_PLACEHOLDERS = ("not provided", "not avail")


def flatten_products(files: DataFrame) -> DataFrame:
    """Flatten the product documents and return the latest record for each product."""
    documents = read_json_documents(files, PRODUCT_FIELDS)
    exploded = documents.select("*", posexplode("Products").alias(POSITION, "product"))
    nested = merge_case_variants(exploded.select(*ARRIVAL_ORDER, "product.*"))
    flattened = flatten_wrappers(nested, ["Value", "url"]).withColumnsRenamed(
        PRODUCT_COLUMN_MAPPING
    )
    products_with_id = drop_null_rows(
        map_columns(flattened, "mdm_id", trim_to_null), "mdm_id"
    )
    products = deduplicate_by_arrival(products_with_id, "mdm_id").select(
        *PRODUCT_COLUMN_MAPPING.values()
    )
    return map_columns(
        products,
        "product_name, anti_static",
        lambda text: normalize_whitespace(remove_characters(text, UNWANTED_CHARACTERS)),
    )


@job
def product_json_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten nested product JSON into a bronze table and record malformed files."""
    files = Inputs(spark, input_dir).landing("product_json")
    warehouse = Warehouse(spark, output_dir)
    warehouse.table("bronze_product_information_unreadable").overwrite(
        find_malformed_json(files)
    )
    table = warehouse.table("bronze_product_information")
    table.upsert(add_audit_columns(flatten_products(files)), "mdm_id")
    return drop_internal(table.read())


def parse_hub_item_versions(files: DataFrame) -> DataFrame:
    """Parse, clean and deduplicate hub rows, keeping the latest ``arrival`` for each distinct row."""

    def extract_clean_value(headers: tuple[str, ...]) -> Column:
        normalized = translate(cell_under(*headers), "“", '"')
        return clean_cell(
            normalized, HUB_PLACEHOLDERS, HUB_CASE_INSENSITIVE_PLACEHOLDERS
        )

    columns = (
        extract_clean_value(headers).alias(name)
        for name, headers in HUB_HEADER_ALIASES.items()
    )
    rows = parse_with_headers(files, Dialect("|")).select(
        struct(*ARRIVAL_ORDER).alias("arrival"), *columns
    )
    return (
        drop_null_rows(rows, "item")
        .groupBy(*HUB_HEADER_ALIASES)
        .agg(F.max("arrival").alias("arrival"))
    )


@job
def product_hub_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the product hub's pipe-delimited files into a cleaned CSV export with one row per item.

    The latest row per item is kept. All versions of conflicting items are written to a report for the hub's owners.
    """
    warehouse = Warehouse(spark, output_dir)
    versions = stage(
        parse_hub_item_versions(Inputs(spark, input_dir).landing("hub_psv"))
    )
    latest_version = max_by(struct(*HUB_HEADER_ALIASES), "arrival")
    items = versions.groupBy("item").agg(
        latest_version.alias("last"), count("*").alias("versions")
    )
    conflicts = lookup(versions, items.filter(col("versions") > 1), "item", "semi")
    warehouse.table("product_hub_conflicts").overwrite(conflicts)
    return delimited().export(
        items.select("last.*", "versions"), warehouse.path("exports", "product_hub")
    )
