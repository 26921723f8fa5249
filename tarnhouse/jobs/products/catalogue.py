"""Catalogue attributes and onboarding lead times from the product master."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tarnhouse.functions.dates import count_business_days, format_year_month, parse_date
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.operators.columns import map_columns
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.reshape import attribute_rows
from tarnhouse.sources.files import delimited
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

PRODUCT_SCHEMA = {
    "item_code": "string",
    "description": "string",
    "item_type": "string",
    "style": "string",
    "brand": "string",
    "color": "string",
    "size_code": "string",
    "std_uom": "string",
    "origin": "string",
    "created_on": "string",
    "approved_on": "string",
    "customs_on": "string",
    "uom_rates": "array<struct<uom:string,pieces:int>>",
    "sites": "array<struct<warehouse:string,make_buy:string,status:string,lead_days:int,exception_source:string>>",
    "costs": "array<struct<cost_year:int,component:string,cost:decimal(12,4)>>",
    "components": "array<struct<component_code:string,quantity:int,uom:string,parent_quantity:int,parent_uom:string>>",
    "successors": "array<struct<kind:string,warehouse:string,successor:string,valid_from:date>>",
    "aliases": "array<struct<distributor:string,code:string,valid_from:date,valid_to:date>>",
    "routings": "array<struct<resource_id:string,hours_per_unit:decimal(10,6)>>",
}
PUBLISHED_ATTRIBUTES = (
    "description",
    "item_type",
    "style",
    "brand",
    "color",
    "size_code",
    "std_uom",
    "origin",
)
# Item types included in demand and supply planning.
PLANNED_ITEM_TYPES = ("FINISHED GOODS", "ACCESSORIES")


@job
def product_attribute_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per item and populated attribute, the long format that downstream catalogues import."""
    attributes = attribute_rows(
        Inputs(spark, input_dir).products, "item_code", PUBLISHED_ATTRIBUTES
    )
    table = Warehouse(spark, output_dir).table("gold_product_attributes")
    return table.upsert(attributes, "item_code, attribute_name", missing="delete")


def calculate_onboarding_lead_times(products: DataFrame, run_date: date) -> DataFrame:
    """Count each item's business days from creation to approval and from approval to customs clearance."""
    parsed = map_columns(
        products,
        "created_on, approved_on, customs_on",
        lambda column: parse_date(column, "dd-MM-yyyy", "M/d/yyyy"),
    )
    duration_cols = {
        "days_approval": count_business_days("created_on", "approved_on"),
        "days_customs": count_business_days("approved_on", "customs_on"),
    }
    days_total = col("days_approval") + col("days_customs")
    days_elapsed = count_business_days("created_on", lit(run_date + timedelta(days=1)))
    style_counts = products.groupBy("style").agg(count("*").alias("style_items"))
    return lookup(parsed.withColumns(duration_cols), style_counts, "style").select(
        "item_code",
        *duration_cols,
        days_total.alias("days_total"),
        when(col("customs_on").isNull(), days_elapsed)
        .otherwise(days_total)
        .alias("days_till_today"),
        format_year_month("created_on").alias("month_started"),
        format_year_month("customs_on").alias("month_completed"),
        "style_items",
    )


@job
def item_onboarding_lead_times(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export item onboarding lead times as CSV for the master data dashboard."""
    lead_times = calculate_onboarding_lead_times(
        Inputs(spark, input_dir).products, run_date
    )
    return delimited().export(
        lead_times, Warehouse(spark, output_dir).path("exports", "item_onboarding")
    )
