"""Parse and standardise point-of-sale claims from distributor-specific formats."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, desc, inline, lit, trim, upper

from tarnhouse.functions.custom import (
    make_pandas_udf,
    make_scalar_udf,
    register_sql_udf,
)
from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.numbers import parse_accounting_amount
from tarnhouse.functions.text import clean_cell, title_case
from tarnhouse.jobs import job
from tarnhouse.operators.cleaning import fill_nulls, mask_columns
from tarnhouse.operators.columns import drop_internal, map_columns
from tarnhouse.operators.joins import point_in_time_join
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.inputs import Inputs, deduplicate_claims, filter_by_source
from tarnhouse.tables.warehouse import Warehouse

CLAIM_SCHEMA = {
    "claim_id": "bigint",
    "distributor": "string",
    "invoice_date": "date",
    "item_code": "string",
    "quantity": "int",
    "amount": "decimal(18,2)",
}
DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy", "yyyyMMdd")
UNKNOWN_ITEM = "unknown"
ALIAS_KEY = ("distributor", "distributor_item")
END_USER_TEXT_COLUMNS = ("end_user_name", "postal_code", "vertical")


def get_item_aliases(products: DataFrame) -> DataFrame:
    """Return one row per distributor item alias, with its normalised code and validity period."""
    return products.select("item_code", inline("aliases")).select(
        "distributor",
        upper(trim("code")).alias("distributor_item"),
        "valid_from",
        coalesce("valid_to", lit(date.max)).alias("valid_to"),
        "item_code",
    )


def parse_claims(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Parse claim dates and amounts, resolve item codes as of the invoice date, and deduplicate."""
    parsed_cols = {
        "invoice_date": parse_date("invoiced_on", *DATE_PATTERNS),
        "amount": parse_accounting_amount("amount"),
        "distributor_item": upper(trim("distributor_item")),
    }
    alias_priority = [desc("valid_from"), asc("item_code")]
    joined = point_in_time_join(
        claims.withColumns(parsed_cols),
        get_item_aliases(products),
        ALIAS_KEY,
        "invoice_date",
        alias_priority,
    )
    return fill_nulls(deduplicate_claims(joined), {"item_code": UNKNOWN_ITEM})


@job
def pos_claim_conform(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    distributors: Sequence[str] = (),
) -> DataFrame:
    """Conform claims from ``distributors`` (default: all) to one schema and internal item codes, and upsert them."""
    inputs = Inputs(spark, input_dir)
    claims = parse_claims(
        filter_by_source(inputs["pos_claims"], distributors, "distributor"),
        inputs.products,
    )
    table = Warehouse(spark, output_dir).table(
        "silver_pos_claims", partition_by="distributor", gather=False
    )
    table.upsert(
        add_audit_columns(conform_to_schema(claims, CLAIM_SCHEMA)),
        "claim_id",
        within="distributor",
    )
    return drop_internal(table.read())


def clean_end_users(claims: DataFrame) -> DataFrame:
    """Clean end-user fields and mask the ID; drop claims with too few non-null fields to identify the end user."""
    end_users = claims.select(
        "claim_id", "end_user_id", *END_USER_TEXT_COLUMNS, "quantity"
    )
    cleaned = (
        map_columns(end_users, END_USER_TEXT_COLUMNS, clean_cell)
        .dropna(thresh=2, subset=END_USER_TEXT_COLUMNS)
        .withColumns(
            {
                "end_user_name": title_case("end_user_name"),
                "vertical": upper("vertical"),
            }
        )
    )
    filled = fill_nulls(
        cleaned, {"end_user_name": "Unknown", "vertical": "Unknown", "quantity": 0}
    )
    return mask_columns(filled, "end_user_id")


@job
def text_value_cleanup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply standard text cleaning to claims: whitespace, placeholders, casing, defaults and masking."""
    return clean_end_users(Inputs(spark, input_dir).claims)


@job
def custom_function_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label claims with the end user's initial using a scalar UDF, a pandas UDF and a SQL-registered UDF."""

    def get_initial(name: str | None) -> str | None:
        return name[0] if name else None

    def get_initials(names: pd.Series) -> pd.Series:
        return names.astype("string").str.get(0)

    initial_udf = make_scalar_udf(get_initial, "string")
    register_sql_udf(spark, "initial", initial_udf)
    claims = Inputs(spark, input_dir).claims
    return spark.sql(
        "SELECT *, initial(end_user_name) AS by_sql FROM {claims}", claims=claims
    ).select(
        "claim_id",
        initial_udf("end_user_name").alias("by_row"),
        make_pandas_udf(get_initials, "string")("end_user_name").alias("by_batch"),
        "by_sql",
    )
