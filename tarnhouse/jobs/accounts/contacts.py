"""Extract and clean account contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, posexplode, struct, transform, trim

from tarnhouse.functions.arrays import array_size_or_zero
from tarnhouse.functions.phones import normalize_contact_number
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import read_accounts_with_id
from tarnhouse.operators.dedup import latest_batch, latest_per_key
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.warehouse import Warehouse

CUSTOMER_CONTACT_SCHEMA = {
    "account_id": "bigint",
    "account_name": "string",
    "contact_id": "bigint",
    "email": "string",
    "phone": "string",
    "candidates": "int",
}


def with_primary_contact(accounts: DataFrame, role: str) -> DataFrame:
    """Add each account's earliest-created active contact for ``role`` and the ``candidates`` count."""

    def is_candidate(contact: Column) -> Column:
        return (contact.contact_role == role) & (
            contact.status.isNull() | (contact.status == "A")
        )

    def to_sortable_struct(contact: Column, index: Column) -> Column:
        return struct(
            contact.created_at.isNull().alias("undated"),
            contact.created_at.alias("created_at"),
            contact.contact_id.isNull().alias("unnumbered"),
            contact.contact_id.alias("contact_id"),
            index.alias("place"),
            contact.email.alias("email"),
            contact.phone.alias("phone"),
        )

    candidates = F.filter("contacts", is_candidate)
    ranking_columns = {
        "best": array_min(transform(candidates, to_sortable_struct)),
        "candidates": array_size_or_zero(candidates),
    }
    return (
        accounts.withColumns(ranking_columns)
        .select("*", "best.contact_id", "best.email", "best.phone")
        .drop("best")
    )


@job
def customer_contact_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: str = "ERP1",
) -> DataFrame:
    """Extract an ERP's active customers with their primary contact for order acknowledgements."""
    extract = latest_batch(
        read_accounts_with_id(Inputs(spark, input_dir), source), "extract_no"
    )
    active_accounts = latest_per_key(extract, "account_id", by="row_id").filter(
        col("status") == "A"
    )
    customers = with_primary_contact(active_accounts, "ACK").withColumn(
        "account_name", trim("account_name")
    )
    table = Warehouse(spark, output_dir).table(
        f"gold_{source.lower()}_customer_contacts"
    )
    return table.upsert(
        conform_to_schema(customers, CUSTOMER_CONTACT_SCHEMA),
        "account_id",
        missing="delete",
    )


def explode_contact_numbers(accounts: DataFrame) -> DataFrame:
    """Return one row per contact, numbered within its account, with normalized phone and mobile numbers."""
    contacts = accounts.select(
        "account_id", "country", posexplode("contacts").alias("place", "contact")
    )
    return contacts.select(
        "account_id",
        (col("place") + 1).alias("contact_no"),
        normalize_contact_number("contact.phone", "country").alias("phone"),
        normalize_contact_number("contact.mobile", "country", mobile=True).alias(
            "mobile"
        ),
    )


@job
def crm_phone_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize manually entered CRM phone numbers to digits using country-specific rules."""
    accounts = filter_by_source(Inputs(spark, input_dir).accounts, ["CRM"])
    return (
        Warehouse(spark, output_dir)
        .table("silver_crm_contacts")
        .overwrite(explode_contact_numbers(accounts))
    )
