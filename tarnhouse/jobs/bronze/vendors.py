"""Ingest the vendor list from batches of CSV files, where each batch is a full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tarnhouse.errors import DuplicateKeyError
from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.text import null_if_in
from tarnhouse.jobs import job
from tarnhouse.operators.columns import is_internal, safe_name
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.stamps import DELETED, MONTH
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.plans.load import LoadSpec, create_target, load
from tarnhouse.sources.delimited import (
    Dialect,
    cell_under,
    parse_with_headers,
    get_header_columns,
)
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

CREATED = "_created"
VENDORS = LoadSpec(
    "bronze_vendors",
    keys="VendorNo",
    mode="soft_delete",
    month_of=CREATED,
    allow_empty=True,
)
BACKSLASH_CSV = Dialect(escape="\\")
# Headers the load depends on; all other columns are discovered from the files.
REQUIRED_HEADERS = ("Vendor No.", "Created On")
PUBLISHED_COLUMN_MAPPING = {
    "VendorNo": "vendor_no",
    "VendorName": "vendor_name",
    "AddressStreet": "address",
    "CreditLimit": "credit_limit",
    "PayTerms": "pay_terms",
}


def parse_vendor_rows(files: DataFrame, extra_headers: list[str]) -> DataFrame:
    """Parse each file using its own header and return distinct rows with sanitized column names."""
    header_variants: dict[str, list[str]] = {}
    for header in dict.fromkeys([*REQUIRED_HEADERS, *extra_headers]):
        header_variants.setdefault(safe_name(header).lower(), []).append(header)
    columns = (
        null_if_in(trim(cell_under(*variants)), ["", "NaN"]).alias(
            safe_name(variants[0])
        )
        for name, variants in header_variants.items()
        if name
    )
    vendors = drop_null_rows(
        parse_with_headers(files, BACKSLASH_CSV).select(*columns), "VendorNo"
    ).distinct()
    return vendors.withColumn(CREATED, parse_date("CreatedOn"))


def load_vendor_batches(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load unprocessed batches and return the table's published and audit columns."""
    table = create_target(warehouse, VENDORS, parse_vendor_rows(files, []))
    for arrived_at, batch_filter, metadata in deliveries(
        files, "arrived_at", new_to=table
    ):
        batch_files = files.filter(batch_filter)
        try:
            load(
                warehouse,
                VENDORS,
                parse_vendor_rows(
                    batch_files, get_header_columns(batch_files, BACKSLASH_CSV)
                ),
                table,
                **metadata,
            )
        except DuplicateKeyError as error:
            warehouse.alert(
                VENDORS.table, f"The drop of {arrived_at} was rejected. {error}"
            )
            table.note("rejected", **metadata)
    audit_schema = {
        name: dtype for name, dtype in table.read().dtypes if is_internal(name)
    }
    return conform_to_schema(
        table.read(), dict.fromkeys(PUBLISHED_COLUMN_MAPPING, "string") | audit_schema
    ).withColumnsRenamed(PUBLISHED_COLUMN_MAPPING)


@job
def bronze_csv_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge vendor batches in arrival order, soft-deleting vendors missing from a batch.

    Files with the same arrival time form one batch. New columns are added to the table. A batch with
    conflicting rows for the same vendor number is rejected entirely and raises an alert.
    """
    vendors = load_vendor_batches(
        Inputs(spark, input_dir).landing("vendor_csv"), Warehouse(spark, output_dir)
    )
    return vendors.select(
        *PUBLISHED_COLUMN_MAPPING.values(),
        col(DELETED).alias("deleted"),
        col(MONTH).alias("part_month"),
    )
