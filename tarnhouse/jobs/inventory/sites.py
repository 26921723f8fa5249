"""Warehouse dimension: the warehouses and plants referenced by warehouse keys in the fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tarnhouse.functions.logic import is_true
from tarnhouse.functions.text import trim_or_unknown
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.operators.columns import reorder_columns
from tarnhouse.operators.dedup import duplicate_keys, latest_per_key
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.dimensions import upsert_dimension
from tarnhouse.tables.warehouse import Warehouse

SITES = "silver_warehouse_dimension"
SITE = ("source_system", "warehouse")
SITE_KEYS = EntityKeys("warehouse_key", "warehouse", source="source_system")


def filter_warehouse_rows(org_master: DataFrame) -> DataFrame:
    """Return the organisation master's warehouse rows with non-null keys, including superseded versions."""
    return drop_null_rows(org_master.filter(col("row_kind") == "WAREHOUSE"), SITE)


def get_latest_sites(org_master: DataFrame) -> DataFrame:
    """Return the latest row for each source system and warehouse."""
    return latest_per_key(filter_warehouse_rows(org_master), SITE, by="row_no")


def conform_sites(
    org_master: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Return each warehouse with its surrogate key, legal entity, region and active flag as of the run date."""
    today = lit(run_date)
    sites = control.with_labels(
        get_latest_sites(org_master), "sales_region", region="REGIONS"
    ).select(
        *SITE,
        *(
            trim_or_unknown(name).alias(name)
            for name in ("warehouse_name", "legal_entity", "region")
        ),
        is_true(today.between(col("valid_from"), coalesce("valid_to", today))).alias(
            "is_active"
        ),
    )
    return reorder_columns(SITE_KEYS.attach(sites))


def sync_site_dimension(
    inputs: Inputs, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Upsert the warehouse dimension from the organisation master and return its non-deleted rows."""
    table = warehouse.table(SITES, partition_by="source_system", gather=False)
    return upsert_dimension(
        table,
        conform_sites(inputs["org_master"], inputs.control, run_date),
        SITE_KEYS.key,
    )


@job
def warehouse_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the warehouse dimension, with legal entity, region and active flag, and report duplicate sites."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.table(f"{SITES}_duplicates").overwrite(
        duplicate_keys(filter_warehouse_rows(inputs["org_master"]), SITE)
    )
    return sync_site_dimension(inputs, warehouse, run_date)
