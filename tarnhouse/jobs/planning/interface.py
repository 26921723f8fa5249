"""Full export to the planning system: all record types in a common envelope schema, in four record sets.

``current`` is the starting state for planning, and ``history`` is the demand for closed months. ``change``
is the diff against the latest export before the run date, and ``archive`` contains all exports to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
)

from tarnhouse.functions.logic import case_when
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.accounts.conform import conform_accounts
from tarnhouse.jobs.manufacturing.capacity import get_resource_links
from tarnhouse.jobs.planning import demand, masters, supply
from tarnhouse.jobs.planning.forecasts import SERIES
from tarnhouse.jobs.products.catalogue import PUBLISHED_ATTRIBUTES
from tarnhouse.jobs.products.units import build_unit_conversions
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.dedup import latest_batch
from tarnhouse.operators.staging import stage
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse

RECORD_KEY = ("record_type", "record_id")
CONTENT_COLUMNS = ("item_code", "location_code", "quantity", "payload")
# Candidate source columns for each searchable envelope column, in priority order.
ENVELOPE_SOURCES = {
    "item_code": ("item_code", "parent_item"),
    "location_code": ("location_code", "warehouse", "destination"),
    "quantity": ("quantity",),
}
# Besides requested demand, history includes shipped and invoiced demand, each grouped by the month of its date column.
FULFILLED_DEMAND = {"SHIPPED_DEMAND": "ship_date", "INVOICED_DEMAND": "invoice_date"}


def wrap_in_envelope(record_type: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert rows to the envelope schema: a JSON key, searchable columns and a JSON payload of non-key columns."""
    searchable_cols = (
        next(
            (col(source) for source in sources if source in df.columns), lit(None)
        ).alias(name)
        for name, sources in ENVELOPE_SOURCES.items()
    )
    return df.select(
        lit(record_type).alias("record_type"),
        to_json(struct(*keys)).alias("record_id"),
        *searchable_cols,
        to_json(struct(*(name for name in df.columns if name not in keys))).alias(
            "payload"
        ),
    )


def build_master_records(inputs: Inputs) -> list[DataFrame]:
    """Build master data records for items, customers, locations, resources and their relationships."""
    products = inputs.products
    control = inputs.control
    accounts = conform_accounts(inputs.accounts).filter(col("status") == "A")
    customers = accounts.select(
        *ACCOUNT_KEY, "account_name", "customer_type", "forecast_group", "sales_region"
    )
    locations = masters.build_locations(
        inputs["order_extracts"], inputs["inventory_lots"], inputs["supply_orders"]
    )
    bom = masters.build_bill_of_materials(products, control)
    return [
        wrap_in_envelope(
            "ITEM", products.select("item_code", *PUBLISHED_ATTRIBUTES), ["item_code"]
        ),
        wrap_in_envelope(
            "ITEM_UNITS", build_unit_conversions(products, control), ["item_code"]
        ),
        wrap_in_envelope("CUSTOMER", customers, ACCOUNT_KEY),
        wrap_in_envelope("LOCATION", locations, ["location_code"]),
        wrap_in_envelope(
            "LANE", masters.build_lanes(control), ["source_location", "destination"]
        ),
        wrap_in_envelope(
            "SOURCING",
            masters.build_sourcing_rules(products, control),
            ["item_code", "warehouse"],
        ),
        wrap_in_envelope(
            "PRODUCT_STRUCTURE", bom, ["parent_item", "warehouse", "sequence_no"]
        ),
        wrap_in_envelope(
            "ROUTING", masters.routings(products), ["item_code", "resource_id"]
        ),
        wrap_in_envelope(
            "RESOURCE_LINK",
            get_resource_links(control),
            ["resource_id", "linked_resource"],
        ),
    ]


def build_interface_records(inputs: Inputs, run_date: date) -> DataFrame:
    """Build the ``current`` and ``history`` record sets for all master, demand and supply record types."""
    products = inputs.products
    control = inputs.control
    forecasts = inputs["forecast_exports"]
    lines = inputs.order_lines.withColumn(
        "ship_date", array_max("deliveries.delivery_date")
    )
    monthly_demand = stage(
        demand.aggregate_monthly_demand(lines, products, control, run_date)
    )
    demand_by_type = {"DEMAND": monthly_demand} | {
        record_type: demand.aggregate_monthly_demand(
            lines, products, control, run_date, date_col
        )
        for record_type, date_col in FULFILLED_DEMAND.items()
    }
    is_historical = demand.is_historical_period(control, run_date)
    documents = supply.build_supply_documents(
        inputs.order_lines, inputs.supply_plan, products, run_date
    )
    stock = supply.calculate_opening_stock(inputs.lots, products, control, run_date)
    current = [
        *build_master_records(inputs),
        wrap_in_envelope(
            "CHANGED_SERIES", demand.find_changed_series(forecasts, products), SERIES
        ),
        wrap_in_envelope(
            "NEW_SERIES",
            demand.build_successor_series(forecasts, products, run_date),
            SERIES,
        ),
        wrap_in_envelope(
            "DEMAND", monthly_demand.filter(~is_historical), demand.DEMAND_KEY
        ),
        wrap_in_envelope("OPEN_ORDER", documents, ["doc_type", "doc_id"]),
        wrap_in_envelope(
            "OPENING_STOCK", stock, ["item_code", "warehouse", "expiry_date"]
        ),
    ]
    history = (
        wrap_in_envelope(record_type, df.filter(is_historical), demand.DEMAND_KEY)
        for record_type, df in demand_by_type.items()
    )
    record_sets = {"current": union_by_name(current), "history": union_by_name(history)}
    return union_by_name(
        df.select(lit(name).alias("record_set"), "*")
        for name, df in record_sets.items()
    )


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the records that differ between two snapshots, labelled ``add``, ``update`` or ``delete``."""
    old, new = col("old"), col("new")
    action = case_when([(old.isNull(), "add"), (new.isNull(), "delete")], "update")
    return (
        previous.select(*RECORD_KEY, struct(*CONTENT_COLUMNS).alias("old"))
        .join(
            current.select(*RECORD_KEY, struct(*CONTENT_COLUMNS).alias("new")),
            list(RECORD_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(*RECORD_KEY, action.alias("action"), inline(array(coalesce(new, old))))
    )


@job
def planning_interface_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export all master, demand and supply records to planning, with the changes since the previous export.

    Control totals per record set and type are written to ``interface_planning_totals`` for downstream
    reconciliation. A rerun for the same date overwrites that day's export and produces the same changes.
    """
    warehouse = Warehouse(spark, output_dir)
    sent_on = col("sent_on")
    records = build_interface_records(Inputs(spark, input_dir), run_date).withColumn(
        "sent_on", lit(run_date)
    )
    archive = warehouse.table(
        "interface_planning_archive", partition_by="sent_on, record_set", gather=False
    )
    # Rebalance because each write task sorts its records, and a small input partition can expand to any number of rows.
    exported = archive.replace_where(
        records.hint("rebalance", *RECORD_KEY),
        sent_on == lit(run_date),
        unique=RECORD_KEY,
    )
    previous = latest_batch(archive.read().filter(sent_on < lit(run_date)), "sent_on")
    metadata_cols = {"record_set": lit("change"), "sent_on": lit(run_date)}
    changes = diff_snapshots(previous, exported).withColumns(metadata_cols)
    export_batch = union_by_name(
        [exported, warehouse.table("interface_planning_changes").overwrite(changes)]
    )
    control_totals = export_batch.groupBy("record_set", "record_type").agg(
        count("*").alias("records"), F.sum("quantity").alias("quantity")
    )
    warehouse.table("interface_planning_totals").overwrite(control_totals)
    all_records = union_by_name(
        [export_batch, archive.read().withColumn("record_set", lit("archive"))]
    )
    return all_records.select(
        "record_set", "sent_on", *RECORD_KEY, "action", *CONTENT_COLUMNS
    )
