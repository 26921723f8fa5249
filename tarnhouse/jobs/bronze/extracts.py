"""Load database extracts from the ERP, CRM and planning systems into bronze tables."""

from __future__ import annotations

import logging
from calendar import SATURDAY
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnhouse.functions.dates import (
    parse_compact_date,
    is_past_retention,
    saturday_on_or_after,
)
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.operators.cleaning import trim_text
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.stamps import MONTH, filter_active_rows
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.plans.load import LoadSpec, create_target, load, standardise_batch
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


@job
def bronze_order_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "bronze_order_lines",
    keys: Sequence[str] = ("line_id",),
    month_of: str = "ordered_at",
    mode: str = "upsert",
) -> DataFrame:
    """Merge incremental order line extracts into one table, partitioned by order month.

    Extracts are applied in ``extract_no`` order. The last extract containing a line overwrites all of its
    values, even with an older ``updated_at``. The table history records each load's maximum ``updated_at``.
    Subsequent runs load only new data, including a source's late-arriving rows for an earlier extract.
    Modes that would delete lines missing from an extract are rejected.
    """
    spec = LoadSpec(
        table, keys, mode, incremental=True, month_of=month_of, watermark="updated_at"
    )
    extracts = Inputs(spark, input_dir)["order_extracts"]
    warehouse = Warehouse(spark, output_dir)
    cleaned = standardise_batch(extracts)
    target = create_target(warehouse, spec, cleaned)
    for batch in deliveries(extracts, "extract_no", new_to=target):
        load(warehouse, spec, cleaned.filter(batch.rows), target, **batch.notes)
    value_columns = (
        "extract_no",
        "status",
        "customer_po",
        "quantity",
        "amount",
        "updated_at",
    )
    return target.read().select(
        "line_id", *value_columns, col(MONTH).alias("part_month")
    )


@job
def bronze_hard_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mode: str = "hard_delete",
) -> DataFrame:
    """Sync the account table with each source's full extracts.

    ``mode`` controls how accounts missing from a source's extract are handled: ``hard_delete`` removes them,
    ``soft_delete`` flags them and ``overwrite`` replaces all of the source's rows. ``inserted_in`` records
    the extract that inserted the account. Subsequent runs load only new data.
    """
    spec = LoadSpec(
        "bronze_source_accounts",
        ACCOUNT_KEY,
        mode,
        within="source_system",
        insert_only="inserted_in",
    )
    extracts = drop_null_rows(
        Inputs(spark, input_dir)["account_extracts"], "account_id"
    )
    warehouse = Warehouse(spark, output_dir)
    deduplicated = latest_per_key(extracts, [*ACCOUNT_KEY, "extract_no"], by="row_id")
    accounts = trim_text(deduplicated, but=ACCOUNT_KEY).withColumn(
        "inserted_in", col("extract_no")
    )
    table = create_target(warehouse, spec, accounts)
    for batch in deliveries(extracts, "extract_no", new_to=table):
        load(warehouse, spec, accounts.filter(batch.rows), table, **batch.notes)
    return filter_active_rows(table.read()).select(
        *ACCOUNT_KEY, "account_name", "status", "inserted_in"
    )


@job
def bronze_snapshot_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retention_months: int = 13,
) -> DataFrame:
    """Store weekly planning exports as snapshots, partitioned by week-ending Saturday.

    An export replaces all data for its own and later weeks, so resending a week corrects it.
    Weeks older than the retention period, measured from the end of the run month, are purged.
    """
    exports = Inputs(spark, input_dir)["supply_orders"]
    generation_date = col("generation_date")
    orders = exports.distinct().withColumns(
        {
            "generation_date": saturday_on_or_after("exported_at"),
            "ship_date": parse_compact_date("ship_date"),
        }
    )
    history = Warehouse(spark, output_dir).table(
        "bronze_supply_history", partition_by="generation_date", gather=False
    )
    history.create(orders.schema)
    for exported_at, batch_filter, metadata in deliveries(
        exports, "exported_at", new_to=history
    ):
        week_ending = exported_at.date() + timedelta(
            days=(SATURDAY - exported_at.weekday()) % 7
        )
        audit = make_metrics_audit(**metadata, watermark=week_ending)
        history.replace_where(
            orders.filter(batch_filter), generation_date >= lit(week_ending), audit
        )
    history.delete_where(is_past_retention(generation_date, run_date, retention_months))
    logger.info(
        "%s is loaded up to the week of %s.",
        history.name,
        history.last_noted("watermark"),
    )
    value_columns = ("order_kind", "item_code", "location_dc", "quantity", "ship_date")
    return history.read().select(generation_date, "plan_order_id", *value_columns)
