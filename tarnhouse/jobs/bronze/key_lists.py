"""Detect deletes from each ERP's full key list, since incremental extracts do not report them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnhouse.jobs import job
from tarnhouse.operators.joins import drop_null_rows, drop_duplicate_rows
from tarnhouse.operators.stamps import DELETED, MONTH, add_audit_columns
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.plans.load import reconcile_row_counts
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.metrics import collect_write_metrics, upsert_with_metrics
from tarnhouse.tables.warehouse import Warehouse


@job
def key_list_soft_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "bronze_listed_order_lines",
    keys: Sequence[str] = ("line_id",),
    key_list: str = "LINE_KEY",
    sources: Sequence[str] = (),
) -> DataFrame:
    """Upsert each order line extract, then soft-delete stored lines missing from the source's key list.

    ``key_list`` is the ``row_kind`` of the supplement rows that hold the keys. Deletes are skipped for sources
    without a key list, and a soft-deleted line is restored only when the line itself is resent. Metrics for each
    write go to ``write_metrics``. An alert is raised if a list has significantly more keys than there are active
    lines. Subsequent runs resume after the last completed batch.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    composite_key = ["source_system", *keys]
    extracts = filter_by_source(inputs["order_extracts"], sources)
    source_keys = drop_null_rows(
        filter_by_source(inputs["order_supplements"], sources).filter(
            col("row_kind") == key_list
        ),
        composite_key,
    )
    lines = add_audit_columns(extracts, month_of="ordered_at").withColumn(
        "deleted_in", lit(None).cast("int")
    )
    target = warehouse.table(table, partition_by=MONTH).create(lines.schema)
    for batch in deliveries(
        extracts.select("extract_no").union(source_keys.select("extract_no")),
        "extract_no",
        new_to=target,
    ):
        upsert_with_metrics(
            target,
            drop_duplicate_rows(lines.filter(batch.rows), keys),
            keys,
            ignore="extract_no",
            batch=batch.value,
        )
        batch_keys = source_keys.filter(batch.rows).select(*composite_key)
        delete_markers = {"deleted_in": lit(batch.value)}
        target.delete_missing(
            batch_keys,
            soft=True,
            within="source_system",
            marks=delete_markers,
            batch=batch.value,
            **batch.notes,
        )
        reconcile_row_counts(warehouse, target, batch_keys.distinct(), "source_system")
    collect_write_metrics([target], warehouse.table("write_metrics"))
    value_columns = ("source_system", "extract_no", "status", "quantity", "amount")
    return target.read().select(
        "line_id", *value_columns, col(DELETED).alias("deleted"), "deleted_in"
    )
