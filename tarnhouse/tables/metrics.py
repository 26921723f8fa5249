"""Row count metrics for table writes."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    count_if,
    from_json,
    inline,
    lit,
)

from tarnhouse.operators.columns import (
    Names,
    is_internal,
    parse_column_names,
    union_by_name,
)
from tarnhouse.operators.compare import with_changes
from tarnhouse.operators.joins import lookup
from tarnhouse.tables.batch import Batch
from tarnhouse.tables.table import Table

METRIC_NAMES = (
    "raw_rows",
    "source_rows",
    "rows_inserted",
    "rows_updated",
    "rows_unchanged",
    "rows_after",
)


def upsert_with_metrics(
    table: Table, rows: DataFrame, keys: Names, ignore: Names = (), **metadata: Any
) -> None:
    """Upsert rows and record the inserted, updated and unchanged row counts in the new version.

    Internal columns and those in ``ignore`` are excluded from change detection. Extra ``metadata``, such as
    ``batch`` and ``raw_rows``, is recorded alongside the counts.
    """
    target_df = table.create(rows.schema).read()
    excluded_cols = {*parse_column_names(keys), *parse_column_names(ignore)}

    def compute_metrics(batch: Batch) -> dict[str, Any]:
        source_df = batch.rows
        matched_df = table.replaced_by(batch)
        # Align both sides to the merged schema by adding each other's missing columns.
        new_df = union_by_name([source_df, target_df.limit(0)])
        old_df = union_by_name([matched_df, source_df.limit(0)])
        compare_cols = [
            name
            for name in new_df.columns
            if name not in excluded_cols and not is_internal(name)
        ]
        change_count = array_size("changed")
        inserted_count = count_if(change_count.isNull())
        metrics_df = with_changes(new_df, old_df, keys, compare_cols).agg(
            count("*").alias("source_rows"),
            inserted_count.alias("rows_inserted"),
            count_if(change_count > 0).alias("rows_updated"),
            count_if(change_count == 0).alias("rows_unchanged"),
            (inserted_count + target_df.agg(count("*")).scalar()).alias("rows_after"),
        )
        return metadata | metrics_df.first().asDict()

    table.upsert(rows, keys, audit=compute_metrics)


def collect_write_metrics(tables: Iterable[Table], metrics_table: Table) -> DataFrame:
    """Append one record per table version not yet in ``metrics_table``, and return all records."""
    metrics = from_json(
        "details",
        ", ".join(
            f"{name} bigint" for name in ("batch", *METRIC_NAMES, "rows_deleted")
        ),
    )
    history_df = union_by_name(
        table.history().withColumn("table_name", lit(table.name)) for table in tables
    )
    metrics_df = history_df.select(
        "table_name", "version", "committed_at", "operation", inline(array(metrics))
    )
    existing_df = metrics_table.create(metrics_df.schema).read()
    metrics_table.append(lookup(metrics_df, existing_df, "table_name, version", "anti"))
    return metrics_table.read()
