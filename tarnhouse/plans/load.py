"""Bronze ingestion: a declarative spec per source table and a generic batch loader driven by it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, format_string, lit

from tarnhouse.errors import EmptyBatchError
from tarnhouse.functions.logic import named
from tarnhouse.operators.cleaning import nullify_nans, trim_text
from tarnhouse.operators.columns import (
    Names,
    parse_column_names,
    rename_columns,
    safe_name,
    union_by_name,
)
from tarnhouse.operators.quality import counts_reconcile
from tarnhouse.operators.stamps import MONTH, filter_active_rows, add_audit_columns
from tarnhouse.tables.batch import Batch
from tarnhouse.tables.table import Table
from tarnhouse.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

# How each keyed load mode handles target rows that are missing from the batch.
_MISSING_ROW_ACTIONS = {
    "upsert": "keep",
    "soft_delete": "flag",
    "hard_delete": "delete",
}
LOAD_MODES = (*_MISSING_ROW_ACTIONS, "append", "overwrite")


@dataclass(frozen=True)
class LoadSpec:
    """Load configuration for one source table.

    An ``incremental`` batch contains only changes; otherwise it is a full snapshot, at least for the
    ``within`` column values it contains. The table is partitioned by those columns and by the month of
    ``month_of``. ``insert_only`` columns are never updated, and ``watermark`` names the column whose
    maximum value is reported by each load.
    """

    table: str
    keys: Names = ()
    mode: str = "upsert"
    incremental: bool = False
    within: Names = ()
    month_of: str | None = None
    insert_only: Names = ()
    watermark: str | None = None
    allow_empty: bool = False

    def __post_init__(self) -> None:
        if self.mode not in LOAD_MODES:
            raise ValueError(
                f"{self.table}: the load mode is one of {LOAD_MODES}, not {self.mode!r}."
            )
        if not self.keys and (self.incremental or self.mode in _MISSING_ROW_ACTIONS):
            raise ValueError(
                f"{self.table}: incremental loads, upserts and deletes need keys."
            )
        if self.incremental and self.mode not in ("upsert", "append"):
            raise ValueError(
                f"{self.table}: {self.mode} would lose the rows that an incremental batch lacks."
            )

    def open(self, warehouse: Warehouse) -> Table:
        """Return the target table."""
        month_cols = [MONTH] if self.month_of else []
        return warehouse.table(
            self.table,
            [*parse_column_names(self.within), *month_cols],
            bool(month_cols),
            self.watermark,
        )


@dataclass(frozen=True)
class LoadReport:
    """Row count and high watermark of a loaded batch."""

    rows: int
    watermark: Any


def standardise_batch(batch: DataFrame) -> DataFrame:
    """Sanitise column names, convert NaN to null, trim strings and deduplicate. Bronze gets no other cleaning."""
    return trim_text(nullify_nans(rename_columns(batch, safe_name))).distinct()


def create_target(
    warehouse: Warehouse, spec: LoadSpec, template_df: DataFrame
) -> Table:
    """Create the target table if it doesn't exist, using the schema of ``template_df`` plus audit columns."""
    return spec.open(warehouse).create(
        add_audit_columns(template_df, spec.month_of).schema
    )


def load(
    warehouse: Warehouse,
    spec: LoadSpec,
    batch: DataFrame,
    target: Table | None = None,
    **metadata: Any,
) -> LoadReport:
    """Add audit columns to a batch and write it. Empty batches and duplicate keys are rejected without changing the table.

    The load metrics and ``metadata`` are recorded in the table history. Pass ``target`` to reuse a target table
    that is already open.
    """
    table = target or spec.open(warehouse)
    df = add_audit_columns(batch, spec.month_of)
    metrics: dict[str, Any] = {}

    def audit_batch(written_batch: Batch) -> dict[str, Any]:
        metrics.update(rows=written_batch.size, watermark=written_batch.watermark)
        if not metrics["rows"] and not spec.allow_empty:
            raise EmptyBatchError(f"The batch for {spec.table} is empty.")
        return metrics | metadata

    if spec.mode == "append":
        table.append(df, audit_batch)
    elif spec.mode == "overwrite" and spec.within:
        table.replace_partitions(df, spec.within, unique=spec.keys, audit=audit_batch)
    elif spec.mode == "overwrite":
        table.overwrite(df, unique=spec.keys, audit=audit_batch)
    else:
        missing_action = _MISSING_ROW_ACTIONS[spec.mode]
        written_df = table.upsert(
            df,
            spec.keys,
            missing=missing_action,
            within=spec.within,
            insert_only=spec.insert_only,
            audit=audit_batch,
        )
        if not spec.incremental:
            reconcile_row_counts(warehouse, table, written_df, spec.within)
    logger.info("Loaded %s: %s", spec.table, metrics)
    return LoadReport(**metrics)


def reconcile_row_counts(
    warehouse: Warehouse, table: Table, source_keys_df: DataFrame, within: Names = ()
) -> None:
    """Alert for each ``within`` group (e.g. a source system) with significantly more snapshot keys than active rows."""
    group_cols = parse_column_names(within)
    dfs_by_side = {"_keys": source_keys_df, "_live": filter_active_rows(table.read())}
    combined_df = union_by_name(
        df.select(*group_cols, lit(1).alias(side)) for side, df in dfs_by_side.items()
    )
    counts_df = combined_df.groupBy(*group_cols).agg(
        *(count(side).alias(side) for side in dfs_by_side)
    )
    group_values = (
        coalesce(named(name).cast("string"), lit("None")) for name in group_cols
    )
    subject = concat_ws(" ", lit(table.name), *group_values).alias("subject")
    message = format_string(
        "The source has %s keys, but only %s rows are live.", *dfs_by_side
    ).alias("message")
    warehouse.alert_all(
        counts_df.filter(~counts_reconcile(*map(col, dfs_by_side))).select(
            subject, message
        )
    )
