"""Routine commands for any warehouse: loading files, deleting, archiving, validating, compacting and querying."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tarnhouse.errors import EmptyBatchError
from tarnhouse.jobs.accounts.conform import retire_account_source
from tarnhouse.jobs.quality.star_keys import check_keys
from tarnhouse.operators.columns import rename_columns, safe_name, transform_if
from tarnhouse.operators.quality import require_passed, run_checks, stored_table_checks
from tarnhouse.operators.schemas import (
    conform_to_schema,
    export_schema,
    create_local_df,
)
from tarnhouse.plans.load import LoadSpec, load, reconcile_row_counts, standardise_batch
from tarnhouse.sources.files import read_external_files
from tarnhouse.tables.archive import Archive
from tarnhouse.tables.catalog_table import CatalogTable
from tarnhouse.tables.compaction import (
    DEFAULT_RETENTION,
    TARGET_FILE_BYTES,
    compact,
    remove_superseded,
)
from tarnhouse.tables.table import Table
from tarnhouse.tables.warehouse import Warehouse

_MEGABYTE = 1024**2


def _read_standardised(
    target: Table,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None,
    schema: str | None,
) -> DataFrame:
    target_schema = target.current().files.schema if target.exists() else None
    return standardise_batch(
        read_external_files(
            target.spark, path, file_format, options, schema, target_schema, safe_name
        )
    )


def load_files(
    spark: SparkSession,
    path: str,
    warehouse_dir: str,
    table: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: str | None = None,
    keys: Sequence[str] = (),
    mode: str = "upsert",
    incremental: bool = False,
    within: Sequence[str] = (),
    month_of: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Load CSV, JSON, XML or Parquet files of any size into a bronze table and return the table's history.

    ``mode`` is upsert, soft_delete, hard_delete, append or overwrite. ``options`` are passed to the Spark reader; CSV
    fields with line breaks need multiLine=true. Column types come from ``schema``, then from the existing table, and
    are otherwise inferred. Batches that are empty or contain duplicate keys or type mismatches are rejected.
    """
    spec = LoadSpec(
        table, keys, mode, incremental, within, month_of, watermark=watermark
    )
    warehouse = Warehouse(spark, warehouse_dir)
    target = spec.open(warehouse)
    load(
        warehouse,
        spec,
        _read_standardised(target, path, file_format, options, schema),
        target,
        path=path,
    )
    return target.history()


def load_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    mode: str = "append",
    options: Mapping[str, str] | None = None,
    safe_names: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Load a folder of CSV files into a Spark catalog table and return the table's rows.

    ``overwrite`` mode infers column types, and ``append`` mode keeps the existing ones. ``safe_names`` sanitizes
    headers to letters, digits and underscores. Data is stored under ``root`` (by default the Spark warehouse
    directory), where it remains available to later sessions.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"The mode is overwrite or append, not {mode!r}.")
    target = CatalogTable(spark, table, root)
    schema = target.read().schema if mode == "append" and target.exists() else None
    df = read_external_files(
        spark,
        path,
        "csv",
        options,
        stored=schema,
        stored_name=safe_name if safe_names else str,
    )
    write = target.append if mode == "append" else target.overwrite
    write(
        df.transform(
            transform_if, safe_names, lambda raw_df: rename_columns(raw_df, safe_name)
        )
    )
    return target.read()


def delete_missing_keys(
    spark: SparkSession,
    path: str,
    warehouse_dir: str,
    table: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: str | None = None,
    within: Sequence[str] = (),
    hard: bool = False,
    keys: Sequence[str] = (),
    source: Mapping[str, str] | None = None,
) -> DataFrame:
    """Soft- or hard-delete rows that are missing from a source's full key list and return the table's history.

    Incremental extracts don't capture deletes, so a full key list accompanies them. An empty list is treated
    as a failed export and rejected. ``keys`` are the list's columns to match on (by default all). ``source``,
    such as source_system=ERP1, limits the delete to the rows that the list covers.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    literals = {name: lit(value) for name, value in (source or {}).items()}
    target = warehouse.table(table)
    scope_cols = [*within, *literals]
    source_df = _read_standardised(
        target, path, file_format, options, schema
    ).withColumns(literals)
    if source_df.isEmpty():
        raise EmptyBatchError(f"The key list for {table} is empty.")
    join_keys = dict.fromkeys([*scope_cols, *(keys or source_df.columns)])
    source_keys_df = conform_to_schema(
        source_df, export_schema(target.read().select(*join_keys))
    ).distinct()
    target.delete_missing(source_keys_df, soft=not hard, within=scope_cols)
    reconcile_row_counts(warehouse, target, source_keys_df, scope_cols)
    return target.history()


def archive_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    day: date,
    keys: Sequence[str],
    grain: str = "month",
) -> DataFrame:
    """Archive a snapshot of a table at ``month`` or ``day`` grain and return the row count per snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    archive = Archive(warehouse, table, keys, grain)
    archive.add(warehouse.table(table).read(), day)
    return (
        archive.table.read()
        .groupBy(archive.stamp_column)
        .agg(count("*").alias("row_count"))
    )


def check_table(
    spark: SparkSession, warehouse_dir: str, table: str, keys: Sequence[str]
) -> DataFrame:
    """Check that a table has rows, unique non-null keys and non-null audit columns, and isn't mostly soft-deleted.

    Results are written to ``quality_<table>`` before any failure is raised.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    results_df = run_checks(warehouse.table(table).read(), stored_table_checks(keys))
    saved_results_df = warehouse.table(f"quality_{table}").overwrite(results_df)
    require_passed(saved_results_df)
    return saved_results_df


def compact_tables(
    spark: SparkSession,
    warehouse_dir: str,
    tables: Sequence[str] = (),
    file_megabytes: int = TARGET_FILE_BYTES // _MEGABYTE,
    retention_days: int = DEFAULT_RETENTION.days,
) -> DataFrame:
    """Compact small files in the given tables (by default all) and list the expired folders from earlier runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = []
    for table in map(warehouse.table, tables or warehouse.table_names()):
        compacted_count = compact(table, file_megabytes * _MEGABYTE)
        results.append(
            (
                table.name,
                compacted_count,
                remove_superseded(table, timedelta(days=retention_days)),
            )
        )
    return create_local_df(
        spark,
        results,
        "table_name string, compacted_partitions int, expired array<string>",
    )


def reset_watermark(
    spark: SparkSession, warehouse_dir: str, table: str, source: str | None = None
) -> DataFrame:
    """Reset a table's watermark for one or all sources to force a full reload, and return the remaining watermarks."""
    watermarks = Warehouse(spark, warehouse_dir).watermarks(table)
    watermarks.reset(source)
    return watermarks.read()


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List a warehouse's tables with their layout and latest commit, reading only metadata."""
    warehouse = Warehouse(spark, warehouse_dir)

    def describe_table(name: str) -> tuple:
        version = warehouse.table(name).current()
        layout = len(version.files.schema), ", ".join(version.files.partition_by)
        return name, *layout, version.number, version.operation, version.committed_at

    schema = "table_name string, columns int, partition_by string, version int, operation string, written_at timestamp"
    return create_local_df(
        spark, [describe_table(name) for name in warehouse.table_names()], schema
    )


def table_history(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """List a table's versions with their timestamp, operation and load metrics."""
    return Warehouse(spark, warehouse_dir).table(table).history()


def query(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query that can reference the warehouse's tables by name."""
    warehouse = Warehouse(spark, warehouse_dir)
    for name in warehouse.table_names():
        # Registering a table triggers a file listing, so skip tables whose names don't appear in the query.
        if name.lower() in sql.lower():
            warehouse.table(name).register()
    return spark.sql(sql)


WAREHOUSE_COMMANDS = (
    load_files,
    load_csv_table,
    delete_missing_keys,
    archive_table,
    check_table,
    check_keys,
    compact_tables,
    reset_watermark,
    retire_account_source,
    list_tables,
    table_history,
    query,
)
