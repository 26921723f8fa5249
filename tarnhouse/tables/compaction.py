"""Compact a table's small files and clean up expired ones."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, pmod, xxhash64

from tarnhouse.operators.joins import lookup
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.tables.table import Table
from tarnhouse.tables.versions import FILE, FOLDER, ROW_INDEX, FileSet, get_data_folder

TARGET_FILE_BYTES = 256 * 1024 * 1024
DEFAULT_RETENTION = timedelta(days=7)


@dataclass
class _Partition:
    folders: list[str] = field(default_factory=list)
    files: int = 0
    size: int = 0

    def files_needed(self, target_bytes: int) -> int:
        return max(1, math.ceil(self.size / target_bytes))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions that have more files than their size requires, and return the number rewritten.

    Each output file is written by its own task, so work is balanced regardless of partition size.
    Readers see the old files until the new version is committed.
    """
    base_version = table.current()
    fragmented = [
        part
        for part in _partitions(table, base_version.files)
        if part.files > part.files_needed(target_bytes)
    ]
    if not fragmented:
        return 0
    assignments, num_tasks = [], 0
    for part in fragmented:
        assignments += [
            (folder, num_tasks, part.files_needed(target_bytes))
            for folder in part.folders
        ]
        num_tasks += part.files_needed(target_bytes)
    old_files = base_version.files.with_folders(
        folder for part in fragmented for folder in part.folders
    )
    plan_df = create_local_df(
        table.spark, assignments, f"{FOLDER} string, _first_task int, _tasks int"
    )
    task_id = col("_first_task") + pmod(xxhash64(FILE, ROW_INDEX), col("_tasks"))
    repartitioned_df = lookup(
        table.storage.scan(old_files, located=True), plan_df, FOLDER
    ).repartitionById(num_tasks, task_id.cast("int"))
    output_df = repartitioned_df.drop(FILE, ROW_INDEX, *plan_df.columns)
    new_files = table.storage.write(output_df, base_version.files.partition_by)
    table.storage.publish(
        base_version,
        "compact",
        base_version.files.without(old_files).plus(new_files),
        {"partitions": len(fragmented)},
    )
    return len(fragmented)


def _partitions(table: Table, files: FileSet) -> list[_Partition]:
    """Return each partition's file count and total size without reading file contents."""
    if not files.folders:
        return []
    listing_df = table.spark.read.format("binaryFile").load(table.storage.paths(files))
    stats_df = listing_df.groupBy(get_data_folder(col("_metadata.file_path"))).agg(
        count("*"), F.sum("length")
    )
    partitions: dict[tuple[str, ...], _Partition] = defaultdict(_Partition)
    for folder, file_count, size_bytes in sorted(stats_df.collect()):
        partition = partitions[files.partition_of(folder)]
        partition.folders.append(folder)
        partition.files += file_count
        partition.size += size_bytes
    return list(partitions.values())


def files_per_partition(table: Table, count_column: str = "files") -> DataFrame:
    """Count the non-empty data files in each partition of the current version."""
    files = table.current().files
    df = table.storage.scan(files, located=True)
    return df.groupBy(*files.partition_by).agg(
        count_distinct(FILE).cast("int").alias(count_column)
    )


def expired_folders(
    table: Table, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """List folders that were superseded, or orphaned by a failed write, before the retention cutoff."""
    versions = table.storage.all_versions()
    root = table.storage.folder
    cutoff = datetime.now(timezone.utc) - retention
    expired_versions = {
        older.number
        for older, newer in pairwise(versions)
        if newer.committed_at <= cutoff
    }
    retained = {
        folder
        for version in versions
        if version.number not in expired_versions
        for folder in version.files.folders
    }
    referenced = {folder for version in versions for folder in version.files.folders}
    orphaned = {
        name
        for name in table.storage.unpublished(versions)
        if root.modified_at(name) <= cutoff
    }
    return sorted(filter(root.exists, referenced - retained | orphaned))


def remove_superseded(
    table: Table, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """Delete expired folders written by this ``Table`` instance and return the full paths of the other expired folders.

    Files from earlier runs are never deleted here. Pass their paths to the storage system's own cleanup process.
    """
    expired_files = table.current().files.with_folders(
        expired_folders(table, retention)
    )
    owned_files = expired_files.with_folders(
        filter(table.storage.folder.owns, expired_files.folders)
    )
    table.storage.discard(owned_files)
    return table.storage.paths(expired_files.without(owned_files))
