"""A versioned table where each overwrite, append, upsert and delete commits a new version.

An upsert stages the incoming rows first, so they are computed once and need no caching. A single pass over their
keys validates them and collects statistics. The scan of existing rows is then limited to the key range, and only
partitions with matches are rewritten. Small key sets are broadcast; large ones are joined to the existing keys only.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NullType, StructType

from tarnhouse.errors import DataQualityError, MissingVersionError, SchemaError
from tarnhouse.functions.hashing import UNKNOWN_KEY
from tarnhouse.functions.logic import all_of, is_true, named
from tarnhouse.operators.columns import Names, is_key, parse_column_names
from tarnhouse.operators.joins import fits_broadcast, flag_matches, lookup
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.operators.stamps import DELETED, LOADED_AT
from tarnhouse.tables.batch import Batch
from tarnhouse.tables.labels import LABEL, LabelledRows
from tarnhouse.tables.versions import FileSet, Version, VersionedFolder

# Action for existing rows that are absent from a full snapshot or key list; "flag" is a soft delete.
Missing = Literal["keep", "flag", "delete"]
# Callback run on staged rows before the commit. It may reject them or return metrics for the table history.
Audit = Callable[[Batch], Mapping[str, Any] | None]

# Number of files a task can write without causing a small files problem.
_FEW_PARTITIONS = 6


def make_metrics_audit(**metrics: Any) -> Audit:
    """Return an audit callback that only records the given precomputed metrics."""
    return lambda batch: metrics


class Table:
    """A Parquet table at a path. ``partition_by`` applies when the table is created or overwritten.

    Incoming rows are shuffled by the partition columns so that tasks don't each write a small file to every
    partition. Disable ``gather`` if a write touches only a few partitions or its rows are already partitioned
    that way. ``watermark`` names the column whose maximum is exposed to audit callbacks.

    Methods that write rows return those rows as written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Names | None = None,
        gather: bool = True,
        watermark: str | None = None,
    ):
        self.spark = spark
        self.gather = gather
        self.watermark = watermark
        self.name = path.rstrip("/").rpartition("/")[2]
        self.storage = VersionedFolder(spark, path)
        self._declared_partitions = (
            None if partition_by is None else tuple(parse_column_names(partition_by))
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.storage.latest() is not None

    def current(self) -> Version:
        """Return the latest version, raising if the table doesn't exist."""
        if latest := self.storage.latest():
            return latest
        raise MissingVersionError(f"There is no table at {self.storage.folder.path}.")

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the given version, by default the latest. Later writes don't affect the result."""
        snapshot = self.current() if version is None else self.storage.version(version)
        return self.storage.scan(snapshot.files)

    def replaced_by(self, batch: Batch) -> DataFrame:
        """Return existing rows that match the batch's keys. For unmatched rows, at most the keys are shuffled."""
        existing = self.current().files

        def label_matches(df: DataFrame) -> DataFrame:
            matched_df = lookup(
                df.filter(batch.in_key_range()),
                batch.key_rows(),
                batch.keys,
                "semi",
                match_nulls=True,
            )
            return matched_df.withColumn(LABEL, lit("replaced"))

        if batch.has_few_keys or not existing.folders:
            return label_matches(self.storage.scan(existing)).drop(LABEL)
        labelled_df = LabelledRows(
            self.storage, existing, label_matches, ["replaced"]
        ).read()
        return labelled_df.filter(col(LABEL).isNotNull()).drop(LABEL)

    def history(self) -> DataFrame:
        """Return one row per version, with its commit time, operation and audit metrics as JSON."""
        rows = [
            (
                version.number,
                version.committed_at,
                version.operation,
                json.dumps(version.details),
            )
            for version in map(self.storage.version, range(self.current().number + 1))
        ]
        return create_local_df(
            self.spark,
            rows,
            "version int, committed_at timestamp, operation string, details string",
        )

    def last_noted(self, key: str) -> Any:
        """Return the most recently recorded value of a commit metadata key, or None."""
        version_numbers = range(self.current().number, -1, -1) if self.exists() else ()
        details = (self.storage.version(number).details for number in version_numbers)
        return next((metadata[key] for metadata in details if key in metadata), None)

    def note(self, operation: str, **metadata: Any) -> None:
        """Commit a metadata-only version without changing any rows."""
        base = self.current()
        self.storage.publish(base, operation, base.files, metadata)

    def as_one_change(self, operation: str) -> AbstractContextManager[None]:
        """Open a transaction that commits this instance's writes as one version on exit, or nothing on failure."""
        return self.storage.drafting(operation)

    def register(self) -> DataFrame:
        """Register the latest version as a temp view named after the table, and return its rows."""
        df = self.read()
        df.createOrReplaceTempView(self.name)
        return df

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.storage.publish(
                None, "create", FileSet(schema, self._checked_layout(schema))
            )
        return self

    def overwrite(
        self,
        rows: DataFrame,
        *,
        unique: Names = (),
        partition_by: Names | None = None,
        audit: Audit | None = None,
        operation: str = "overwrite",
        base: Version | None = None,
    ) -> DataFrame:
        """Replace the data and schema, and also the partitioning if ``partition_by`` is given.

        If the rows derive from the table itself, pass the version that was read as ``base``. The write then
        fails if another writer has committed since that version.
        """
        base = base or self.storage.latest()
        staged = self.storage.write(
            rows, self._checked_layout(rows.schema, partition_by), self.gather
        )
        batch, details = self._audited(staged, parse_column_names(unique), audit)
        self.storage.publish(base, operation, staged, details)
        self._declared_partitions = staged.partition_by
        return batch.rows

    def append(self, rows: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Append rows, adding any new columns to the schema."""
        return self._add(
            rows, "append", lambda existing, staged, batch: existing, audit=audit
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        columns: Names | None = None,
        *,
        unique: Names = (),
        audit: Audit | None = None,
    ) -> DataFrame:
        """Replace the partitions that the rows fall in, judged by all partition columns or by some."""
        partition_cols = None if columns is None else parse_column_names(columns)

        def drop_partitions(
            existing: FileSet, staged: FileSet, batch: Batch
        ) -> FileSet:
            if not set(partition_cols or ()) <= set(existing.partition_by):
                raise SchemaError(f"{self.name} isn't partitioned by {partition_cols}.")
            return existing.without(existing.sharing_partitions(staged, partition_cols))

        return self._add(
            rows,
            "replace partitions",
            drop_partitions,
            parse_column_names(unique),
            audit,
        )

    def replace_where(
        self,
        rows: DataFrame,
        condition: Column,
        audit: Audit | None = None,
        *,
        unique: Names = (),
    ) -> DataFrame:
        """Atomically delete the existing rows that match a condition and append ``rows``."""
        return self._add(
            rows,
            "replace",
            lambda existing, *_: self._without(existing, condition),
            parse_column_names(unique),
            audit,
        )

    def replace_groups(self, rows: DataFrame, group_by: Names) -> DataFrame:
        """Replace whole groups, such as all rows from one file, so that reloading a group is idempotent."""

        def delete_groups(existing: FileSet, staged: FileSet, batch: Batch) -> FileSet:
            group_keys_df = batch.rows.select(
                *map(named, parse_column_names(group_by))
            ).distinct()
            return self._rewritten(
                existing, existing, _MatchActions(group_keys_df, matched="delete")
            )[0]

        return self._add(rows, "replace groups", delete_groups)

    def upsert(
        self,
        rows: DataFrame,
        keys: Names,
        *,
        missing: Missing = "keep",
        within: Names = (),
        insert_only: Names = (),
        audit: Audit | None = None,
    ) -> DataFrame:
        """Insert new rows and fully replace matched ones. Duplicate keys are rejected; matching is null-safe.

        Set ``missing`` to treat the rows as a full snapshot and soft- or hard-delete existing keys absent from it.
        ``within`` names columns, such as the source, that are part of the key and limit those deletes to the
        values present in the rows. ``insert_only`` columns keep their existing values on update.
        """
        scope_cols = parse_column_names(within)
        merge_keys = list(dict.fromkeys([*scope_cols, *parse_column_names(keys)]))
        if insert_only and self.exists():
            rows = self._with_stored_values(
                rows, merge_keys, parse_column_names(insert_only)
            )

        def rewrite_existing(
            existing: FileSet, staged: FileSet, batch: Batch
        ) -> FileSet:
            pruning_cols = merge_keys if missing == "keep" else scope_cols
            candidates = (
                existing.sharing_partitions(staged, pruning_cols)
                if pruning_cols
                else existing
            )
            all_in_scope = set(scope_cols) <= set(existing.partition_by)
            row_filter = batch.in_key_range() if missing == "keep" else None
            actions = _MatchActions(
                batch.key_rows(),
                "delete",
                missing,
                () if all_in_scope else scope_cols,
                batch.has_few_keys,
            )
            if missing == "delete" and all_in_scope and not actions.surrogate_keys:
                return existing.without(candidates)
            return self._rewritten(existing, candidates, actions, row_filter)[0]

        return self._add(rows, "upsert", rewrite_existing, merge_keys, audit)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows that match a condition."""
        base = self.current()
        if (files := self._without(base.files, condition)) != base.files:
            self.storage.publish(base, "delete", files)

    def delete_missing(
        self,
        keys: DataFrame,
        *,
        soft: bool,
        within: Names = (),
        marks: Mapping[str, Column] | None = None,
        **metadata: Any,
    ) -> None:
        """Soft- or hard-delete rows absent from a source's full key list, except for the unknown member.

        Rows are matched on all columns of ``keys``. ``within`` scopes the delete, as in ``upsert``. Newly soft-deleted
        rows also get the column values in ``marks``. ``rows_deleted`` and ``metadata`` are recorded in the history.
        """
        base, keys_df = self.current(), keys.distinct()
        can_broadcast = fits_broadcast(keys)
        action, operation = ("flag", "soft delete") if soft else ("delete", "delete")
        actions = _MatchActions(
            broadcast(keys_df) if can_broadcast else keys_df,
            "keep",
            action,
            parse_column_names(within),
            can_broadcast,
            marks or {},
        )
        files, deleted_count = self._rewritten(base.files, base.files, actions)
        if deleted_count or metadata:
            self.storage.publish(
                base, operation, files, {"rows_deleted": deleted_count, **metadata}
            )

    def _checked_layout(
        self, schema: StructType, partition_by: Names | None = None
    ) -> tuple[str, ...]:
        if partition_by is None:
            partition_by = self._declared_partitions
        if partition_by is None:
            partition_by = self.current().files.partition_by if self.exists() else ()
        partition_cols = tuple(parse_column_names(partition_by))
        if untyped_cols := [
            field.name for field in schema if isinstance(field.dataType, NullType)
        ]:
            raise SchemaError(f"Columns of {self.name} have no type: {untyped_cols}")
        if missing_cols := [
            name for name in partition_cols if name not in schema.names
        ]:
            raise SchemaError(
                f"{self.name} lacks its partition columns {missing_cols}."
            )
        return partition_cols

    def _add(
        self,
        rows: DataFrame,
        operation: str,
        get_retained_files: Callable[[FileSet, FileSet, Batch], FileSet],
        unique: Sequence[str] = (),
        audit: Audit | None = None,
    ) -> DataFrame:
        """Stage and audit rows, then commit them together with the retained existing data."""
        base = self.storage.latest()
        existing = (
            base.files
            if base
            else FileSet(rows.schema, self._checked_layout(rows.schema))
        )
        _require_compatible_schema(rows.schema, existing.schema, self.name)
        staged = self.storage.write(
            rows, self._checked_layout(rows.schema, existing.partition_by), self.gather
        )
        batch, details = self._audited(staged, unique, audit)
        retained = (
            get_retained_files(existing, staged, batch)
            if existing.folders
            else existing
        )
        self.storage.publish(base, operation, retained.plus(staged), details)
        return batch.rows

    def _audited(
        self, staged: FileSet, unique: Sequence[str], audit: Audit | None = None
    ) -> tuple[Batch, Mapping[str, Any] | None]:
        batch = Batch(self.storage.scan(staged), unique, self.watermark)
        try:
            batch.require_unique(self.name)
            return batch, audit(batch) if audit else None
        except DataQualityError:
            self.storage.discard(staged)
            raise

    def _with_stored_values(
        self, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        existing_df = self.read().select(
            *map(named, keys), struct(*map(named, columns)).alias("_stored")
        )
        old_values = col("_stored")
        values = {
            name: when(old_values.isNull(), named(name)).otherwise(old_values[name])
            for name in columns
        }
        return (
            lookup(rows, existing_df, keys, match_nulls=True)
            .withColumns(values)
            .drop("_stored")
        )

    def _without(self, existing: FileSet, condition: Column) -> FileSet:
        matched_df = self.storage.scan(existing, located=True).filter(condition)
        affected = existing.with_folders(
            self.storage.rows_per_folder(existing, matched_df)
        )
        if not affected.folders:
            return existing
        remaining_df = self.storage.scan(affected).filter(~is_true(condition))
        return existing.without(affected).plus(
            self.storage.write(remaining_df, existing.partition_by)
        )

    def _rewritten(
        self,
        existing: FileSet,
        candidates: FileSet,
        actions: _MatchActions,
        row_filter: Column | None = None,
    ) -> tuple[FileSet, int]:
        """Apply ``actions`` to candidate rows matching ``row_filter``; return the file set and changed row count."""
        if not candidates.folders:
            return existing, 0

        def find_affected_rows(df: DataFrame) -> DataFrame:
            return actions.changing(df if row_filter is None else df.filter(row_filter))

        if actions.keys_are_broadcast:
            labelled = None
            change_counts = self.storage.rows_per_folder(
                candidates,
                find_affected_rows(self.storage.scan(candidates, located=True)),
            )
        else:
            labelled = LabelledRows(
                self.storage, candidates, find_affected_rows, ["flag", "delete"]
            )
            change_counts = labelled.rows_per_folder
        if not change_counts:
            return existing, 0
        affected = candidates.with_folders(change_counts)
        labelled_df = (
            labelled.read() if labelled else actions.marked(self.storage.scan(affected))
        )
        # A broadcast join preserves partitioning, so its output doesn't need rebalancing.
        rebalance = (
            len(affected.partitions()) > _FEW_PARTITIONS
            and labelled is not None
            and not labelled.in_place
        )
        rewritten = self.storage.write(
            actions.carried_out(labelled_df), existing.partition_by, rebalance
        )
        return existing.without(affected).plus(rewritten), sum(change_counts.values())


@dataclass(frozen=True, eq=False)
class _MatchActions:
    """Merge actions for existing rows that do and don't match the distinct ``keys``."""

    keys: DataFrame
    matched: Missing
    missing: Missing = "keep"
    within: Sequence[str] = ()
    keys_are_broadcast: bool = False
    marks: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.missing not in ("keep", "flag", "delete"):
            raise ValueError(
                f"Missing rows can be kept, flagged or deleted, not {self.missing!r}."
            )

    @property
    def surrogate_keys(self) -> list[str]:
        """The surrogate key columns used to identify the unknown member."""
        return [
            name
            for name, dtype in self.keys.dtypes
            if is_key(name) and dtype == "string"
        ]

    def changing(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows to be soft- or hard-deleted."""
        return self.marked(existing_df).filter(col(LABEL) != "keep")

    def carried_out(self, labelled_df: DataFrame) -> DataFrame:
        """Apply each row's labelled action and return the remaining rows. Unlabelled rows are kept."""
        action = coalesce(LABEL, lit("keep"))
        soft_delete_values = (
            {DELETED: lit(True), LOADED_AT: current_timestamp(), **self.marks}
            if self.missing == "flag"
            else {}
        )
        updates = {
            name: when(action == "flag", value).otherwise(col(name))
            for name, value in soft_delete_values.items()
            if name in labelled_df.columns
        }
        return labelled_df.filter(action != "delete").withColumns(updates).drop(LABEL)

    def marked(self, existing_df: DataFrame) -> DataFrame:
        """Label each existing row with its merge action."""
        if self.missing == "flag" and DELETED not in existing_df.columns:
            raise SchemaError(f"Soft deletes need the column {DELETED}.")
        joined_df = lookup(
            existing_df,
            self.keys.withColumn("_matched", lit(True)),
            self.keys.columns,
            match_nulls=True,
        )
        action = when(col("_matched"), self.matched)
        if self.missing != "keep":
            delete_conditions = [
                ~is_true(named(name) == UNKNOWN_KEY) for name in self.surrogate_keys
            ]
            if self.missing == "flag":
                delete_conditions.append(~is_true(DELETED))
            if self.within:
                joined_df = flag_matches(
                    joined_df, self.keys, self.within, "_in_scope", match_nulls=True
                )
                delete_conditions.append(col("_in_scope"))
            action = action.when(all_of(delete_conditions), self.missing)
        return joined_df.withColumn(LABEL, action.otherwise("keep")).drop(
            "_matched", "_in_scope"
        )


def _require_compatible_schema(
    incoming: StructType, existing: StructType, table_name: str
) -> None:
    """Raise if an existing column changes its type or name casing. New and missing columns are allowed."""
    existing_fields = {field.name.lower(): field.simpleString() for field in existing}
    for field in incoming:
        if (
            existing_fields.get(field.name.lower(), field.simpleString())
            != field.simpleString()
        ):
            raise SchemaError(
                f"{table_name} stores {existing_fields[field.name.lower()]}, not {field.simpleString()}."
            )
