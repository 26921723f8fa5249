"""Atomic commits for a folder of Parquet files, using the write-audit-publish pattern.

Spark writes every change to a new, immutable folder under ``data``. A change is committed once a numbered
JSON manifest in ``versions`` lists the folders that make up the table. A job that fails before committing
leaves only orphan files, and earlier versions stay readable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    sha2,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.errors import ConcurrentWriteError, MissingVersionError
from tarnhouse.folders import Folder
from tarnhouse.functions.logic import named
from tarnhouse.operators.columns import columns_of_type
from tarnhouse.operators.partitioning import rebalance_by
from tarnhouse.operators.schemas import create_empty_df

# Metadata columns that identify a row's physical location.
FOLDER = "_folder"
FILE = "_file"
ROW_INDEX = "_row_index"

_WRITE = "_write"
# Only short, plain partition values are safe in folder names. Others are hashed, with the original in a hidden column.
_PLAIN_TEXT = r"^[A-Za-z0-9][\w.-]{0,99}\z"
_HASHED_PREFIX = "_hashed_"


@dataclass(frozen=True)
class FileSet:
    """Parquet folders of the form ``data/_write=<id>/<column>=<value>``, with their schema and partitioning."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()

    def with_folders(self, folders: Iterable[str]) -> FileSet:
        """Return a copy with the given folders and the same schema and partitioning."""
        return replace(self, folders=tuple(folders))

    def partition_of(
        self, folder: str, columns: Sequence[str] | None = None
    ) -> tuple[str, ...]:
        """Return a folder's partition path segments, optionally limited to ``columns``."""
        segments = zip(self.partition_by, folder.split("/")[2:], strict=True)
        return tuple(
            segment
            for column, segment in segments
            if columns is None or column in columns
        )

    def partitions(self, columns: Sequence[str] | None = None) -> set[tuple[str, ...]]:
        """Return the distinct partitions across all folders."""
        return {self.partition_of(folder, columns) for folder in self.folders}

    def sharing_partitions(
        self, other: FileSet, columns: Sequence[str] | None = None
    ) -> FileSet:
        """Return the folders whose partition values, optionally limited to ``columns``, also occur in ``other``."""
        other_partitions = other.partitions(columns)
        return self.with_folders(
            f for f in self.folders if self.partition_of(f, columns) in other_partitions
        )

    def without(self, other: FileSet) -> FileSet:
        """Return the folders that are not in ``other``."""
        other_folders = set(other.folders)
        return self.with_folders(
            folder for folder in self.folders if folder not in other_folders
        )

    def plus(self, other: FileSet) -> FileSet:
        """Combine the folders of both sets, adding any new columns from ``other`` to the schema."""
        new_fields = [
            field for field in other.schema if field.name not in self.schema.names
        ]
        return FileSet(
            StructType([*self.schema, *new_fields]),
            self.partition_by,
            self.folders + other.folders,
        )


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table."""

    number: int
    operation: str
    committed_at: datetime
    files: FileSet
    details: Mapping[str, Any]

    def to_json(self) -> str:
        """Serialize the version to a JSON manifest."""
        manifest = {
            "number": self.number,
            "operation": self.operation,
            "committed_at": self.committed_at.isoformat(),
            "details": self.details,
            "schema": self.files.schema.jsonValue(),
            "partition_by": self.files.partition_by,
            "folders": self.files.folders,
        }
        return json.dumps(manifest, default=str)

    @classmethod
    def from_json(cls, manifest_json: str) -> Version:
        """Deserialize a version from its JSON manifest."""
        manifest = json.loads(manifest_json)
        schema = StructType.fromJson(manifest["schema"])
        files = FileSet(
            schema, tuple(manifest["partition_by"]), tuple(manifest["folders"])
        )
        committed_at = datetime.fromisoformat(manifest["committed_at"])
        return cls(
            manifest["number"],
            manifest["operation"],
            committed_at,
            files,
            manifest["details"],
        )


class VersionedFolder:
    """Storage for one table's data files and versions. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._drafts: dict[int, Version] | None = None

    @staticmethod
    def _version_file(number: int) -> str:
        return f"versions/{number:010d}.json"

    def version(self, number: int) -> Version:
        """Return the version with the given zero-based number."""
        if self._drafts and number in self._drafts:
            return self._drafts[number]
        if not self.folder.exists(self._version_file(number)):
            raise MissingVersionError(f"{self.folder.path} has no version {number}.")
        return Version.from_json(self.folder.read_text(self._version_file(number)))

    def latest(self) -> Version | None:
        """Return the latest version, or None if there are no versions."""
        if self._drafts:
            return self._drafts[max(self._drafts)]
        manifest_path = self.folder.last_match("versions/*.json")
        return (
            Version.from_json(self.folder.read_text(manifest_path))
            if manifest_path
            else None
        )

    def all_versions(self) -> list[Version]:
        """Return all versions, oldest first."""
        latest = self.latest()
        return [*map(self.version, range(latest.number)), latest] if latest else []

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        rebalance: bool = False,
        rows_per_file: int | None = None,
    ) -> FileSet:
        """Stage rows in new, uncommitted folders, optionally rebalancing by the partition columns first."""
        write_dir = self.folder.reserve(f"data/{_WRITE}=")
        output_df = rebalance_by(df, partition_by) if rebalance else df
        for column in sorted(set(partition_by) & set(columns_of_type(df, StringType))):
            unsafe_value = when(~named(column).rlike(_PLAIN_TEXT), named(column))
            partition_value = coalesce(
                concat(lit(_HASHED_PREFIX), sha2(unsafe_value, 256)), named(column)
            )
            output_df = output_df.withColumns(
                {_HASHED_PREFIX + column: unsafe_value, column: partition_value}
            )
        writer = (
            output_df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else output_df.write
        )
        writer.partitionBy(*partition_by).parquet(f"{self.folder.path}/{write_dir}")
        folders = (
            self.folder.glob(write_dir + "/*=*" * len(partition_by))
            if partition_by
            else [write_dir]
        )
        return FileSet(df.schema, tuple(partition_by), tuple(folders))

    def scan(self, files: FileSet, located: bool = False) -> DataFrame:
        """Read a file set; ``located`` adds the folder, file and row index metadata columns."""
        if not files.folders:
            df = create_empty_df(self.spark, files.schema)
            return (
                df.withColumns({FOLDER: lit(""), FILE: lit(""), ROW_INDEX: lit(0)})
                if located
                else df
            )
        hashed_cols = [
            name
            for name in files.partition_by
            if any(f"={_HASHED_PREFIX}" in v for (v,) in files.partitions([name]))
        ]
        schema = StructType(
            [
                *files.schema,
                *(
                    StructField(_HASHED_PREFIX + name, StringType())
                    for name in hashed_cols
                ),
            ]
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder.path}/data")
            .parquet(*self.paths(files))
        )
        columns = {name: named(name) for name in files.schema.names}
        columns |= {
            name: coalesce(named(_HASHED_PREFIX + name), named(name)).alias(name)
            for name in hashed_cols
        }
        if located:
            columns[FOLDER] = get_data_folder(col("_metadata.file_path")).alias(FOLDER)
            columns[FILE] = col("_metadata.file_name").alias(FILE)
            columns[ROW_INDEX] = col("_metadata.row_index").alias(ROW_INDEX)
        return df.select(*columns.values())

    def paths(self, files: FileSet) -> list[str]:
        """Return the full path of each folder in a file set."""
        return [f"{self.folder.path}/{folder}" for folder in files.folders]

    def rows_per_folder(self, files: FileSet, df: DataFrame) -> dict[str, int]:
        """Count rows per folder. ``df`` must come from a scan of ``files`` with ``located=True``."""
        row_counts = dict(sorted(df.groupBy(FOLDER).count().collect()))
        if unlisted_folders := set(row_counts) - set(files.folders):
            raise LookupError(
                f"Rows came from unlisted folders: {sorted(unlisted_folders)}"
            )
        return row_counts

    def publish(
        self,
        base: Version | None,
        operation: str,
        files: FileSet,
        details: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a file set as the next version after ``base``."""
        number = base.number + 1 if base else 0
        manifest_json = Version(
            number, operation, datetime.now(timezone.utc), files, details or {}
        ).to_json()
        if self._drafts is not None:
            self._drafts[number] = Version.from_json(manifest_json)
        elif not self.folder.write_once(self._version_file(number), manifest_json):
            raise ConcurrentWriteError(
                f"Version {number} of {self.folder.path} was written by someone else."
            )

    @contextmanager
    def drafting(self, operation: str) -> Iterator[None]:
        """Buffer a block's versions in memory and commit only the last, with the latest value of each metadata key."""
        base, outer_drafts = self.latest(), self._drafts
        self._drafts = dict(outer_drafts or {})
        try:
            yield
            drafts = [
                version
                for number, version in self._drafts.items()
                if not base or number > base.number
            ]
        finally:
            self._drafts = outer_drafts
        if drafts:
            details = {
                key: value for draft in drafts for key, value in draft.details.items()
            }
            self.publish(base, operation, drafts[-1].files, details)

    def unpublished(self, versions: Iterable[Version]) -> list[str]:
        """Return write folders that none of ``versions`` references, as left by failed or in-progress writes."""
        published = {
            "/".join(folder.split("/")[:2])
            for version in versions
            for folder in version.files.folders
        }
        return [
            write_dir
            for write_dir in self.folder.glob(f"data/{_WRITE}=*")
            if write_dir not in published
        ]

    def discard(self, files: FileSet) -> None:
        """Delete a file set. Use only for files that this instance wrote and that no reader needs."""
        for folder in files.folders:
            self.folder.remove(folder)


def get_data_folder(file_uri: Column) -> Column:
    """Extract a data file's table-relative folder from its URI, in the form used by version manifests."""
    prefix = f"data/{_WRITE}="
    path_suffix = substring_index(file_uri, f"/{prefix}", -1)
    encoded_folder = left(
        path_suffix,
        length(path_suffix) - length(substring_index(file_uri, "/", -1)) - 1,
    )
    return concat(
        lit(prefix), url_decode(F.replace(encoded_folder, lit("+"), lit("%2B")))
    )
