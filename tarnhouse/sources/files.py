"""Read files from external systems, and export files with options that ensure a lossless round trip."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tarnhouse.functions.logic import all_of, named
from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.operators.partitioning import rebalance_by

WRITE_MODES = ("error", "ignore", "append", "overwrite")

_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Accept any line ending so that Spark can split large files. A file with different columns or a malformed row
# fails the read. Line breaks inside fields require the ``multiLine`` option, which reads each file in a single task.
_PLAIN_CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark file data source and the options that its reader and writer must share."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "error",
        files: int | None = None,
        partition_by: Names = (),
    ) -> None:
        """Write a DataFrame to a directory, optionally with a fixed number of files (per partition, if partitioned)."""
        if mode not in WRITE_MODES:
            raise ValueError(f"The write mode is one of {WRITE_MODES}, not {mode!r}.")
        partition_cols = parse_column_names(partition_by)
        df = df.repartition(files) if files else rebalance_by(df, partition_cols)
        writer = df.write.format(self.source).options(
            **(_MICROSECOND_TIMESTAMP_OPTIONS | dict(self.options))
        )
        writer.mode(mode).partitionBy(*partition_cols).save(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a directory. The schema is applied by position to headerless files, and inferred if omitted."""
        reader = spark.read.format(self.source)
        if self.source == "csv":
            # Spark maps unquoted empty fields to nullValue. A sentinel absent from the data keeps "" as an empty string.
            reader = reader.options(
                nullValue=uuid.uuid4().hex, inferSchema=schema is None
            )
        df = reader.options(**self.options).load(path, schema=schema)
        return (
            df.select(*map(named, schema.names))
            if isinstance(schema, StructType)
            else df
        )

    def export(
        self,
        df: DataFrame,
        path: str,
        mode: str = "overwrite",
        files: int | None = None,
        partition_by: Names = (),
    ) -> DataFrame:
        """Write a job's result, then read back and return the contents of the output directory."""
        self.write(df, path, mode, files, partition_by)
        return self.read(df.sparkSession, path, df.schema)


def delimited(
    separator: str = ",", header: bool = True, compression: str = "none", **options: str
) -> FileFormat:
    """Return a delimited format that distinguishes nulls from empty strings and preserves padding, quotes and newlines."""
    format_options = {
        "sep": separator,
        "header": str(header),
        "compression": compression,
    }
    return FileFormat("csv", _LOSSLESS_CSV_OPTIONS | format_options | options)


def json_per_line(compression: str = "none") -> FileFormat:
    """Return the JSON Lines format (one object per line)."""
    return FileFormat("json", {"compression": compression})


def parquet(compression: str = "snappy") -> FileFormat:
    """Return the Parquet format."""
    return FileFormat("parquet", {"compression": compression})


def text_lines(compression: str = "none") -> FileFormat:
    """Return the plain text format. Its single ``value`` column can be split into fields with ``split_fixed_width``."""
    return FileFormat("text", {"compression": compression})


def xml(row_tag: str = "row", root_tag: str = "rows") -> FileFormat:
    """Return the XML format (one element per row). Attribute columns are prefixed with ``_``."""
    return FileFormat("xml", {"rowTag": row_tag, "rootTag": root_tag})


def get_file_format(name: str, options: Mapping[str, str] | None = None) -> FileFormat:
    """Look up a file format by name and apply any extra Spark reader and writer options."""
    formats = {
        "csv": delimited,
        "json": json_per_line,
        "parquet": parquet,
        "text": text_lines,
        "xml": xml,
    }
    if name not in formats:
        raise ValueError(f"The file format is one of {tuple(formats)}, not {name!r}.")
    return FileFormat(name, {**formats[name]().options, **(options or {})})


def read_external_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    schema: str | None = None,
    stored: StructType | None = None,
    stored_name: Callable[[str], str] = str,
) -> DataFrame:
    """Read files written by an external system. Empty CSV fields are read as null.

    Without ``schema``, columns in text-based formats take the type of the matching column in the ``stored`` schema,
    even if they are empty. Other types are inferred, with integers widened to ``bigint`` to accommodate later batches.
    """
    read_options = {
        **(
            _PLAIN_CSV_OPTIONS
            if file_format == "csv"
            else get_file_format(file_format).options
        ),
        **(options or {}),
    }

    def read(
        read_schema: StructType | str | None = None, **extra_options: bool
    ) -> DataFrame:
        return spark.read.load(
            path, file_format, read_schema, **extra_options, **read_options
        )

    if schema or file_format in ("parquet", "text"):
        return read(schema)
    stored_types = {column.name: column.dataType for column in stored or ()}
    source_schema = read().schema
    if file_format == "csv" and any(
        stored_name(name) not in stored_types for name in source_schema.names
    ):
        source_schema = read(inferSchema=True).schema

    def resolve_field(column: StructField) -> StructField:
        inferred_type = (
            LongType() if column.dataType == IntegerType() else column.dataType
        )
        return StructField(
            column.name, stored_types.get(stored_name(column.name), inferred_type)
        )

    return read(
        StructType([resolve_field(column) for column in source_schema]),
        enforceSchema=False,
    )


def read_parquet_folder(
    spark: SparkSession, path: str, **partition_filters: Sequence[object]
) -> DataFrame:
    """Read a Parquet directory with schema merging, keeping only the selected partitions.

    Schema merging reads every file footer, but no rows are read from pruned partitions.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.filter(
        all_of(
            col(name).isin(list(values)) for name, values in partition_filters.items()
        )
    )
