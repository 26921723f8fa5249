"""Streaming file sources that read folders in place, in size-limited micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tarnhouse.errors import DataQualityError
from tarnhouse.folders import Folder
from tarnhouse.operators.schemas import Schema, to_struct_type
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import read_landing_folder

# Each micro-batch reads the oldest unprocessed files up to this size, and always at least one file.
MAX_BATCH_BYTES = 4 * 1024**3
LANDING_SCHEMA = {
    "file_path": "string",
    "feed": "string",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "content": "string",
}


def _build_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the latest file.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_folder_stream(
    spark: SparkSession, path: str, schema: Schema, batch_bytes: int
) -> DataFrame:
    """Read a Parquet folder as a stream, selecting the columns in ``schema``."""
    return (
        _build_stream_reader(spark, batch_bytes)
        .schema(to_struct_type(schema))
        .parquet(path)
        .select(*schema)
    )


def read_table_stream(
    inputs: Inputs, table_name: str, schema: Schema, metadata_dir: str, batch_bytes: int
) -> DataFrame:
    """Read a raw table, normally an append-only folder, as a stream with the columns in ``schema``.

    A single-file table is read in one micro-batch. Spark never reprocesses a file, so its size and modification time
    are recorded in ``metadata_dir``, and a later run raises ``DataQualityError`` if the file has been replaced.
    """
    source = Folder(inputs.spark, inputs.path(table_name))
    path = inputs.path(table_name)
    if source.exists() and not source.is_folder():
        metadata = Folder(inputs.spark, metadata_dir)
        fingerprint = f"{source.size()} bytes of {source.modified_at('')}"
        if (
            not metadata.write_once("source", fingerprint)
            and metadata.read_text("source") != fingerprint
        ):
            raise DataQualityError(
                f"{path} has changed since it was streamed. Deliver new rows as files of a folder."
            )
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return read_folder_stream(inputs.spark, path, schema, batch_bytes)


def read_landing_stream(
    inputs: Inputs, feed: str, metadata_dir: str, batch_bytes: int
) -> DataFrame:
    """Stream a feed's landing files, either from individual files or from the ``landing_files`` table."""
    if inputs.loose_files:
        return read_landing_folder(
            _build_stream_reader(inputs.spark, batch_bytes), inputs.loose_files, feed
        )
    return read_table_stream(
        inputs, "landing_files", LANDING_SCHEMA, metadata_dir, batch_bytes
    ).filter(col("feed") == feed)
