"""Read landing files into a DataFrame with one row per small text file, including its full content.

Millions of small files are slow to list and open, so they are best compacted into Parquet. The delimited,
fixed-width, JSON and XML parsers all accept this schema and also support streaming. Read large files
with the formats in ``tarnhouse.sources.files`` instead, which let Spark split them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    split,
    substring_index,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from tarnhouse.operators.columns import Names
from tarnhouse.operators.dedup import latest_per_key

FILE_COLUMNS = ("file_path", "file_name", "arrived_at")
# Zero-based index of a record within its file.
POSITION = "position"
ARRIVAL_ORDER = ("arrived_at", "file_path", POSITION)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_folder(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, feed: str
) -> DataFrame:
    """Recursively read the UTF-8 files in ``landing_dir/feed``, using modification time (UTC) as the arrival time."""
    files_df = reader.load(
        f"{landing_dir}/{feed}",
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    since_epoch = make_dt_interval(
        secs=unix_millis("modificationTime").cast("decimal(18,0)") / 1000
    )
    return files_df.select(
        concat(lit(f"{feed}/"), substring_index("path", f"/{feed}/", -1)).alias(
            "file_path"
        ),
        lit(feed).alias("feed"),
        substring_index("path", "/", -1).alias("file_name"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("arrived_at"),
        regexp_replace(col("content").cast("string"), r"^\x{FEFF}", "").alias(
            "content"
        ),
    )


def lines(content: Column) -> Column:
    """Split text into an array of non-empty lines."""
    return array_remove(split(replace(content, lit("\r"), lit("\n")), "\n"), "")


def deduplicate_by_arrival(df: DataFrame, keys: Names) -> DataFrame:
    """Keep the latest record per key, ordered by file arrival and then by position within the file."""
    return latest_per_key(df, keys, ARRIVAL_ORDER)
