"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import is_single_jvm

# Prefix for the session config keys that define the connection: ``url`` and any Spark JDBC option.
CONF_PREFIX = "spark.tarnhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``quote`` is the database's identifier quote character."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a ``Database`` from the session config.

        If no URL is set, a single-JVM session falls back to a new in-memory Derby database, which opens no port.
        """
        settings = {
            name.removeprefix(CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONF_PREFIX)
        }
        url = settings.pop("url", None)
        quote = settings.pop("quote", '"')
        if url:
            return cls(url, settings, quote)
        if not is_single_jvm(spark):
            raise RuntimeError(
                f"Set {CONF_PREFIX}url to a database that every executor can reach."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:tarnhouse_{uuid.uuid4().hex};create=true")

    def write(
        self, df: DataFrame, table: str, mode: str = "append", max_connections: int = 8
    ) -> None:
        """Append to or overwrite a table, using batched inserts over at most ``max_connections`` connections."""
        options = {
            "numPartitions": str(max_connections),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode, options)

    def read_in_ranges(
        self, spark: SparkSession, table: str, partition_col: str, ranges: int = 8
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column. Filters are pushed down to the database."""
        options = {"fetchsize": "10000", **self.properties}
        quoted_col = f"{self.quote}{partition_col}{self.quote}"
        bounds_query = f"(SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}) extremes"
        min_value, max_value = spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        if min_value is None:
            return spark.read.jdbc(self.url, table, properties=options)
        return spark.read.jdbc(
            self.url,
            table,
            partition_col,
            int(min_value),
            int(max_value) + 1,
            ranges,
            properties=options,
        )
