"""Start, monitor and stop named streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnhouse.operators.columns import Names, parse_column_names
from tarnhouse.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "name string, id string, status string, last_batch bigint, input_rows bigint"
)
# Sufficient for a few aggregates per group, since rows are partially aggregated before they reach the state store.
STATE_PARTITIONS = 8


class StreamReport(NamedTuple):
    """Status of a streaming query. ``id`` is stable across restarts; ``input_rows`` covers only recent batches."""

    name: str
    id: str
    status: str
    last_batch: int | None
    input_rows: int

    @classmethod
    def of(cls, query: StreamingQuery) -> StreamReport:
        """Build a report for an active or terminated query."""
        recent_progress = query.recentProgress
        last_batch = recent_progress[-1].batchId if recent_progress else None
        input_rows = sum(progress.numInputRows for progress in recent_progress)
        return cls(
            query.name, str(query.id), query.status["message"], last_batch, input_rows
        )


def report_active_streams(spark: SparkSession) -> list[StreamReport]:
    """Return a report for each active query in the session."""
    return [StreamReport.of(query) for query in spark.streams.active]


def build_stateful_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Create a session with the same configuration and the given number of state store partitions.

    Each micro-batch writes one state file per partition, and the count cannot change after a query's first run.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": str(state_partitions)}
    ).items():
        if inherited_conf.get(key) == value:
            continue
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can add application-level configs to a running session, but they cannot be set at runtime.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


class StreamManager:
    """Manages a job's streaming queries. Each query's files are stored in the warehouse under its name."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._started: list[StreamingQuery] = []

    def folder(self, name: str, subfolder: str) -> str:
        """Return the path of a stream's ``checkpoint``, ``output`` or ``input`` (source metadata) folder."""
        return f"{self.warehouse.path('streams', name)}/{subfolder}"

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that resumes from its checkpoint and stops after processing all available data."""
        configured_writer = writer.queryName(name).option(
            "checkpointLocation", self.folder(name, "checkpoint")
        )
        self._started.append(configured_writer.trigger(availableNow=True).start())
        return self._started[-1]

    def append(
        self, name: str, df: DataFrame, partition_by: Names = ()
    ) -> StreamingQuery:
        """Start appending to the stream's Parquet sink, whose metadata log guarantees exactly-once output."""
        writer = df.writeStream.format("parquet").option(
            "path", self.folder(name, "output")
        )
        return self.start(name, writer.partitionBy(*parse_column_names(partition_by)))

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """Read the stream's Parquet output using the schema and column order of ``df``."""
        return (
            self.warehouse.spark.read.schema(df.schema)
            .parquet(self.folder(name, "output"))
            .select(*df.columns)
        )

    def wait(self) -> None:
        """Wait for all queries to terminate, propagating any query failure."""
        for query in self._started:
            query.awaitTermination()

    def stop(self) -> list[StreamReport]:
        """Stop any active queries and return a report for every query started."""
        for query in self._started:
            query.stop()
        return [StreamReport.of(query) for query in self._started]


@contextmanager
def running_streams(warehouse: Warehouse) -> Iterator[StreamManager]:
    """Yield a ``StreamManager``, then wait for its queries to finish, or stop them on error.

    Each query's id, status and progress is logged and, on success, also recorded in the ``stream_runs`` table.
    """
    streams = StreamManager(warehouse)
    try:
        yield streams
        logger.info(
            "Active streams: %s",
            [report.name for report in report_active_streams(warehouse.spark)],
        )
        streams.wait()
    finally:
        reports = streams.stop()
        for report in reports:
            logger.info("%s", report)
    warehouse.log("stream_runs", reports, REPORT_SCHEMA)
