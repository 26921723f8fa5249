"""The root folder for a lakehouse's tables, exports and streaming checkpoints."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tarnhouse.errors import ConcurrentWriteError
from tarnhouse.folders import Folder
from tarnhouse.operators.columns import Names
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.session import get_shared_dir
from tarnhouse.tables.table import Table
from tarnhouse.tables.watermarks import Watermarks

logger = logging.getLogger(__name__)

_LOG_RETRIES = 10


class Warehouse:
    """A catalog of named tables under ``root``, which defaults to a new folder in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        ).rstrip("/")
        if not root:
            logger.info("Starting a new warehouse in %s", self.root)

    def path(self, subdir: str, name: str) -> str:
        """Return the path of a named item in a subdirectory such as ``exports`` or ``streams``."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"Names are letters, digits and underscores, unlike {name!r}."
            )
        return f"{self.root}/{subdir}/{name}"

    def table(
        self,
        name: str,
        partition_by: Names | None = None,
        gather: bool = True,
        watermark: str | None = None,
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, self.path("tables", name), partition_by, gather, watermark
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Names | None = None
    ) -> DataFrame:
        """Overwrite a table, register it as a temp view under its name, and return its rows."""
        table = self.table(name, partition_by)
        table.overwrite(df)
        return table.register()

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        return [
            path.split("/")[1]
            for path in Folder(self.spark, self.root).glob("tables/*/versions")
        ]

    def watermarks(self, target: str) -> Watermarks:
        """Return the per-source watermarks for a target table."""
        return Watermarks(self.table(f"{target}_watermarks"))

    def log(self, name: str, records: Sequence[tuple], schema: str) -> None:
        """Append a small batch of records with audit columns, retrying on concurrent write conflicts."""
        self._append_shared(name, create_local_df(self.spark, records, schema))

    def alert(self, subject: str, message: str) -> None:
        """Log a warning for a non-fatal issue and append it to the ``alerts`` table."""
        logger.warning("%s: %s", subject, message)
        self.log("alerts", [(subject, message)], "subject string, message string")

    def alert_all(self, alerts_df: DataFrame) -> None:
        """Append rows of ``subject`` and ``message`` to ``alerts``, logging only the first and the total count."""
        alert_count, first_alert = alerts_df.agg(
            count("*"), F.min(struct("subject", "message"))
        ).first()
        if alert_count:
            logger.warning("%s: %s (alert 1 of %d)", *first_alert, alert_count)
            self._append_shared("alerts", alerts_df)

    def _append_shared(self, name: str, df: DataFrame) -> None:
        table = self.table(name)
        output_df = add_audit_columns(df)
        for _ in range(_LOG_RETRIES):
            with suppress(ConcurrentWriteError):
                table.append(output_df)
                return
        table.append(output_df)
