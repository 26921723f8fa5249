"""Archive table snapshots, partitioned by month or day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarnhouse.functions.dates import EARLIEST_DATE
from tarnhouse.operators.columns import Names
from tarnhouse.tables.table import Audit
from tarnhouse.tables.warehouse import Warehouse

GRAINS = ("month", "day")


class Archive:
    """Periodic snapshots of a table. Within a period, later snapshots overwrite rows with matching keys."""

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Names, grain: str = "month"
    ):
        if grain not in GRAINS:
            raise ValueError(f"An archive's grain is one of {GRAINS}, not {grain!r}.")
        self.keys = keys
        self.grain = grain
        self.stamp_column = f"archive_{grain}"
        self.table = warehouse.table(
            f"{name}_by_{grain}", partition_by=self.stamp_column, gather=False
        )

    def _stamped(self, snapshot_df: DataFrame, as_of: date) -> DataFrame:
        return snapshot_df.withColumn(
            self.stamp_column,
            lit(as_of.replace(day=1) if self.grain == "month" else as_of),
        )

    def create_for(self, snapshot_df: DataFrame) -> None:
        """Create the archive table from the snapshot's schema if it does not exist."""
        self.table.create(self._stamped(snapshot_df, EARLIEST_DATE).schema)

    def add(
        self,
        snapshot_df: DataFrame,
        as_of: date,
        complete: bool = False,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Upsert a snapshot into the period containing ``as_of``; a ``complete`` snapshot replaces the whole period."""
        archive_df = self._stamped(snapshot_df, as_of)
        missing_action = "delete" if complete else "keep"
        return self.table.upsert(
            archive_df,
            self.keys,
            within=self.stamp_column,
            missing=missing_action,
            audit=audit,
        )
