"""Tables registered in the Spark catalog, for SQL-only consumers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.folders import Folder


class CatalogTable:
    """A named Parquet table stored under ``root``, which defaults to the Spark warehouse directory.

    Each overwrite writes to a new numbered folder, so a failed write leaves the table unchanged.
    If the table is missing from the catalog (e.g. without a metastore), it is recovered from the last complete folder.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        if not re.fullmatch(r"(\w+\.)?[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"Table names are letters, digits and underscores, unlike {name!r}."
            )
        self.spark, self.name = spark, name
        self._folder = Folder(
            spark,
            f"{root or spark.conf.get('spark.sql.warehouse.dir')}/{name.lower()}.loads",
        )

    def exists(self) -> bool:
        """Return whether the table has been written, registering it in the session catalog if needed."""
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name) and (
            success_marker := self._folder.last_match("*/_SUCCESS")
        ):
            catalog.createTable(
                self.name,
                f"{self._folder.path}/{success_marker.partition('/')[0]}",
                "parquet",
            )
        return catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        self.exists()
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        path = f"{self._folder.path}/{int(self._folder.last_match('[0-9]*') or 0) + 1:010d}"
        df.write.parquet(path)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self.name])
        self.spark.catalog.createTable(self.name, path, "parquet", df.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows with the same columns, matched by name, creating the table if it does not exist."""
        if self.exists():
            df.write.saveAsTable(self.name, "parquet", "append")
        else:
            self.overwrite(df)
