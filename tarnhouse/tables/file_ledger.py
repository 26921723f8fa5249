"""Track ingested files to prevent duplicate loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.landing import FILE_COLUMNS
from tarnhouse.tables.table import Table


class FileLedger:
    """Tracks loaded files by the ``identity`` column: the file path, or the file name to skip redelivered files."""

    def __init__(self, table: Table, identity: str = "file_path"):
        self.table = table
        self.identity = identity

    def unseen(self, files: DataFrame) -> DataFrame:
        """Return the files that are not yet in the ledger.

        Their keys are staged first so that Spark knows how few there are and can avoid shuffling old file contents.
        """
        if not self.table.exists():
            return files
        new_keys_df = stage(
            lookup(
                files.select(self.identity), self.table.read(), self.identity, "anti"
            )
        )
        return lookup(files, new_keys_df, self.identity, "semi")

    def record(self, files: DataFrame) -> None:
        """Mark files as loaded. Call this after their rows have been written."""
        self.table.append(add_audit_columns(files.select(*FILE_COLUMNS)))
