"""Raw tables from the source systems and the current-state views derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnhouse.folders import Folder
from tarnhouse.functions.logic import is_true
from tarnhouse.operators.columns import drop_internal, union_by_name
from tarnhouse.operators.dedup import latest_batch, latest_per_key
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.landing import read_landing_folder
from tarnhouse.tables.warehouse import Warehouse

# Account IDs are not unique across source systems.
ACCOUNT_KEY = ("source_system", "account_id")
# Session config key for the warehouse where the daily run has stored the current order lines and accounts.
BRONZE_DIR_CONF = "spark.tarnhouse.bronze.dir"
BRONZE_ORDERS = "bronze_orders"
BRONZE_ACCOUNTS = "bronze_accounts"
# Session config key to shuffle compacted landing files before parsing. Text compresses well but is slow to parse,
# so the shuffle is worthwhile when a feed has fewer scan tasks than there are cores.
LANDING_SPREAD_CONF = "spark.tarnhouse.landing.spread"


def filter_by_source(
    df: DataFrame, sources: Sequence[str], source_col: str = "source_system"
) -> DataFrame:
    """Filter to the given source systems, or return all rows if ``sources`` is empty."""
    return df.filter(col(source_col).isin(list(sources))) if sources else df


def current_lines(order_extracts: DataFrame) -> DataFrame:
    """Return the latest record for each order line, by extract number."""
    return latest_per_key(order_extracts, "line_id", by="extract_no")


def current_accounts(account_extracts: DataFrame) -> DataFrame:
    """Return the latest record for each account in each source system."""
    return latest_per_key(
        drop_null_rows(account_extracts, "account_id"), ACCOUNT_KEY, by="row_id"
    )


def deduplicate_claims(claims_df: DataFrame) -> DataFrame:
    """Deduplicate claims on ``claim_id``. Rows with the same ID are exact duplicates."""
    return claims_df.dropDuplicates(["claim_id"])


class Inputs:
    """An input directory with one Parquet file or directory per raw table, named ``<table>.parquet``.

    ``bronze_dir`` points to a warehouse that already contains the current order lines and accounts.
    """

    def __init__(self, spark: SparkSession, folder: str, bronze_dir: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bronze_dir = bronze_dir
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Return a raw table as delivered, including duplicates and superseded versions."""
        if table not in self._tables:
            self._tables[table] = self.spark.read.parquet(self.path(table))
        return self._tables[table]

    def landing(self, *feeds: str) -> DataFrame:
        """Read the feeds' files from the compacted ``landing_files`` table, falling back to the directory of that name."""
        if self.loose_files:
            return union_by_name(
                read_landing_folder(self.spark.read, self.loose_files, feed)
                for feed in feeds
            )
        files_df = self["landing_files"].filter(col("feed").isin(*feeds))
        should_rebalance = (
            self.spark.conf.get(LANDING_SPREAD_CONF, "false").lower() == "true"
        )
        return files_df.hint("rebalance", "file_path") if should_rebalance else files_df

    @cached_property
    def loose_files(self) -> str | None:
        """The directory of individual landing files, or ``None`` if they are compacted into a table."""
        return (
            None
            if Folder(self.spark, self.path("landing_files")).exists()
            else f"{self.folder}/landing_files"
        )

    @property
    def order_lines(self) -> DataFrame:
        """The current sales order lines."""
        return self._current(BRONZE_ORDERS, current_lines, "order_extracts")

    @property
    def accounts(self) -> DataFrame:
        """The current customer accounts."""
        return self._current(BRONZE_ACCOUNTS, current_accounts, "account_extracts")

    def _current(
        self,
        bronze_table: str,
        derive: Callable[[DataFrame], DataFrame],
        raw_table: str,
    ) -> DataFrame:
        """Return the current state, from bronze if configured, to avoid a job's largest shuffle (the full history)."""
        bronze_dir = self.bronze_dir or self.spark.conf.get(BRONZE_DIR_CONF, None)
        return (
            drop_internal(Warehouse(self.spark, bronze_dir).table(bronze_table).read())
            if bronze_dir
            else derive(self[raw_table])
        )

    @property
    def products(self) -> DataFrame:
        """The product master, one row per item."""
        return self["product_master"]

    @property
    def lots(self) -> DataFrame:
        """Month-end inventory per lot, excluding duplicate and soft-deleted rows."""
        return self["inventory_lots"].filter(~is_true("deleted")).distinct()

    @property
    def supply_plan(self) -> DataFrame:
        """The planning system's latest export, one row per planned order."""
        return latest_batch(self["supply_orders"], "exported_at").dropDuplicates(
            ["order_kind", "plan_order_id"]
        )

    @property
    def claims(self) -> DataFrame:
        """The distributors' point-of-sale claims, one row per claim."""
        return deduplicate_claims(self["pos_claims"])

    @property
    def control(self) -> ControlSheet:
        """The control sheet of settings and lookup lists."""
        return ControlSheet(self["control_rows"])
