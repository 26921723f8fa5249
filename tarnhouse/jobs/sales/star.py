"""Incremental refresh of the sales star schema and its gold report.

Bronze is an append-only log, partitioned by load. Loads above each source's watermark are upserted into the fact
table, and the report is recomputed from the stored fact and dimension tables only for the affected months.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, unhex

from tarnhouse.functions.dates import month_partition
from tarnhouse.functions.numbers import divide_and_round, total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.inventory.sites import SITES, sync_site_dimension
from tarnhouse.jobs.orders.lines import LINE_KEYS
from tarnhouse.jobs.products.dimension import PRODUCTS, product_dimension
from tarnhouse.operators.columns import drop_duplicate_columns
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.stamps import MONTH, filter_active_rows
from tarnhouse.plans.deliveries import DELIVERY, deliveries
from tarnhouse.session import run_concurrently
from tarnhouse.sources.inputs import Inputs, current_lines
from tarnhouse.tables.batch import Batch
from tarnhouse.tables.dimensions import CONTENT_TAG
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.warehouse import Warehouse

PASSTHROUGH_COLUMNS = (
    "line_id",
    "source_system",
    "order_id",
    "account_id",
    "item_code",
    "warehouse",
    "invoice_date",
)
REPORT_GRAIN = ("invoice_month", "source_system", "legal_entity", "brand")
USD = "decimal(28,2)"


def build_sales_fact(lines: DataFrame) -> DataFrame:
    """Build fact rows with surrogate keys, USD amounts rounded to cents, and an invoice month partition column.

    Rows are sorted by item within each month so that the long item key compresses well in files and shuffles.
    """
    usd = (
        divide_and_round(col("amount"), col("spot_rate"), scale=2)
        .cast(USD)
        .alias("amount_usd")
    )
    columns = (
        "line_id",
        "item_key",
        "warehouse_key",
        "source_system",
        "account_id",
        "invoice_date",
        usd,
    )
    keyed = LINE_KEYS.attach(rebalance_by_month(lines, "invoice_date"))
    return keyed.select(
        *columns, month_partition("invoice_date").alias(MONTH)
    ).sortWithinPartitions(MONTH, "item_key")


def build_sales_report(
    fact: DataFrame, products: DataFrame, sites: DataFrame, run_no: int
) -> DataFrame:
    """Aggregate invoiced lines by month, source system, legal entity and brand."""
    # Joining the large product dimension needs a shuffle. To reduce its size, join sites first so that
    # warehouse_key can be pruned, and halve item_key by converting it from hex to binary.
    with_site = lookup(fact, filter_active_rows(sites), "warehouse_key")
    lines, items = (
        df.withColumn("item_key", unhex("item_key"))
        for df in (with_site, filter_active_rows(products))
    )
    joined = lookup(lines, items, "item_key")
    return (
        drop_null_rows(drop_duplicate_columns(joined), "invoice_date")
        .fillna("Unknown", ["legal_entity", "brand"])
        .withColumnRenamed(MONTH, "invoice_month")
        .groupBy(*REPORT_GRAIN)
        .agg(
            count("*").alias("order_lines"),
            count_distinct("account_id").alias("customers"),
            total("amount_usd").cast(USD).alias("amount_usd"),
            lit(run_no).alias("refreshed_in"),
        )
    )


class SalesStarSchema:
    """Manages the sales star schema tables in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.bronze = warehouse.table(
            "bronze_sales_loads", partition_by="load_no, source_system", gather=False
        )
        self.fact = warehouse.table(
            "silver_sales_lines", partition_by=MONTH, gather=False
        )
        self.gold = warehouse.table(
            "gold_sales_by_entity_and_brand", partition_by="invoice_month"
        )
        self.dimensions = warehouse.table(PRODUCTS), warehouse.table(SITES)
        self.cutoffs = warehouse.watermarks(self.fact.name)

    def land(self, extracts: DataFrame) -> None:
        """Append each new extract to bronze as a load. Late-arriving rows share one load with all later extracts."""

        def build_load(df: DataFrame, run_no: int, load_no: int) -> DataFrame:
            metadata_columns = lit(run_no).alias("run"), lit(load_no).alias("load_no")
            return current_lines(df).select(
                *PASSTHROUGH_COLUMNS, "amount", "spot_rate", *metadata_columns
            )

        self.bronze.create(build_load(extracts, 0, 0).schema)
        for extract in deliveries(
            extracts, "extract_no", new_to=self.bronze, merge_late=True
        ):
            lines = build_load(
                extracts.filter(extract.rows),
                extract.value,
                self.bronze.current().number + 1,
            )
            self.bronze.append(lines, make_metrics_audit(**extract.notes))

    def unread(self) -> DataFrame:
        """Return the bronze rows above their source's watermark, pruning the partitions of earlier loads."""
        return self.cutoffs.numbered_after(
            self.bronze.read(), "source_system", "load_no"
        )

    def refresh(self) -> None:
        """Apply pending loads to the fact and gold tables in order.

        A dimension change can affect any month, so it triggers a full rebuild of the report.
        """
        pending = self.unread()
        self.fact.create(build_sales_fact(pending).schema)
        dimension_tags = [table.last_noted(CONTENT_TAG) for table in self.dimensions]
        if self.gold.last_noted("dimensions") != dimension_tags:
            report = self._report(
                self.fact.read(), self.bronze.last_noted(DELIVERY) or 0
            )
            self.gold.overwrite(
                report, audit=make_metrics_audit(dimensions=dimension_tags)
            )
        for load_no, run_no in sorted(
            pending.select("load_no", "run").distinct().collect()
        ):
            lines = pending.filter(col("load_no") == load_no)
            if months := [
                date.fromisoformat(month) for month in self._upsert(lines, load_no)
            ]:
                report = self._report(
                    self.fact.read().filter(col(MONTH).isin(months)), run_no
                )
                self.gold.replace_where(report, col("invoice_month").isin(months))
            self.cutoffs.advance(lines, col("source_system"), sequence="load_no")

    def _report(self, fact: DataFrame, run_no: int) -> DataFrame:
        return build_sales_report(
            fact, *(table.read() for table in self.dimensions), run_no
        )

    def _upsert(self, lines: DataFrame, load_no: int) -> Collection[str]:
        """Upsert a load into the fact table and return the invoice months of the incoming and replaced lines.

        The months are committed with the fact table because a retry after a failure can't see the replaced lines.
        """
        existing = self.fact.read()

        def audit_affected_months(batch: Batch) -> dict[str, object]:
            replaced = existing.filter(batch.in_key_range()).join(
                batch.key_rows(), "line_id", "semi"
            )
            months = (
                drop_null_rows(replaced.unionByName(batch.rows), "invoice_date")
                .select(MONTH)
                .distinct()
            )
            return {
                "load_no": load_no,
                "months": [str(month) for (month,) in months.collect()],
            }

        if (self.fact.last_noted("load_no") or 0) < load_no:
            self.fact.upsert(
                build_sales_fact(lines), "line_id", audit=audit_affected_months
            )
        return (
            self.fact.last_noted("months")
            if self.fact.last_noted("load_no") == load_no
            else ()
        )


@job
def sales_star_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh the sales star schema one extract at a time, recomputing only the affected months of the report.

    The job is idempotent: a run without new input writes nothing, and an interrupted run is safe to retry.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    star = SalesStarSchema(warehouse)
    parallel_steps = (
        lambda: product_dimension(spark, input_dir, warehouse.root),
        lambda: sync_site_dimension(inputs, warehouse, run_date),
        lambda: star.land(inputs["order_extracts"]),
    )
    run_concurrently(spark, lambda step: step(), parallel_steps)
    star.refresh()
    return star.gold.register()
