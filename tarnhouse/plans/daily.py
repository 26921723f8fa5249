"""The daily pipeline from raw extracts to monthly sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tarnhouse.functions.dates import month_start
from tarnhouse.functions.hashing import UNKNOWN_KEY
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.accounts.conform import conform_accounts
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.keys import lookup_foreign_key
from tarnhouse.operators.stamps import with_unknown_member
from tarnhouse.plans.job_list import TableJob, run_job_list
from tarnhouse.plans.load import LoadSpec
from tarnhouse.sources.inputs import (
    ACCOUNT_KEY,
    BRONZE_ACCOUNTS,
    BRONZE_ORDERS,
    Inputs,
    current_accounts,
    current_lines,
)
from tarnhouse.tables.table import Table
from tarnhouse.tables.warehouse import Warehouse

SALES_KEY = ("account_key", "invoice_month", "currency")


def silver_accounts(accounts: DataFrame) -> DataFrame:
    """Build the conformed account dimension, including the unknown member."""
    return with_unknown_member(conform_accounts(accounts), "unknown")


def silver_orders(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build order lines with an account foreign key. Unmatched lines reference the unknown member."""
    columns = (
        "order_id",
        "item_code",
        "status",
        "ordered_at",
        "invoice_date",
        "quantity",
        "amount",
        "currency",
    )
    return lookup_foreign_key(
        lines.select("line_id", *ACCOUNT_KEY, *columns),
        accounts,
        ACCOUNT_KEY,
        "account_key",
    )


def gold_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum invoiced amounts by account, month and currency."""
    invoiced_df = drop_null_rows(lines, "invoice_date").withColumn(
        "invoice_month", month_start("invoice_date")
    )
    return invoiced_df.groupBy(*SALES_KEY).agg(total("amount").alias("amount"))


def build_daily_jobs(inputs: Inputs) -> list[TableJob]:
    """Build the daily job list.

    Order extracts are loaded incrementally. The other tables are fully refreshed, because a late-arriving
    account can match any existing order line.
    """

    def build_overwrite_spec(table: str, *keys: str) -> LoadSpec:
        return LoadSpec(table, keys, mode="overwrite", allow_empty=True)

    orders_spec = LoadSpec(
        BRONZE_ORDERS,
        "line_id",
        incremental=True,
        month_of="ordered_at",
        allow_empty=True,
    )
    return [
        TableJob(orders_spec, current_lines, extracts=lambda: inputs["order_extracts"]),
        TableJob(
            build_overwrite_spec(BRONZE_ACCOUNTS, *ACCOUNT_KEY),
            lambda: current_accounts(inputs["account_extracts"]),
        ),
        TableJob(
            build_overwrite_spec("silver_accounts", "account_key"),
            silver_accounts,
            [BRONZE_ACCOUNTS],
        ),
        TableJob(
            build_overwrite_spec("silver_orders", "line_id"),
            silver_orders,
            [BRONZE_ORDERS, "silver_accounts"],
        ),
        TableJob(
            build_overwrite_spec("gold_monthly_sales", *SALES_KEY),
            gold_monthly_sales,
            ["silver_orders"],
        ),
    ]


def compute_control_totals(table: Table) -> DataFrame:
    """Return one row with a table's row count, count of rows with the unknown account key, and total amount."""
    df = table.read()
    is_unknown = (
        col("account_key") == UNKNOWN_KEY if "account_key" in df.columns else lit(False)
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(is_unknown).alias("unknown_rows"),
        total("amount" if "amount" in df.columns else lit(0))
        .cast("decimal(28,2)")
        .alias("amount_total"),
    )


@job
def lakehouse_daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build bronze, silver and gold for orders and accounts, and return control totals to reconcile the layers.

    Rerun with the same ``output_dir`` and ``run_date`` to resume after a failure.
    """
    warehouse = Warehouse(spark, output_dir)
    jobs = build_daily_jobs(Inputs(spark, input_dir))
    run_job_list(warehouse, jobs, run_date)
    return union_by_name(
        compute_control_totals(warehouse.table(table_job.spec.table))
        for table_job in jobs
    )
