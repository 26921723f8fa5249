"""Refresh all sales reports from a single load of the bronze tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tarnhouse.functions.numbers import total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.sales import reports
from tarnhouse.operators.columns import union_by_name
from tarnhouse.plans.daily import build_daily_jobs
from tarnhouse.plans.job_list import run_job_list
from tarnhouse.session import run_concurrently
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse


def compute_report_totals(
    report_name: str, df: DataFrame, amount_col: str
) -> DataFrame:
    """Return a single row with the report's row count and total amount in USD."""
    total_usd = total(amount_col).cast("decimal(38,2)").alias("total_usd")
    return df.agg(
        lit(report_name).alias("report"), count("*").alias("row_count"), total_usd
    )


@job
def sales_reports_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load orders and accounts once, refresh the four sales reports from bronze, and return their totals.

    All reports use the same snapshot of the orders, and none has to recompute it from the full extract history. Bronze is
    loaded once per ``run_date`` and shared with the daily run, so after that run only the reports need refreshing.
    """
    warehouse = Warehouse(spark, output_dir)
    run_job_list(
        warehouse,
        [
            table_job
            for table_job in build_daily_jobs(Inputs(spark, input_dir))
            if not table_job.needs
        ],
        run_date,
    )
    builders = (
        partial(reports.twelve_month_sales, run_date=run_date),
        partial(reports.backorder_report, run_date=run_date),
        reports.order_intake,
        reports.regional_sales_summary,
    )
    sales_df, backorders_df, intake_df, regional_df = run_concurrently(
        spark,
        lambda build: build(
            spark, input_dir, warehouse.root, bronze_dir=warehouse.root
        ),
        builders,
    )
    return union_by_name(
        [
            compute_report_totals("twelve_month_sales", sales_df, "net_usd"),
            compute_report_totals("backorder_report", backorders_df, "value_usd"),
            compute_report_totals("order_intake", intake_df, "amount_usd"),
            compute_report_totals(
                "regional_sales_summary",
                regional_df.filter(col("grain") == "month"),
                "ordered_usd",
            ),
        ]
    )
