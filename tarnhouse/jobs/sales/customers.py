"""Customer allocations for supply-constrained products, and year-over-year customer acquisition and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from tarnhouse.functions.dates import is_in_last_full_months
from tarnhouse.functions.logic import case_when
from tarnhouse.functions.numbers import cast_if_matches, divide_and_round, total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.orders.terms import is_cancelled
from tarnhouse.jobs.products.units import CASE
from tarnhouse.operators.columns import union_by_name
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs, filter_by_source
from tarnhouse.tables.warehouse import Warehouse

DEMAND_MONTHS = 6
ALLOCATION_KEY = ("account_id", "item_code", "uom")


def calculate_allocations(
    lines: DataFrame, accounts: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Calculate one source's allocations as external customers' average monthly demand plus manual adjustments."""
    recent_lines = lines.filter(
        is_in_last_full_months("ordered_at", run_date, DEMAND_MONTHS) & ~is_cancelled()
    )
    demand = recent_lines.groupBy(*ALLOCATION_KEY).agg(
        F.sum("quantity").alias("ordered")
    )
    external_demand = lookup(
        demand, accounts.filter(col("customer_type") == "R"), "account_id", "semi"
    )
    adjustments = control.entries("ALLOCATION").select(
        cast_if_matches("cvalue", r"\d{1,18}", "bigint").alias("account_id"),
        col("key_value").alias("item_code"),
        lit(CASE).alias("uom"),
        col("nvalue").alias("added"),
    )
    period_total = col("demand_qty") + col("manual_qty") * DEMAND_MONTHS
    allocated_qty = divide_and_round(period_total, lit(DEMAND_MONTHS), scale=2)
    return (
        drop_null_rows(union_by_name([external_demand, adjustments]), ALLOCATION_KEY)
        .groupBy(*ALLOCATION_KEY)
        .agg(
            total("ordered").alias("demand_qty"),
            total("added").cast("decimal(24,6)").alias("manual_qty"),
        )
        .withColumn("allocated_qty", allocated_qty.cast("decimal(24,2)"))
    )


@job
def account_allocation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    source: str = "ERP1",
) -> DataFrame:
    """Allocate supply-constrained products by customer demand over the last six months, plus manual adjustments."""
    inputs = Inputs(spark, input_dir)
    lines, accounts = (
        filter_by_source(df, [source]) for df in (inputs.order_lines, inputs.accounts)
    )
    table = Warehouse(spark, output_dir).table(f"gold_{source.lower()}_allocations")
    return table.overwrite(
        calculate_allocations(lines, accounts, inputs.control, run_date)
    )


def compare_yearly_order_counts(
    customers: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Count each customer's orders in ``year`` and the next year, including customers missing from the master."""
    ordered_on = to_date("o_orderdate")
    year_cols = {f"orders_{order_year}": order_year for order_year in (year, year + 1)}
    counts = (
        drop_null_rows(orders, "o_custkey")
        .filter(ordered_on.between(lit(date(year, 1, 1)), lit(date(year + 1, 12, 31))))
        .groupBy(col("o_custkey").alias("custkey"))
        .agg(
            *(
                count_if(F.year(ordered_on) == order_year).alias(name)
                for name, order_year in year_cols.items()
            )
        )
    )
    master = customers.select(
        col("c_custkey").alias("custkey"), lit(True).alias("in_master"), "c_name"
    )
    was_active, is_active = (col(name) > 0 for name in year_cols)
    movement = case_when(
        [(was_active & is_active, "kept"), (was_active, "lost"), (is_active, "new")],
        "idle",
    )
    all_customers = counts.join(master, "custkey", "full").fillna(
        dict.fromkeys(year_cols, 0) | {"in_master": False}
    )
    return all_customers.select(
        "custkey", movement.alias("movement"), *year_cols, "in_master", "c_name"
    )


@job
def customer_year_overlap(
    spark: SparkSession, input_dir: str, year: int = 1997
) -> DataFrame:
    """Classify customers by year-over-year retention status: ``kept``, ``lost``, ``new`` or ``idle``."""
    inputs = Inputs(spark, input_dir)
    return compare_yearly_order_counts(inputs["customer"], inputs["orders"], year)
