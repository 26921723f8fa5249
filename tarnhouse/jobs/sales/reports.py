"""Order intake, sales and backorder reports for the finance and regional dashboards.

Reports that aggregate do so before joining accounts, so a large customer is joined only once per output row.
When ``bronze_dir`` is set, reports read the order lines and accounts that the daily run stored in that warehouse
instead of recomputing them from all extracts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    last_day,
    lit,
    posexplode_outer,
    to_date,
    when,
)

from tarnhouse.functions.dates import (
    fiscal_year,
    is_in_last_full_months,
    month_start,
    plausible,
)
from tarnhouse.functions.logic import label
from tarnhouse.functions.numbers import divide_and_round, total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.accounts.conform import is_internal_customer
from tarnhouse.jobs.orders.terms import (
    MONEY_TYPE,
    active_holds,
    amount_usd,
    decimal_amount_usd,
    has_status,
    is_booked,
    is_cancelled,
    order_type_contains,
)
from tarnhouse.jobs.products.units import with_unit_size
from tarnhouse.operators.cleaning import fill_nulls
from tarnhouse.operators.columns import drop_internal, union_by_name
from tarnhouse.operators.joins import flag_matches, lookup, drop_null_rows
from tarnhouse.operators.schemas import conform_to_schema, create_single_row_df
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse

SALES_SCHEMA = {
    "invoice_month": "date",
    "source_system": "string",
    "account_id": "bigint",
    "item_code": "string",
    "account_name": "string",
    "net_units": "double",
    "return_units": "double",
    "net_usd": MONEY_TYPE,
    "return_usd": MONEY_TYPE,
}
INTAKE_SCHEMA = {
    "line_id": "bigint",
    "order_date": "date",
    "fiscal_year": "int",
    "account_name": "string",
    "sales_region": "string",
    "global_region": "string",
    "brand": "string",
    "style": "string",
    "amount_usd": "double",
}
INTAKE_START = date(2020, 7, 1)
# Lines in these statuses, and orders whose type contains one of these keywords, are never backorders.
EXEMPT_STATUSES = ("BLOCKED", "CLOSED", "CANCELLED", "ENTERED")
EXEMPT_TYPES = (
    "SAMPLE",
    "SAFETY STOCK",
    "RETURN",
    "CREDIT MEMO",
    "REPLACEMENT",
    "SERVICE",
    "INTERCOMPANY",
    "RMA",
)


def filter_external_accounts(accounts: DataFrame) -> DataFrame:
    """Exclude internal (intercompany) accounts."""
    return accounts.filter(~is_internal_customer())


def aggregate_monthly_sales(
    lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    control: ControlSheet,
    run_date: date,
) -> DataFrame:
    """Aggregate invoiced sales and returns of goods for external customers over the last twelve full months."""
    invoiced = lines.filter(
        is_in_last_full_months("invoice_date", run_date, 12) & (col("quantity") != 0)
    )
    goods = products.filter(col("item_type") != "EXPENSE").select(
        "item_code", "uom_rates"
    )
    units = col("quantity") * coalesce("unit_size", lit(1))
    is_return = col("quantity") < 0
    sales = (
        with_unit_size(lookup(invoiced, goods, "item_code", "inner"), control)
        .groupBy(
            month_start("invoice_date").alias("invoice_month"),
            *ACCOUNT_KEY,
            "item_code",
        )
        .agg(
            total(units).alias("net_units"),
            total(units, is_return).alias("return_units"),
            total(decimal_amount_usd()).alias("net_usd"),
            total(decimal_amount_usd(), is_return).alias("return_usd"),
        )
    )
    customers = filter_external_accounts(accounts).select(*ACCOUNT_KEY, "account_name")
    return conform_to_schema(
        lookup(sales, customers, ACCOUNT_KEY, "inner"), SALES_SCHEMA
    )


@job
def twelve_month_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Report the last twelve full months of external sales and returns per month, customer and product."""
    inputs = Inputs(spark, input_dir, bronze_dir)
    sales = aggregate_monthly_sales(
        inputs.order_lines, inputs.accounts, inputs.products, inputs.control, run_date
    )
    return (
        Warehouse(spark, output_dir)
        .table("gold_twelve_month_sales", "invoice_month")
        .overwrite(sales)
    )


def find_backorders(
    lines: DataFrame, accounts: DataFrame, control: ControlSheet, run_date: date
) -> DataFrame:
    """Find overdue open order lines for external customers.

    A line on hold is included only if all of its holds are listed in the control sheet's ``INCLUDED_HOLDS``.
    """
    overdue = drop_null_rows(lines, "status").filter(
        is_booked()
        & (plausible("request_date") < lit(run_date))
        & (col("backorder_qty") != 0)
        & ~has_status(*EXEMPT_STATUSES)
        & ~order_type_contains(*EXEMPT_TYPES)
    )
    value_usd = divide_and_round(
        col("amount") * col("backorder_qty"),
        col("quantity") * coalesce("spot_rate", lit(1)),
        scale=2,
    )
    line_columns = [
        "line_id",
        *ACCOUNT_KEY,
        "item_code",
        "backorder_qty",
        "status",
        "value_usd",
    ]
    holds = overdue.withColumn("value_usd", value_usd.cast(MONEY_TYPE)).select(
        *line_columns,
        posexplode_outer(active_holds().hold_name).alias("hold_no", "hold_name"),
    )
    is_hold = col("hold_no").isNotNull()
    eligible = (
        flag_matches(
            holds,
            control.members("INCLUDED_HOLDS", "hold_name"),
            "hold_name",
            "included",
        )
        .groupBy(*line_columns)
        .agg(
            bool_or(is_hold).alias("on_hold"),
            bool_and(~is_hold | col("included")).alias("counts"),
        )
        .filter("counts")
    )
    return lookup(
        eligible, filter_external_accounts(accounts), ACCOUNT_KEY, "semi"
    ).select(
        "line_id",
        last_day(lit(run_date)).alias("month_end"),
        "item_code",
        "backorder_qty",
        when(col("on_hold"), "On Hold").otherwise(col("status")).alias("status_name"),
        "value_usd",
    )


@job
def backorder_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Report external customers' backorders and their value, keeping the latest snapshot for each month."""
    inputs = Inputs(spark, input_dir, bronze_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = find_backorders(
        inputs.order_lines, inputs.accounts, inputs.control, run_date
    )
    table = warehouse.table("gold_backorders", partition_by="month_end", gather=False)
    stored = table.replace_where(
        lines, col("month_end") == last_day(lit(run_date)), unique="line_id"
    )
    warehouse.watermarks(table.name).advance(
        inputs["order_extracts"], col("source_system"), "updated_at"
    )
    return stored


def enrich_booked_lines(
    lines: DataFrame, accounts: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Inner join booked lines, including cancellations and returns, to customer and product attributes."""
    derived_columns = {"order_date": to_date("ordered_at"), "amount_usd": amount_usd()}
    booked = lines.withColumns(derived_columns).filter(
        is_booked() & (col("order_date") >= lit(INTAKE_START))
    )
    customers = control.with_labels(
        accounts.select(*ACCOUNT_KEY, "account_name", "sales_region"),
        "sales_region",
        global_region="REGIONS",
    )
    with_items = lookup(
        booked, products.select("item_code", "brand", "style"), "item_code", "inner"
    )
    enriched = lookup(with_items, customers, ACCOUNT_KEY, "inner")
    return conform_to_schema(
        enriched.withColumn("fiscal_year", fiscal_year("order_date")), INTAKE_SCHEMA
    )


@job
def order_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Publish booked order lines with customer, product, region, fiscal year and USD amount for finance."""
    inputs = Inputs(spark, input_dir, bronze_dir)
    intake = enrich_booked_lines(
        inputs.order_lines, inputs.accounts, inputs.products, inputs.control
    )
    table = Warehouse(spark, output_dir).table("gold_order_intake", partition_by=MONTH)
    return drop_internal(
        table.upsert(
            add_audit_columns(intake, month_of="order_date"),
            "line_id",
            missing="delete",
        )
    )


def aggregate_regional_sales(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up booked, non-cancelled orders by sales region and month, with region subtotals and a grand total."""
    active_lines = drop_null_rows(lines, "ordered_at").filter(
        is_booked() & ~is_cancelled()
    )
    per_account = active_lines.groupBy(
        *ACCOUNT_KEY, month_start("ordered_at").alias("order_month")
    ).agg(
        count("*").alias("lines"),
        F.sum(decimal_amount_usd()).alias("ordered"),
        F.sum(when(col("invoice_date").isNotNull(), decimal_amount_usd())).alias(
            "invoiced"
        ),
    )
    with_region = lookup(
        per_account, accounts.select(*ACCOUNT_KEY, "sales_region"), ACCOUNT_KEY
    )
    # A zero-count placeholder row makes the rollup emit a grand total even when there are no orders.
    placeholder = create_single_row_df(lines.sparkSession, lit(0).alias("lines"))
    return (
        fill_nulls(
            union_by_name([with_region, placeholder]), {"sales_region": "Unknown"}
        )
        .rollup("sales_region", "order_month")
        .agg(
            label(grouping_id(), {0: "month", 1: "region"}, "total").alias("grain"),
            F.sum("lines").alias("line_count"),
            count_distinct(*ACCOUNT_KEY).alias("customers"),
            total("ordered").cast(MONEY_TYPE).alias("ordered_usd"),
            total("invoiced").cast(MONEY_TYPE).alias("invoiced_usd"),
        )
        .filter((col("line_count") > 0) | (col("grain") == "total"))
        .select(
            "grain",
            "sales_region",
            "order_month",
            "line_count",
            "customers",
            "ordered_usd",
            "invoiced_usd",
        )
    )


@job
def regional_sales_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Publish USD totals and active customer counts to ``gold_regional_sales`` for the regional dashboards."""
    inputs = Inputs(spark, input_dir, bronze_dir)
    summary = aggregate_regional_sales(inputs.order_lines, inputs.accounts)
    return Warehouse(spark, output_dir).publish("gold_regional_sales", summary)
