"""Invoice headers and invoice lines with delivery details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, date_sub, when

from tarnhouse.functions.arrays import join_sorted_distinct
from tarnhouse.functions.dates import plausible
from tarnhouse.functions.numbers import divide_and_round, total
from tarnhouse.jobs import job
from tarnhouse.jobs.finance.exchange_rates import build_rate_periods, with_exchange_rate
from tarnhouse.jobs.orders.terms import DROP_SHIP_CHANNEL, MONEY_TYPE, ORDER_KEY
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.stamps import MONTH, SOURCE, add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

# The ERP systems issue one invoice per order, day and currency.
INVOICE_KEY = (*ORDER_KEY, "invoice_date", "currency")


def drop_ship_date(arrival_column: str) -> Column:
    """Return the supplier ship date (arrival minus transit days) for drop shipments; null for other channels."""
    return when(
        col("channel") == DROP_SHIP_CHANNEL,
        date_sub(plausible(arrival_column), col("transit_days")),
    )


def build_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return each invoiced line with its deliveries and lots rolled up."""
    return drop_null_rows(lines, "invoice_date").select(
        "line_id",
        "invoice_date",
        array_max("deliveries.delivery_id").alias("last_delivery_id"),
        array_max("deliveries.delivery_date").alias("last_delivery_date"),
        join_sorted_distinct("deliveries.delivery_date", ", ").alias("delivery_dates"),
        join_sorted_distinct("deliveries.lot_number", ", ").alias("lot_numbers"),
        drop_ship_date("request_date").alias("required_ship_date"),
        drop_ship_date("promise_date").alias("confirmed_ship_date"),
        col("source_system").alias(SOURCE),
    )


@job
def invoice_line_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invoice lines with their delivery dates and lots, so that a lot can be traced to its invoices."""
    lines = add_audit_columns(
        build_invoice_lines(Inputs(spark, input_dir).order_lines),
        month_of="invoice_date",
    )
    table = Warehouse(spark, output_dir).table(
        "silver_invoice_lines", partition_by=[SOURCE, MONTH]
    )
    return drop_internal(table.upsert(lines, "line_id"))


def build_invoice_headers(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate invoiced lines into headers and convert to USD at the best available rate for the invoice date."""
    invoices = (
        drop_null_rows(lines, "invoice_date")
        .groupBy(*INVOICE_KEY)
        .agg(
            F.max("account_id").alias("account_id"),
            count("*").alias("line_count"),
            total("amount").cast(MONEY_TYPE).alias("invoice_amount"),
        )
    )
    amount_usd = divide_and_round(col("invoice_amount"), col("rate"), scale=2).cast(
        MONEY_TYPE
    )
    return with_exchange_rate(invoices, rates, col("invoice_date")).withColumn(
        "amount_usd", amount_usd
    )


@job
def invoice_header_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive invoice headers from invoiced lines, using the corporate exchange rate rather than each ERP's own."""
    inputs = Inputs(spark, input_dir)
    headers = add_audit_columns(
        build_invoice_headers(inputs.order_lines, build_rate_periods(inputs.control)),
        month_of="invoice_date",
    )
    table = Warehouse(spark, output_dir).table(
        "silver_invoice_headers", partition_by=MONTH
    )
    return drop_internal(table.upsert(headers, INVOICE_KEY, missing="flag"))
