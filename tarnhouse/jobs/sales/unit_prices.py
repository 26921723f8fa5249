"""Average unit prices and costs, used to value unpriced quantities such as forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when, year

from tarnhouse.functions.dates import is_in_last_full_months
from tarnhouse.functions.numbers import safe_divide
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.orders.terms import decimal_amount_usd
from tarnhouse.jobs.products.costs import cost_per_piece
from tarnhouse.jobs.products.units import pieces_per_standard_unit, with_unit_size
from tarnhouse.jobs.sales.reports import filter_external_accounts
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse


def compute_unit_prices(
    lines: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    control: ControlSheet,
    run_date: date,
) -> DataFrame:
    """Compute the average price and cost per standard unit over the last twelve full months of external sales.

    Returns are excluded. Each average is weighted by units and ignores lines where its price or cost is null.
    """
    sales = lines.filter(
        is_in_last_full_months("invoice_date", run_date, 12) & (F.col("quantity") > 0)
    )
    regions = drop_null_rows(filter_external_accounts(accounts), "sales_region").select(
        *ACCOUNT_KEY, "sales_region"
    )
    items = drop_null_rows(products, "style").select(
        "item_code", "style", "std_uom", "uom_rates", "costs"
    )
    enriched = lookup(
        lookup(sales, regions, ACCOUNT_KEY, "inner"), items, "item_code", "inner"
    )
    pieces = F.col("quantity") * F.col("unit_size")
    units = safe_divide(pieces, pieces_per_standard_unit())
    measures = {
        "price_usd": decimal_amount_usd(),
        "cost_usd": pieces * cost_per_piece(year("invoice_date")),
    }
    averages = (
        safe_divide(F.sum(col), F.sum(when(F.col(col).isNotNull(), units))).alias(
            f"unit_{col}"
        )
        for col in measures
    )
    return (
        drop_null_rows(with_unit_size(enriched, control), "unit_size")
        .withColumns(measures)
        .groupBy("style", "sales_region")
        .agg(count("*").alias("line_count"), F.sum(units).alias("std_units"), *averages)
    )


@job
def average_unit_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish each product style's average selling price and cost per sales region."""
    inputs = Inputs(spark, input_dir)
    prices = compute_unit_prices(
        inputs.order_lines, inputs.accounts, inputs.products, inputs.control, run_date
    )
    return Warehouse(spark, output_dir).publish("silver_unit_prices", prices)
