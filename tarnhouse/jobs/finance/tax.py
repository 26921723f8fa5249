"""Tax reporting packages: the figures that the tax department files for each legal entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, upper, year

from tarnhouse.functions.dates import fiscal_year, month_start
from tarnhouse.functions.logic import is_true, label
from tarnhouse.functions.numbers import total
from tarnhouse.functions.text import trim_or_unknown
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import conform_accounts
from tarnhouse.jobs.inventory.sites import SITE, get_latest_sites
from tarnhouse.jobs.orders.terms import MONEY_TYPE, decimal_amount_usd
from tarnhouse.jobs.products.costs import cost_per_piece
from tarnhouse.jobs.products.units import PAIR, item_unit_size
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse

# Units of measure with a fixed piece count, which need no conversion table.
FIXED_UNIT_SIZES = {"PC": 1, PAIR: 2}
CUSTOMER_COLUMNS = ("account_name", "customer_type")
AREA_COLUMNS = {level: f"ship_to_{level}" for level in ("country", "state", "county")}
USD_MEASURES = ("gross_sales_usd", "returns_usd", "net_sales_usd", "cost_usd")
LINE_COUNTS = ("line_count", "unconverted_lines", "uncosted_lines")


def value_invoice_lines(
    lines: DataFrame, products: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return invoiced lines with their legal entity, period, ``usd`` amount and standard ``cost``.

    A sale is attributed to the entity that owns its warehouse. Lines are rounded to cents before aggregation, so
    totals reconcile at any grain.
    """
    invoice_lines = lookup(
        drop_null_rows(lines, "invoice_date"),
        products.select("item_code", "uom_rates", "costs"),
        "item_code",
    )
    pieces = col("quantity").cast("bigint") * coalesce(
        item_unit_size(col("uom")), label("uom", FIXED_UNIT_SIZES)
    )
    derived_columns = {
        "legal_entity": trim_or_unknown("legal_entity"),
        "fiscal_year": fiscal_year("invoice_date"),
        "invoice_month": month_start("invoice_date"),
        "usd": decimal_amount_usd().cast(MONEY_TYPE),
        "cost": (pieces * cost_per_piece(year("invoice_date"))).cast(MONEY_TYPE),
    }
    return lookup(invoice_lines, sites.select(*SITE, "legal_entity"), SITE).withColumns(
        derived_columns
    )


def with_ship_to_area(lines: DataFrame, supplements: DataFrame) -> DataFrame:
    """Add the upper-cased country, state and county of each order's latest ship-to address, or ``Unknown`` if missing."""
    addresses = latest_per_key(
        supplements.filter(col("row_kind") == "SHIP_TO"), "order_id", by="row_id"
    )
    areas = {
        name: trim_or_unknown(upper(level)) for level, name in AREA_COLUMNS.items()
    }
    return lookup(
        lines, addresses.select("order_id", *AREA_COLUMNS), "order_id"
    ).withColumns(areas)


def build_tax_package(valued_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate invoice lines by legal entity, month, warehouse, customer, currency and ship-to area.

    No lines are dropped: those without a valid exchange rate or standard cost are counted, and unmatched customers
    are labelled ``Unknown``.
    """
    is_return = is_true(coalesce("amount", "quantity") < 0)
    amounts = {
        "net_sales": total("amount"),
        "gross_sales_usd": total("usd", ~is_return),
        "returns_usd": total(-col("usd"), is_return),
        "net_sales_usd": total("usd"),
        "cost_usd": total("cost"),
    }
    grain = (
        "legal_entity",
        "fiscal_year",
        "invoice_month",
        "warehouse",
        *ACCOUNT_KEY,
        "currency",
        *AREA_COLUMNS.values(),
    )
    totals = valued_lines.groupBy(*grain).agg(
        *(amount.cast(MONEY_TYPE).alias(name) for name, amount in amounts.items()),
        count("*").alias("line_count"),
        count_if(col("usd").isNull()).alias("unconverted_lines"),
        count_if(col("cost").isNull()).alias("uncosted_lines"),
    )
    customers = conform_accounts(accounts).select(*ACCOUNT_KEY, *CUSTOMER_COLUMNS)
    enriched_totals = lookup(totals, customers, ACCOUNT_KEY).fillna(
        "Unknown", list(CUSTOMER_COLUMNS)
    )
    return enriched_totals.select(*grain, *CUSTOMER_COLUMNS, *amounts, *LINE_COUNTS)


def summarize_tax_package(package: DataFrame) -> DataFrame:
    """Aggregate a tax package by legal entity, fiscal year and ship-to country, keeping intercompany sales separate."""
    measures = (F.sum(name).alias(name) for name in (*USD_MEASURES, *LINE_COUNTS))
    return package.groupBy(
        "legal_entity", "fiscal_year", "ship_to_country", "customer_type"
    ).agg(*measures)


@job
def tax_package_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each legal entity's tax package of invoiced sales, returns and cost by customer and ship-to area."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = value_invoice_lines(
        inputs.order_lines, inputs.products, get_latest_sites(inputs["org_master"])
    )
    package = build_tax_package(
        with_ship_to_area(lines, inputs["order_supplements"]), inputs.accounts
    )
    published_package = warehouse.publish(
        "gold_tax_package", package, partition_by="legal_entity, fiscal_year"
    )
    warehouse.publish(
        "gold_tax_package_cover", summarize_tax_package(published_package)
    )
    return published_package
