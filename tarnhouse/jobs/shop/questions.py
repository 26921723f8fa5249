"""Recurring business reports for the shop. Each result is published under its job's name for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    inline,
)

from tarnhouse.functions.numbers import safe_divide
from tarnhouse.jobs import job
from tarnhouse.jobs.shop.catalog import get_products_for_sale
from tarnhouse.jobs.shop.orders import PRICE_TYPE, backup_lines, parse_json_orders
from tarnhouse.operators.columns import map_columns, union_by_name
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.ordering import number_rows
from tarnhouse.operators.staging import stage
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

REP_NAME_COLUMNS = ("sales_rep_first_name", "sales_rep_last_name")


def read_order_lines(inputs: Inputs, *columns: str) -> DataFrame:
    """Parse and stage the order lines of all years with the given columns. Only backup lines have sales rep details."""
    recent_lines = parse_json_orders(inputs.landing("order_json")).select(
        "*", inline("products")
    )
    order_lines = union_by_name([backup_lines(inputs), recent_lines])
    return stage(
        order_lines.select("sales_rep_id", "product_id", "product_sold_price", *columns)
    )


@job
def orders_per_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the states by the number of orders shipped to them."""
    inputs = Inputs(spark, input_dir)
    orders = drop_null_rows(
        union_by_name(
            [backup_lines(inputs), parse_json_orders(inputs.landing("order_json"))]
        ),
        "order_id",
    )
    state = col("shipping_address_state").alias("state")
    counts = orders.groupBy(state).agg(count_distinct("order_id").alias("order_count"))
    ranked = number_rows(
        counts, "place", [desc("order_count"), asc_nulls_last("state")]
    )
    states = map_columns(ranked, "place", lambda rank: rank.cast("int"))
    return Warehouse(spark, output_dir).publish("orders_per_state", states)


@job
def green_product_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    state: str = "NC",
    color: str = "green",
) -> DataFrame:
    """Compute price statistics for one colour and state, limited to sales by reps with a malformed SSN."""
    inputs = Inputs(spark, input_dir)
    lines = read_order_lines(inputs, "shipping_address_state", "error_ssn_format")
    flagged_reps = lines.filter("error_ssn_format").select("sales_rep_id").distinct()
    products = get_products_for_sale(inputs.landing("catalog_xml")).filter(
        col("color") == color
    )
    flagged_lines = lookup(
        lines.filter(col("shipping_address_state") == state),
        flagged_reps,
        "sales_rep_id",
        "semi",
    )
    price = col("product_sold_price")
    price_stats = lookup(
        flagged_lines, products.select("product_id").distinct(), "product_id", "semi"
    ).agg(
        count(price).alias("line_count"),
        safe_divide(F.sum(price), count(price)).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return Warehouse(spark, output_dir).publish("green_product_prices", price_stats)


def compute_profit_per_rep(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the profit over list price by sales rep name. Reps with the same name are aggregated together."""
    list_prices = products.groupBy("product_id").agg(
        F.max("price").try_cast(PRICE_TYPE).alias("list_price")
    )
    profit = F.sum(
        (col("product_sold_price") - col("list_price")) * col("product_quantity")
    )
    rep_profits = (
        lookup(lines, list_prices, "product_id", "inner")
        .groupBy("sales_rep_id")
        .agg(profit.alias("profit"))
    )
    name_variants = drop_null_rows(
        lines.select("sales_rep_id", *REP_NAME_COLUMNS), REP_NAME_COLUMNS
    )
    rep_names = first_per_key(
        name_variants, "sales_rep_id", *map(asc, REP_NAME_COLUMNS)
    )
    return (
        lookup(
            drop_null_rows(rep_profits, "profit"), rep_names, "sales_rep_id", "inner"
        )
        .groupBy(*REP_NAME_COLUMNS)
        .agg(F.sum("profit").cast("decimal(24,2)").alias("total_profit"))
    )


@job
def top_sales_rep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the sales rep who earned the greatest profit over list price."""
    inputs = Inputs(spark, input_dir)
    lines = read_order_lines(inputs, "product_quantity", *REP_NAME_COLUMNS)
    profits = compute_profit_per_rep(
        lines, get_products_for_sale(inputs.landing("catalog_xml"))
    )
    top_rep = profits.orderBy(desc("total_profit"), *REP_NAME_COLUMNS).limit(1)
    return Warehouse(spark, output_dir).publish("top_sales_rep", top_rep)
