"""Point-of-sale data mart combining distributor claims, sales reports and manual adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tarnhouse.functions.dates import to_date_key
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.jobs.orders.terms import MONEY_TYPE
from tarnhouse.jobs.pos import territories
from tarnhouse.jobs.pos.claims import UNKNOWN_ITEM, parse_claims
from tarnhouse.jobs.products.units import (
    CASE,
    fixed_unit_size,
    pieces_per_standard_unit,
)
from tarnhouse.operators.cleaning import fill_nulls
from tarnhouse.operators.columns import drop_internal, union_by_name
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

SALE = (
    "distributor",
    "item_code",
    "end_user_id",
    "postal_code",
    "vertical",
    "quantity",
)
DESCRIPTIVE_COLUMNS = (
    "distributor",
    "postal_area",
    "first_territory",
    *territories.OTHER_ORGANISATIONS.values(),
)
GRAIN = ("record_type", "item_code", "transaction_date", *DESCRIPTIVE_COLUMNS)


def union_reported_sales(
    claims: DataFrame, entries: DataFrame, products: DataFrame
) -> DataFrame:
    """Union deduplicated claims, sales reports and adjustments. Quantities are in cases and amounts in USD."""
    claim_sales = parse_claims(claims, products).select(
        lit("END_USER"), "invoice_date", "amount", *SALE
    )
    amount = col("quantity") * col("unit_price")
    entry_sales = entries.dropDuplicates(["entry_id"]).select(
        "entry_kind", "sold_on", amount, *SALE
    )
    return union_by_name(
        df.toDF("record_type", "transaction_date", "amount_usd", *SALE)
        for df in (claim_sales, entry_sales)
    )


def with_territories(
    sales: DataFrame, control: ControlSheet, org_master: DataFrame
) -> DataFrame:
    """Assign every sale a territory in each of the three organisations, which define territories independently."""
    candidates = territories.with_candidate_territories(
        sales, territories.build_territory_coverage(control), control
    )
    with_first_territory = candidates.withColumn(
        "first_territory", coalesce(*territories.RULES.values())
    )
    return territories.with_other_org_territories(with_first_territory, org_master)


def aggregate_daily_sales(
    sales: DataFrame, products: DataFrame, control: ControlSheet
) -> DataFrame:
    """Aggregate territory sales by day, with quantities in cases and, where case size is known, in standard units.

    Lines with a null quantity or amount are counted so that incomplete totals can be identified.
    """
    filled = fill_nulls(
        sales,
        {"item_code": UNKNOWN_ITEM} | dict.fromkeys(DESCRIPTIVE_COLUMNS, "unknown"),
    )
    totals = filled.groupBy(*GRAIN).agg(
        to_date_key("transaction_date").alias("date_id"),
        count("*").alias("line_count"),
        count_if(col("quantity").isNull() | col("amount_usd").isNull()).alias(
            "incomplete_lines"
        ),
        total("amount_usd").cast(MONEY_TYPE).alias("amount_usd"),
        total("quantity").alias("quantity_cases"),
    )
    quantity_std = (
        col("quantity_cases")
        * fixed_unit_size(control, CASE).cast("double")
        / pieces_per_standard_unit()
    )
    items = products.select("item_code", "uom_rates", "std_uom")
    return lookup(totals, items, "item_code").select(
        *totals.columns, quantity_std.alias("quantity_std")
    )


@job
def global_pos_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine end-user claims, distributor sales and manual adjustments, with territories for three organisations."""
    inputs = Inputs(spark, input_dir)
    sales = union_reported_sales(
        inputs["pos_claims"], inputs["pos_entries"], inputs.products
    )
    territory_sales = with_territories(sales, inputs.control, inputs["org_master"])
    table = Warehouse(spark, output_dir).table(
        "gold_point_of_sale", partition_by="record_type", gather=False
    )
    return drop_internal(
        table.overwrite(
            add_audit_columns(
                aggregate_daily_sales(territory_sales, inputs.products, inputs.control)
            )
        )
    )
