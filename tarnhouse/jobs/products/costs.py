"""Standard costs in USD per piece. The column expressions require the item's ``costs`` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, struct

from tarnhouse.functions.arrays import ElementPredicate, array_exists, array_field_sum
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

# Cost components that are intercompany markup rather than manufacturing cost.
MARKUP_COMPONENTS = ("Overhead", "Markup")
NAMED_COMPONENTS = ("Material", "Factory", *MARKUP_COMPONENTS)
COST_TYPE = "decimal(18,4)"


def is_markup(cost: Column) -> Column:
    """Return whether a cost entry is a markup component."""
    return is_true(cost.component.isin(*MARKUP_COMPONENTS))


def is_costed(year: Column) -> Column:
    """Return whether the item has any cost entry for the given year."""
    return array_exists("costs", lambda cost: cost.cost_year == year)


def cost_per_piece(
    year: Column, predicate: ElementPredicate = lambda cost: lit(True)
) -> Column:
    """Sum the item's matching cost components for the given year, or return null if none has a cost."""
    return array_field_sum(
        "costs",
        "cost",
        lambda cost: (cost.cost_year == year) & predicate(cost),
        COST_TYPE,
    )


def pivot_yearly_costs(products: DataFrame) -> DataFrame:
    """Pivot cost components into columns per item and year, with totals excluding and including markup."""
    entries = drop_null_rows(products.select("item_code", inline("costs")), "cost_year")
    conditions = {
        f"{name.lower()}_cost": col("component") == name for name in NAMED_COMPONENTS
    }
    conditions |= {
        "standard_cost": ~is_markup(struct("component")),
        "transfer_cost": lit(True),
    }
    agg_exprs = (
        total("cost", condition).cast(COST_TYPE).alias(name)
        for name, condition in conditions.items()
    )
    return entries.groupBy("item_code", "cost_year").agg(*agg_exprs)


@job
def standard_cost_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the manufacturing cost and intercompany transfer cost per piece for each item and year."""
    costs = pivot_yearly_costs(Inputs(spark, input_dir).products)
    table = Warehouse(spark, output_dir).table(
        "silver_standard_costs", partition_by="cost_year"
    )
    return table.upsert(costs, "item_code, cost_year")
