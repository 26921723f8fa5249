"""Product substitutions. Each applies to one warehouse and is either historical or current."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, struct, when

from tarnhouse.functions.arrays import array_field_min
from tarnhouse.functions.logic import case_when, is_true
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.operators.chains import resolve_chains
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

HISTORICAL, CURRENT = "HIST", "CURR"
# Sentinel values that planners enter in place of a successor code.
DISCONTINUED, NOT_APPLICABLE = "dis", "N/A"
SUBSTITUTION_KEY = ("predecessor", "kind", "warehouse", "successor")


def is_applicable_successor(entry: Column, kind: str, run_date: date) -> Column:
    """Return whether a successor entry matches ``kind`` and the row's ``warehouse`` and is valid on ``run_date``."""
    return (
        (entry.kind == kind)
        & (entry.warehouse == col("warehouse"))
        & (entry.valid_from <= lit(run_date))
    )


def successor(kind: str, run_date: date, exclude: Sequence[str] = ()) -> Column:
    """Return the row's applicable successor of the given kind, taking the lowest code if there are several."""
    return array_field_min(
        "successors",
        "successor",
        lambda entry: is_applicable_successor(entry, kind, run_date)
        & ~entry.successor.isin(*exclude),
    )


def substitute_items(
    df: DataFrame, run_date: date, keep_discontinued: bool = False
) -> DataFrame:
    """Replace each item code with its current successor, falling back to the historical one (one hop only).

    Requires the item's ``successors`` column. Rows for historically discontinued items are dropped
    unless ``keep_discontinued`` is set, since an item can still be in stock when it is no longer sold.
    """
    exclude = [DISCONTINUED] if keep_discontinued else []
    current, historical = (
        successor(kind, run_date, exclude) for kind in (CURRENT, HISTORICAL)
    )
    if not keep_discontinued:
        df = df.filter(~is_true(historical == DISCONTINUED))
    return df.withColumn("item_code", coalesce(current, historical, "item_code")).drop(
        "successors"
    )


def resolve_final_successors(products: DataFrame, run_date: date) -> DataFrame:
    """Resolve each item's successor chain to its final item, across all substitution kinds and warehouses."""

    def is_valid_edge(entry: Column) -> Column:
        return (entry.valid_from <= lit(run_date)) & ~entry.successor.isin(
            DISCONTINUED, NOT_APPLICABLE
        )

    next_item = array_field_min("successors", "successor", is_valid_edge)
    edges = drop_null_rows(
        products.select(col("item_code").alias("node"), next_item.alias("target")),
        "target",
    )
    chains = resolve_chains(edges).withColumnRenamed("node", "item_code")
    has_no_successor = col("cyclic").isNull()
    return lookup(products.select("item_code"), chains, "item_code").select(
        "item_code",
        when(has_no_successor, col("item_code"))
        .otherwise(col("target"))
        .alias("final_item"),
        when(has_no_successor, 0).otherwise(col("hops")).cast("int").alias("hops"),
        is_true("cyclic").alias("cyclic"),
    )


@job
def final_successor_chains(
    spark: SparkSession, input_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find each item's final successor and flag chains that contain a cycle."""
    return resolve_final_successors(Inputs(spark, input_dir).products, run_date)


def build_substitutions(products: DataFrame, run_date: date) -> DataFrame:
    """Return distinct substitutions with their earliest effective date, both item descriptions and outcome."""
    predecessors = products.select(
        col("item_code").alias("predecessor"), "description", inline("successors")
    )
    substitutions = (
        predecessors.filter(col("successor") != NOT_APPLICABLE)
        .groupBy(*SUBSTITUTION_KEY, "description")
        .agg(F.min("valid_from").alias("valid_from"))
    )
    items = products.select(
        col("item_code").alias("successor"), struct("description").alias("item")
    )
    outcome_cases = [
        (col("successor") == DISCONTINUED, "discontinued"),
        (col("item").isNull(), "not in master"),
    ]
    return lookup(substitutions, items, "successor").select(
        *substitutions.columns,
        is_true(col("valid_from") <= lit(run_date)).alias("in_force"),
        case_when(outcome_cases, "replaced").alias("outcome"),
        col("item.description").alias("successor_description"),
    )


@job
def substitution_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert all product substitutions for planners to review, soft-deleting withdrawn ones."""
    substitutions = add_audit_columns(
        build_substitutions(Inputs(spark, input_dir).products, run_date)
    )
    table = Warehouse(spark, output_dir).table("silver_substitutions")
    return drop_internal(table.upsert(substitutions, SUBSTITUTION_KEY, missing="flag"))
