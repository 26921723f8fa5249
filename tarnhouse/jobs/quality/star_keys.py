"""Referential integrity checks between stored fact and dimension tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tarnhouse.functions.hashing import UNKNOWN_KEY
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import ALL_ACCOUNTS, account_source_union
from tarnhouse.jobs.inventory.facts import (
    PURCHASES,
    STOCK,
    inventory_fact,
    purchase_order_fact,
)
from tarnhouse.jobs.inventory.sites import SITES, warehouse_dimension
from tarnhouse.jobs.orders.lines import ORDER_LINES, order_line_conform
from tarnhouse.jobs.products.dimension import PRODUCTS, product_dimension
from tarnhouse.operators.columns import is_key, union_by_name
from tarnhouse.operators.joins import flag_matches
from tarnhouse.operators.quality import require_passed
from tarnhouse.operators.stamps import DELETED, filter_active_rows
from tarnhouse.session import run_concurrently
from tarnhouse.tables.warehouse import Warehouse

STAR_REFERENCES = (
    f"{ORDER_LINES}.account_key={ALL_ACCOUNTS}",
    *(f"{fact}.item_key={PRODUCTS}" for fact in (ORDER_LINES, STOCK, PURCHASES)),
    *(f"{fact}.warehouse_key={SITES}" for fact in (ORDER_LINES, STOCK, PURCHASES)),
)
STAR_JOBS = (
    order_line_conform,
    inventory_fact,
    purchase_order_fact,
    account_source_union,
    product_dimension,
    warehouse_dimension,
)


def count_unresolved_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count active fact rows per source whose foreign key is the unknown key or is orphaned.

    Soft-deleted dimension rows count as matches, and the fact table's own unknown member is excluded.
    Facts are pre-aggregated by key so that only distinct keys are joined.
    """
    primary_key = next(filter(is_key, facts.columns), key)
    active = (
        filter_active_rows(facts, None if primary_key == key else primary_key)
        if DELETED in facts.columns
        else facts
    )
    key_counts = active.groupBy("source_system", key).agg(count("*").alias("facts"))
    is_unknown = col(key).eqNullSafe(UNKNOWN_KEY)
    is_orphan = ~is_unknown & ~col("found")
    return (
        flag_matches(key_counts, dimension, key, "found")
        .groupBy("source_system")
        .agg(
            total("facts").alias("checked_rows"),
            total("facts", is_unknown).alias("unknown_rows"),
            total("facts", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            (count_if(is_orphan) == 0).alias("passed"),
        )
    )


def check_keys(
    spark: SparkSession,
    warehouse_dir: str,
    references: Sequence[str] = STAR_REFERENCES,
    fail: bool = False,
) -> DataFrame:
    """Validate foreign keys, given as FACT.KEY=DIMENSION, between stored fact and dimension tables.

    Results are written to ``quality_star_keys``. With ``fail`` set, any orphan key then fails the run.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def check_reference(reference: str) -> DataFrame:
        if not (match := re.fullmatch(r"(\w+)\.(\w+)=(\w+)", reference)):
            raise ValueError(
                f"A reference is written FACT.KEY=DIMENSION, unlike {reference!r}."
            )
        fact, key, dimension = match.groups()
        metrics = count_unresolved_keys(
            warehouse.table(fact).read(), warehouse.table(dimension).read(), key
        )
        label_cols = lit(fact.removeprefix("silver_")).alias("fact_table"), lit(
            key
        ).alias("key_column")
        return metrics.select(*label_cols, "*")

    results = warehouse.table("quality_star_keys").overwrite(
        union_by_name(map(check_reference, references))
    )
    if fail:
        require_passed(results)
    return results


@job
def star_key_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the order, stock and purchase facts and their dimensions, then validate the foreign keys between them."""
    root = Warehouse(spark, output_dir).root
    run_concurrently(spark, lambda job_fn: job_fn(spark, input_dir, root), STAR_JOBS)
    return check_keys(spark, root)
