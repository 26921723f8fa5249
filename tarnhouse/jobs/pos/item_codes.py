"""Cross-reference between distributor item codes and internal item codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.pos.claims import ALIAS_KEY, get_item_aliases
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse


def rank_item_references(products: DataFrame, run_date: date) -> DataFrame:
    """Rank the items that each distributor code maps to on the run date; claims resolve to preference 1.

    Each code maps to at most a few items, so a plain window carries no risk of skew.
    """
    is_valid = lit(run_date).between(col("valid_from"), col("valid_to"))
    aliases = drop_null_rows(get_item_aliases(products), ALIAS_KEY).filter(is_valid)
    references = aliases.groupBy(*ALIAS_KEY, "item_code").agg(
        F.max("valid_from").alias("valid_from")
    )
    recency_window = Window.partitionBy(*ALIAS_KEY).orderBy(
        desc("valid_from"), "item_code"
    )
    return references.withColumn(
        "preference", row_number().over(recency_window).cast("bigint")
    )


@job
def distributor_item_references(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish distributor item mappings valid on the run date; a preference above 1 indicates an ambiguous code."""
    references = rank_item_references(Inputs(spark, input_dir).products, run_date)
    return Warehouse(spark, output_dir).publish("silver_distributor_items", references)
