"""Chart of accounts jobs: the account combination dimension and the cost centre report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col

from tarnhouse.functions.dates import fiscal_year
from tarnhouse.functions.numbers import divide_and_round
from tarnhouse.jobs import job
from tarnhouse.jobs.finance.exchange_rates import build_rate_periods, with_exchange_rate
from tarnhouse.jobs.finance.ledger import (
    BALANCE_TYPE,
    SEGMENT_LISTS,
    SEGMENTS,
    sanitize_amount,
    period_end,
    filter_posted,
    with_mapped_segments,
)
from tarnhouse.operators.columns import drop_internal, reorder_columns
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.stamps import add_audit_columns, with_unknown_member
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

COMBINATION_KEYS = EntityKeys("combination_key", "combination", source="chart_code")


def build_account_combinations(
    ledger_lines: DataFrame, control: ControlSheet
) -> DataFrame:
    """Return each chart's combinations (e.g. ``0002.0000.4120``) with mapped segments and first and last period used."""
    combination = array_join(array(*SEGMENTS), ".", "").alias("combination")
    account_combinations = (
        with_mapped_segments(ledger_lines, control)
        .withColumn("period_end", period_end())
        .groupBy("chart_code", combination)
        .agg(
            *(F.max(name).alias(name) for name in SEGMENT_LISTS),
            F.min("period_end").alias("first_period_end"),
            F.max("period_end").alias("last_period_end"),
        )
    )
    return COMBINATION_KEYS.attach(account_combinations)


@job
def ledger_account_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the account combination dimension, which abstracts away each chart's segment order."""
    inputs = Inputs(spark, input_dir)
    members = with_unknown_member(
        add_audit_columns(
            build_account_combinations(inputs["ledger_lines"], inputs.control)
        )
    )
    table = Warehouse(spark, output_dir).table("silver_ledger_accounts")
    return drop_internal(table.upsert(reorder_columns(members), "combination_key"))


def aggregate_cost_center_amounts(
    ledger_lines: DataFrame, control: ControlSheet
) -> DataFrame:
    """Sum posted lines in document currency, excluding adjustment periods, and convert to USD at the period-end rate."""
    lines = with_mapped_segments(filter_posted(ledger_lines), control).withColumn(
        "period_end", period_end()
    )
    grain = ("period_end", "chart_code", "cost_center", "gl_account", "currency")
    totals = (
        drop_null_rows(lines, "period_end")
        .groupBy(fiscal_year("period_end").alias("fiscal_year"), *grain)
        .agg(
            F.sum(sanitize_amount("entered_dr") - sanitize_amount("entered_cr"))
            .cast(BALANCE_TYPE)
            .alias("amount")
        )
    )
    amount_usd = divide_and_round(col("amount"), col("rate"), scale=2).cast(
        BALANCE_TYPE
    )
    return with_exchange_rate(
        totals, build_rate_periods(control), col("period_end")
    ).withColumn("amount_usd", amount_usd)


@job
def cost_center_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report posted amounts by cost centre, account and period, in USD so that all ledgers can be compared."""
    inputs = Inputs(spark, input_dir)
    amounts = aggregate_cost_center_amounts(inputs["ledger_lines"], inputs.control)
    return Warehouse(spark, output_dir).publish(
        "gold_cost_centers", amounts, partition_by="fiscal_year"
    )
