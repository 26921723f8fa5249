"""Sales opportunities from the CRM."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from tarnhouse.functions.arrays import array_exists, array_field_sum
from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.logic import case_when, is_true
from tarnhouse.functions.numbers import safe_divide
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.finance.exchange_rates import BASE_CURRENCY
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import point_in_time_join, drop_null_rows
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.documents import read_json_lines
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import deduplicate_by_arrival
from tarnhouse.tables.warehouse import Warehouse

OPPORTUNITY_FIELDS = """
    Id string, CurrencyIsoCode string, CreatedDate string, CloseDate string,
    IsWon boolean, IsClosed boolean, Deleted boolean,
    Lines array<struct<Subtotal decimal(18,2), Deleted boolean>>
"""


def _is_active(line: Column) -> Column:
    return ~is_true(line.Deleted)


def parse_active_opportunities(files: DataFrame, run_date: date) -> DataFrame:
    """Return the status, amount and exchange rate date of each non-deleted opportunity with active lines."""
    records = deduplicate_by_arrival(
        drop_null_rows(read_json_lines(files, OPPORTUNITY_FIELDS), "Id"), "Id"
    )
    is_won = is_true("IsWon")
    is_closed = is_true("IsClosed")
    today = lit(run_date)
    is_open = ~is_won & ~is_closed
    created_on = parse_date("CreatedDate")
    closes_on = parse_date("CloseDate")
    # Exchange rates are unavailable for future dates, so fall back to the run date.
    rate_date = case_when(
        [(greatest(created_on, closes_on) > today, today), (is_open, created_on)],
        closes_on,
    )
    return records.filter(
        ~is_true("Deleted") & array_exists("Lines", _is_active)
    ).select(
        col("Id").alias("opportunity_id"),
        case_when(
            [
                (is_open, "Open"),
                (is_closed & is_won, "Closed Won"),
                (is_closed, "Closed"),
            ]
        ).alias("status"),
        array_field_sum("Lines", "Subtotal", _is_active, "decimal(18,2)").alias(
            "amount"
        ),
        col("CurrencyIsoCode").alias("currency"),
        rate_date.alias("rate_day"),
    )


def convert_to_usd(opportunities: DataFrame, control: ControlSheet) -> DataFrame:
    """Convert amounts to USD using the CRM exchange rate effective on ``rate_day``."""
    entries = control.entries("CRM_RATE").filter(col("nvalue") > 0)
    rates = entries.select(
        col("key_value").alias("currency"), "valid_from", "valid_to", "row_no", "nvalue"
    )
    rate = when(col("currency") == BASE_CURRENCY, 1).otherwise(col("nvalue"))
    return point_in_time_join(
        opportunities, rates, "currency", "rate_day", [col("row_no")]
    ).select(
        "opportunity_id",
        "status",
        "amount",
        rate.alias("conversion_rate"),
        safe_divide("amount", rate).alias("amount_usd"),
    )


@job
def opportunity_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert opportunities with their USD value, converted at the creation date if open, otherwise the close date."""
    inputs = Inputs(spark, input_dir)
    opportunities = stage(
        parse_active_opportunities(inputs.landing("opportunity_json"), run_date)
    )
    fact = add_audit_columns(
        convert_to_usd(opportunities, inputs.control), source="CRM"
    )
    table = Warehouse(spark, output_dir).table("gold_opportunities")
    return drop_internal(table.upsert(fact, "opportunity_id", missing="flag"))
