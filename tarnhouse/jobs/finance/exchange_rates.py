"""Exchange rates, quoted in currency units per USD, and currency conversion of order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    last_day,
    lit,
    make_date,
    to_date,
    when,
)

from tarnhouse.functions.dates import fiscal_year, month_start, parse_date
from tarnhouse.functions.logic import case_when, label
from tarnhouse.functions.numbers import cast_if_matches, safe_divide
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.control import ControlSheet, first_in_sheet_order
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

BASE_CURRENCY = "USD"
# Maps each rate list in the control sheet to its rate type, most granular first.
RATE_LISTS = {"FX_DAILY": "DAILY", "FX_AVERAGE": "AVERAGE", "FX_BUDGET": "BUDGET"}


def _fiscal_year_start(year: Column) -> Column:
    return make_date(year - 1, lit(7), lit(1))


def build_rate_periods(control: ControlSheet) -> DataFrame:
    """Return one rate per type, currency and period, with the number of matching control sheet rows in ``entries``."""
    start_date = col("start_date")
    start_dates = {
        "DAILY": parse_date("cvalue"),
        "AVERAGE": parse_date("cvalue", "yyyy-MM"),
        "BUDGET": _fiscal_year_start(cast_if_matches("cvalue", r"\d\d", "int") + 2000),
    }
    end_dates = {
        "DAILY": start_date,
        "AVERAGE": last_day(start_date),
        "BUDGET": last_day(add_months(start_date, 11)),
    }
    entries = (
        control.entries(*RATE_LISTS)
        .filter(col("nvalue") > 0)
        .withColumns(
            {"rate_type": label("table_id", RATE_LISTS), "currency": col("key_value")}
        )
        .withColumn("start_date", label("rate_type", start_dates))
    )
    return (
        drop_null_rows(entries, "currency, start_date")
        .groupBy("rate_type", "currency", start_date)
        .agg(
            label("rate_type", end_dates).alias("end_date"),
            first_in_sheet_order("nvalue").alias("rate"),
            concat_ws(
                "-",
                "rate_type",
                "currency",
                lit(BASE_CURRENCY),
                start_date.cast("string"),
            ).alias("fx_id"),
            count("*").alias("entries"),
        )
    )


@job
def exchange_rate_periods(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily, monthly average and budget rates into one dimension with validity periods.

    Duplicates are reported in a separate table, and rates removed from the control sheet are soft-deleted.
    """
    rates = build_rate_periods(Inputs(spark, input_dir).control)
    warehouse = Warehouse(spark, output_dir)
    duplicates = rates.filter(col("entries") > 1).select("fx_id", "entries")
    warehouse.table("silver_exchange_rates_duplicates").overwrite(duplicates)
    table = warehouse.table("silver_exchange_rates")
    return drop_internal(
        table.upsert(add_audit_columns(rates.drop("entries")), "fx_id", missing="flag")
    )


def with_exchange_rate(df: DataFrame, rates: DataFrame, rate_date: Column) -> DataFrame:
    """Add ``rate`` and ``rate_type`` for each row's currency, falling back from daily to average to budget rates.

    The period start for each rate type is derived from ``rate_date``, so all three lookups are equi-joins.
    """
    start_dates = {
        "DAILY": rate_date,
        "AVERAGE": month_start(rate_date),
        "BUDGET": _fiscal_year_start(fiscal_year(rate_date)),
    }
    for rate_type, start_date in start_dates.items():
        rates_for_type = rates.filter(col("rate_type") == rate_type)
        rate_lookup = rates_for_type.select(
            "currency", "start_date", col("rate").alias(rate_type)
        )
        df = lookup(
            df.withColumn("start_date", start_date), rate_lookup, "currency, start_date"
        )
    is_base_currency = col("currency") == BASE_CURRENCY
    rate_type_cases = [
        (col(rate_type).isNotNull(), rate_type) for rate_type in start_dates
    ]
    rate_columns = {
        "rate_type": case_when(
            [(is_base_currency, BASE_CURRENCY), *rate_type_cases], "NONE"
        ),
        "rate": when(is_base_currency, 1).otherwise(coalesce(*start_dates)),
    }
    return df.withColumns(rate_columns).drop("start_date", *start_dates)


@job
def order_currency_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert order amounts to USD at the most granular rate available for the order date."""
    inputs = Inputs(spark, input_dir)
    lines_with_rates = with_exchange_rate(
        inputs.order_lines, build_rate_periods(inputs.control), to_date("ordered_at")
    )
    return lines_with_rates.select(
        "line_id",
        "rate_type",
        "rate",
        safe_divide("amount", "rate").alias("amount_usd"),
    )
