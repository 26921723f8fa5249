"""The calendar dimension. Fiscal years run from July to June and are named by the year they end in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    dayname,
    explode,
    last_day,
    lit,
    make_date,
    sequence,
    trunc,
    weekday,
    weekofyear,
    year,
)

from tarnhouse.functions.dates import (
    to_date_key,
    fiscal_month,
    fiscal_year,
    calendar_months_between,
)
from tarnhouse.functions.logic import label
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

RELATIVE_PERIODS = {-1: "Previous", 0: "Current", 1: "Next"}


def build_date_dimension(facts: DataFrame, time_col: str, run_date: date) -> DataFrame:
    """Return one row per day of the calendar years that ``facts`` spans, with period labels relative to ``run_date``."""
    years = facts.agg(
        explode(sequence(year(F.min(time_col)), year(F.max(time_col)))).alias("year")
    )
    year_start = make_date("year", lit(1), lit(1))
    year_end = make_date("year", lit(12), lit(31))
    day = col("calendar_date")
    as_of_date = lit(run_date)
    return years.select(
        explode(sequence(year_start, year_end)).alias("calendar_date")
    ).select(
        day,
        to_date_key(day).alias("day_id"),
        dayname(day).alias("weekday_name"),
        date_sub(day, weekday(day)).alias("week_start"),
        weekofyear(day).alias("iso_week"),
        last_day(day).alias("month_end"),
        last_day(add_months(trunc(day, "quarter"), 2)).alias("quarter_end"),
        fiscal_year(day).alias("fiscal_year"),
        fiscal_month(day).alias("fiscal_month"),
        label(calendar_months_between(as_of_date, day), RELATIVE_PERIODS).alias(
            "period_code"
        ),
        label(fiscal_year(day) - fiscal_year(as_of_date), RELATIVE_PERIODS).alias(
            "fiscal_year_code"
        ),
    )


@job
def calendar_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the calendar dimension for the years that orders span, so reports can filter by fiscal or relative period."""
    date_dimension = build_date_dimension(
        Inputs(spark, input_dir)["order_extracts"], "ordered_at", run_date
    )
    return (
        Warehouse(spark, output_dir)
        .table("silver_calendar")
        .overwrite(date_dimension, unique="day_id")
    )
