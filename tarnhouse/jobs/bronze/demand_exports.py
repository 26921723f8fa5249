"""Ingest demand history from the planning system's CSV exports, whose header row position varies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    explode,
    last_day,
    lit,
    substr,
)

from tarnhouse.functions.dates import calendar_months_between, parse_date
from tarnhouse.functions.numbers import whole_number
from tarnhouse.jobs import job
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.sources.delimited import cell_under, parse_with_headers
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.file_ledger import FileLedger
from tarnhouse.tables.warehouse import Warehouse

# Demand column names are this prefix followed by the month, e.g. ACTD5/24.
DEMAND_PREFIX = "ACTD"


def unpivot_monthly_demand(files: DataFrame) -> DataFrame:
    """Deduplicate the rows within each file and unpivot the monthly demand columns."""
    rows = (
        parse_with_headers(files, first_heading="FCST LVL")
        .select("file_name", "header", "cells")
        .distinct()
    )
    as_of = concat(cell_under("ASOFYR"), lit("/"), cell_under("ASOFMN"))
    demand_cells = F.filter(
        arrays_zip("header", "cells"),
        lambda pair: pair.header.startswith(DEMAND_PREFIX),
    )
    unpivoted = rows.select(
        "file_name",
        cell_under("Lvl 1 Fcst").alias("item_code"),
        cell_under("Lvl 2 Fcst").alias("warehouse"),
        last_day(parse_date(as_of, "yyyy/M")).alias("asof_date"),
        explode(demand_cells).alias("demand"),
    )
    month = last_day(
        parse_date(substr("demand.header", lit(len(DEMAND_PREFIX) + 1)), "M/yy")
    )
    demand_columns = {
        "demand_month": month,
        "months_back": calendar_months_between(month, "asof_date"),
        "actual_demand": whole_number("demand.cells"),
    }
    return (
        drop_null_rows(unpivoted, "asof_date")
        .withColumns(demand_columns)
        .drop("demand")
    )


@job
def demand_export_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot new demand exports by month and append them to the demand history.

    Each file name is loaded only once; later files with the same name are skipped.
    """
    warehouse = Warehouse(spark, output_dir)
    ledger = FileLedger(warehouse.table("bronze_demand_files"), identity="file_name")
    new_files = ledger.unseen(Inputs(spark, input_dir).landing("demand_csv"))
    unique_files = first_per_key(
        new_files, "file_name", col("arrived_at"), col("file_path")
    )
    demand = unpivot_monthly_demand(unique_files)
    table = warehouse.table("bronze_demand_history").create(demand.schema)
    if not new_files.isEmpty():
        table.replace_groups(demand, "file_name")
        ledger.record(unique_files)
    return table.read()
