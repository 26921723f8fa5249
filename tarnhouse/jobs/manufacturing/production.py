"""Production metrics from plant reports, which contain one record per bin of finished pieces."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, hour, to_date, upper, when

from tarnhouse.functions.dates import parse_local_time
from tarnhouse.functions.logic import case_when
from tarnhouse.functions.numbers import divide_and_round, share, total, whole_number
from tarnhouse.functions.text import sanitize_identifier
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.operators.columns import drop_internal, map_columns
from tarnhouse.operators.joins import with_group_aggregates, drop_null_rows
from tarnhouse.operators.ordering import with_lag_and_lead
from tarnhouse.operators.quality import MAX_AGE_DAYS, fresh, run_checks
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.delimited import parse_with_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

BIN_COLUMNS = (
    "bin_no",
    "machine",
    "productno",
    "made_at",
    "shift",
    "status",
    "pieces",
    "trantype",
    "defect_qty",
    "working_min",
    "line_speed",
)
NIGHT_SHIFT = 3
INSPECTIONS = {"QA1": "qa1_rejects", "QA2": "qa2_rejects", "QA3": "qa3_rejects"}
PRODUCTION_KEY = ("production_date", "machine", "product")


def bins(files: DataFrame) -> DataFrame:
    """Parse bin records, keeping those with a machine and a valid timestamp; other columns remain strings."""
    records = parse_with_columns(files, BIN_COLUMNS).select(*BIN_COLUMNS)
    return drop_null_rows(
        map_columns(records, "made_at", parse_local_time), "machine, made_at"
    )


def daily_output(bin_records: DataFrame) -> DataFrame:
    """Sum pieces and rejects per production date, machine and product.

    Night shift output after midnight is attributed to the date on which the shift started.
    """
    valid_records = (
        drop_null_rows(bin_records, "productno")
        .filter(col("status") != "Suspended")
        .distinct()
    )
    is_after_midnight = (col("shift") == NIGHT_SHIFT) & (hour("made_at") < 12)
    derived_columns = {
        "production_date": date_sub(
            to_date("made_at"), when(is_after_midnight, 1).otherwise(0)
        ),
        "product": sanitize_identifier(upper("productno")),
    }
    reject_totals = (
        total("defect_qty", col("trantype") == code).alias(name)
        for code, name in INSPECTIONS.items()
    )
    return (
        map_columns(
            valid_records, "shift, pieces, defect_qty, working_min", whole_number
        )
        .withColumns(derived_columns)
        .groupBy(*PRODUCTION_KEY)
        .agg(
            total("pieces").alias("net_pieces"),
            *reject_totals,
            F.max("working_min").alias("reported_min"),
        )
    )


def with_allocated_working_time(production: DataFrame) -> DataFrame:
    """Allocate each machine's daily working minutes to its products in proportion to pieces produced."""
    day_pieces = col("day_pieces")
    day_minutes = col("day_minutes")
    production_with_totals = with_group_aggregates(
        production,
        "production_date, machine",
        F.sum("net_pieces").alias("day_pieces"),
        F.max("reported_min").alias("day_minutes"),
    )
    allocated_minutes = divide_and_round(
        (col("net_pieces") * day_minutes).cast("decimal(20,0)"), day_pieces, scale=0
    )
    allocation_columns = {
        "piece_share": share("net_pieces", day_pieces),
        "working_min": case_when(
            [(day_pieces > 0, allocated_minutes), (day_minutes.isNotNull(), 0)]
        ).cast("bigint"),
    }
    return production_with_totals.withColumns(allocation_columns).drop(
        "reported_min", "day_pieces", "day_minutes"
    )


@job
def production_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report output, rejects and working time per day, machine and product; alert if the data is stale."""
    warehouse = Warehouse(spark, output_dir)
    production = stage(
        daily_output(bins(Inputs(spark, input_dir).landing("plant_csv")))
    )
    table = warehouse.table("silver_production", partition_by=MONTH)
    result = table.upsert(
        add_audit_columns(with_allocated_working_time(production), "production_date"),
        PRODUCTION_KEY,
        within=MONTH,
    )
    if (
        not run_checks(table.read(), [fresh("fresh", "production_date", run_date)])
        .first()
        .passed
    ):
        warehouse.alert(
            table.name,
            f"The newest production day is over {MAX_AGE_DAYS} days before {run_date}.",
        )
    return drop_internal(result)


def fill_missing_speeds(bin_records: DataFrame) -> DataFrame:
    """Fill missing line speeds from the machine's next reading, falling back to its previous reading."""
    reading_key = ("machine", "made_at", "bin_no")
    speed = F.max(whole_number("line_speed", "int")).alias("speed")
    readings = drop_null_rows(bin_records, "bin_no").groupBy(*reading_key).agg(speed)
    speed_sources = {"own": "speed", "next": "next_speed", "previous": "previous_speed"}
    filled_from = case_when(
        ((col(column).isNotNull(), name) for name, column in speed_sources.items()),
        "none",
    )
    return with_lag_and_lead(
        readings, "speed", ["made_at", "bin_no"], within="machine"
    ).select(
        *reading_key,
        coalesce(*speed_sources.values()).alias("line_speed"),
        filled_from.alias("filled_from"),
    )


@job
def plant_speed_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing line speeds from adjacent readings and record the source of each value."""
    return fill_missing_speeds(bins(Inputs(spark, input_dir).landing("plant_csv")))
