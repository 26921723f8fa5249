"""Ingest wearable sensor readings, handling schema drift between firmware versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    schema_of_variant,
    struct,
    transform,
)

from tarnhouse.functions.arrays import array_exists
from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.logic import any_of, label
from tarnhouse.functions.numbers import parse_float, whole_number
from tarnhouse.jobs import job
from tarnhouse.operators.joins import lookup
from tarnhouse.sources.documents import parse_json_lines
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.file_ledger import FileLedger
from tarnhouse.tables.table import Table
from tarnhouse.tables.warehouse import Warehouse

# Measures are expected to be numeric, but are read as variants to preserve their type in the source file.
MEASURES = ("durationSecs", "wrist_score", "haptic_count")
READING_FIELDS = "runId string, userId string, dt string, " + ", ".join(
    f"{name} variant" for name in MEASURES
)
# Maps the placeholder date that sensors report before their clock is set to a valid date.
UNSET_DATE_REPLACEMENTS = {"2022-00-00": "2022-01-01"}


def parse_sensor_readings(files: DataFrame) -> DataFrame:
    """Parse readings into the expected types; ``drifted`` flags files that encode a measure as a string."""

    def has_string_measure(reading: Column) -> Column:
        return any_of(schema_of_variant(reading[name]) == "STRING" for name in MEASURES)

    def cast_to_string(measure: str) -> Column:
        return col(measure).cast("string")

    def with_drift_flag(readings: Column) -> Column:
        return struct(
            array_exists(readings, has_string_measure).alias("drifted"),
            readings.alias("readings"),
        )

    flagged_readings = inline(
        transform(
            array(parse_json_lines(col("content"), READING_FIELDS)), with_drift_flag
        )
    )
    return (
        files.select("file_path", "file_name", flagged_readings)
        .select("file_path", "file_name", "drifted", inline("readings"))
        .select(
            "file_path",
            "file_name",
            col("runId").alias("run_id"),
            col("userId").alias("user_id"),
            parse_date(label("dt", UNSET_DATE_REPLACEMENTS, col("dt"))).alias("dt"),
            whole_number(cast_to_string("durationSecs"), "int").alias("duration_secs"),
            parse_float(cast_to_string("wrist_score")).alias("wrist_score"),
            whole_number(cast_to_string("haptic_count"), "int").alias("haptic_count"),
            "drifted",
        )
    )


@job
def sensor_drift_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new sensor files into one table and copy files with type drift to quarantine.

    Rows from drifted files are still cast to the expected types and loaded.
    """
    warehouse = Warehouse(spark, output_dir)
    ledger = FileLedger(warehouse.table("bronze_sensor_files"))
    new_files = ledger.unseen(Inputs(spark, input_dir).landing("sensor_json"))
    readings = parse_sensor_readings(new_files)
    table = warehouse.table("bronze_sensor_readings").create(readings.schema)
    if not new_files.isEmpty():
        drifted_paths = (
            table.replace_groups(readings, "file_path")
            .filter("drifted")
            .select("file_path")
            .distinct()
        )
        quarantine = Table(spark, warehouse.path("quarantine", "sensor_json"))
        quarantine.replace_groups(
            lookup(new_files, drifted_paths, "file_path", "semi"), "file_path"
        )
        ledger.record(new_files)
    return table.read().drop("file_path")
