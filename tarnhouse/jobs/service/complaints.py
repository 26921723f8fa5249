"""Response times for quality complaints: investigation, plant response and customer reply."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, lower, to_date, when, zeroifnull

from tarnhouse.functions.arrays import array_field_max, array_field_min
from tarnhouse.functions.dates import SECONDS_PER_DAY, seconds_between
from tarnhouse.functions.numbers import divide_and_round
from tarnhouse.functions.text import starts_with_any
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.service.cases import RECORD_KEY_COLUMNS, get_latest_active_records
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse


def _seconds_to_days(seconds: Column) -> Column:
    return divide_and_round(
        seconds.cast("decimal(18,0)"), lit(SECONDS_PER_DAY), scale=1
    ).cast("decimal(12,1)")


def compute_response_times(complaints: DataFrame, run_date: date) -> DataFrame:
    """Compute workflow phase durations from each complaint's ``history`` array, in days rounded to one decimal.

    Statuses can repeat, so a phase runs from the first occurrence of its start status to the last of its end status.
    """

    def first_entered_at(status: str) -> Column:
        return array_field_min(
            "history", "changed_at", lambda step: step.status == status
        )

    def last_entered_at(status: str) -> Column:
        return array_field_max(
            "history", "changed_at", lambda step: step.status == status
        )

    milestones = {
        "opened_at": array_field_min(
            "history", "changed_at", lambda step: lower(step.status).startswith("open")
        ),
        "closed_at": array_field_max(
            "history",
            "changed_at",
            lambda step: lower(step.status).startswith("closed"),
        ),
    }
    phase_durations = {
        "investigation_days": seconds_between(
            first_entered_at("Investigating"), last_entered_at("In review")
        ),
        "plant_days": seconds_between(
            first_entered_at("Investigating"), last_entered_at("Approved")
        ),
        "reply_days": seconds_between(first_entered_at("Approved"), col("closed_at")),
    }
    end_date = when(
        starts_with_any("status", "Closed", "Cancelled"), to_date("closed_at")
    ).otherwise(run_date)
    return (
        complaints.withColumns(milestones)
        .withColumns(phase_durations)
        .select(
            *RECORD_KEY_COLUMNS,
            *milestones,
            *(_seconds_to_days(col(phase)).alias(phase) for phase in phase_durations),
            _seconds_to_days(zeroifnull("plant_days") + zeroifnull("reply_days")).alias(
                "total_days"
            ),
            datediff(end_date, to_date("created_at")).alias("days_open"),
        )
    )


@job
def complaint_response_times(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the investigation, plant response and customer reply times for each quality complaint."""
    complaints = get_latest_active_records(
        Inputs(spark, input_dir)["service_records"]
    ).filter(col("record_kind") == "COMPLAINT")
    table = Warehouse(spark, output_dir).table(
        "gold_complaint_response_times", "source_system", gather=False
    )
    return drop_internal(
        table.upsert(
            add_audit_columns(compute_response_times(complaints, run_date)),
            RECORD_KEY_COLUMNS,
            missing="flag",
        )
    )
