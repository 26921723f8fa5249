"""Call centre fact tables and regional data marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    upper,
    when,
)

from tarnhouse.functions.dates import to_date_key
from tarnhouse.functions.numbers import clamp_non_negative, total
from tarnhouse.jobs import job
from tarnhouse.jobs.calls.dimensions import build_queue_dimension
from tarnhouse.jobs.calls.records import (
    ACTIVITY,
    SESSION,
    SOURCE_NAME,
    call_date,
    get_active_sessions,
    get_records_by_type,
)
from tarnhouse.operators.columns import drop_internal, is_internal, union_by_name
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.session import run_concurrently
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

DIMENSION_KEYS = {"agent_key": "agent_id", "queue_key": "queue_id"}
SESSION_KEYS = EntityKeys("session_key", "sid", DIMENSION_KEYS)
ACTIVITY_KEYS = EntityKeys(
    "activity_key", "sid", {"session_key": "call_session_id", **DIMENSION_KEYS}
)
# Maps each activity type that counts towards a session's handling time to its duration column.
HANDLING_TIMES = {
    "ringing": "ringing_ms",
    "talking": "talk_ms",
    "on-hold": "hold_ms",
    "wrapup": "wrapup_ms",
    "conference": "conference_ms",
    "consult-answer": "consult_answer_ms",
    "consult-request": "consult_request_ms",
    "notresponding": "notresponding_ms",
}
REASON_CODES = {"IDLE": "idle_code", "WRAPUP": "wrapup_code"}


def _with_fact_keys(records: DataFrame, keys: EntityKeys) -> DataFrame:
    audited_records = add_audit_columns(
        rebalance_by_month(records, call_date()),
        month_of=call_date(),
        source=SOURCE_NAME,
    )
    return keys.attach(audited_records).withColumn("date_id", to_date_key(call_date()))


def build_session_facts(records: DataFrame) -> DataFrame:
    """Return one row per customer session, with the session agent's total duration for each handling activity."""
    duration_aggs = (
        F.sum(
            when(col("activity_type") == activity_type, clamp_non_negative("duration"))
        ).alias(column)
        for activity_type, column in HANDLING_TIMES.items()
    )
    handling_times = (
        get_records_by_type(records, ACTIVITY)
        .withColumn("activity_type", lower("activity_type"))
        .groupBy(col("call_session_id").alias("sid"), "agent_id")
        .agg(*duration_aggs)
    )
    sessions = _with_fact_keys(
        lookup(get_records_by_type(records, SESSION), handling_times, "sid, agent_id"),
        SESSION_KEYS,
    )
    return sessions.fillna({"call_direction": "Unknown"}).select(
        "sid",
        "session_key",
        *DIMENSION_KEYS,
        "date_id",
        "call_direction",
        *HANDLING_TIMES.values(),
        *filter(is_internal, sessions.columns),
    )


@job
def call_session_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer session fact table, used to report handling times by queue and agent."""
    sessions = build_session_facts(Inputs(spark, input_dir)["call_records"])
    table = Warehouse(spark, output_dir).table(
        "silver_call_sessions", partition_by=MONTH, gather=False
    )
    return drop_internal(table.upsert(sessions, "session_key"))


def build_activity_facts(records: DataFrame) -> DataFrame:
    """Return one row per agent activity with a non-null type. Idle and wrap-up reason codes default to ``Unknown``."""
    valid_records = drop_null_rows(
        get_records_by_type(records, ACTIVITY), "activity_type"
    )
    activities = _with_fact_keys(
        valid_records.withColumn("activity_type", upper("activity_type")), ACTIVITY_KEYS
    )
    reason = coalesce("code_name", lit("Unknown"))
    return activities.select(
        "sid",
        "activity_type",
        *ACTIVITY_KEYS.foreign,
        "date_id",
        clamp_non_negative("duration").alias("duration"),
        *(
            when(col("activity_type") == activity_type, reason).alias(column)
            for activity_type, column in REASON_CODES.items()
        ),
        *filter(is_internal, activities.columns),
    )


@job
def agent_activity_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the agent activity fact table, which tracks agent time during and between calls."""
    activities = build_activity_facts(Inputs(spark, input_dir)["call_records"])
    table = Warehouse(spark, output_dir).table(
        "silver_agent_activities", partition_by=MONTH, gather=False
    )
    return drop_internal(table.upsert(activities, "sid"))


def aggregate_daily_volume(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, distinct agent count and total call duration by region and day."""
    return sessions.groupBy("queue_region", call_date().alias("call_date")).agg(
        count("*").alias("session_count"),
        count_distinct("agent_id").alias("agent_count"),
        total(clamp_non_negative("duration")).alias("duration_ms"),
    )


@job
def regional_call_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    regions: Sequence[str] = ("AMER", "EMEA"),
) -> DataFrame:
    """Build a data mart of queues and sessions for each region, and return the daily call volume per region."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    records = inputs["call_records"]
    region_col = col("queue_region")
    all_queues = stage(
        build_queue_dimension(records, inputs.control).filter(region_col.isin(*regions))
    )
    calls = get_active_sessions(records).select(
        "sid", "queue_id", "agent_id", "call_direction", "cstts", "duration"
    )
    all_sessions = stage(
        lookup(
            calls,
            all_queues.select("queue_id", "queue_key", region_col),
            "queue_id",
            "inner",
        )
    )

    def build_mart(region: str) -> DataFrame:
        warehouse.table(f"gold_{region.lower()}_call_queues").overwrite(
            all_queues.filter(region_col == region)
        )
        table = warehouse.table(f"gold_{region.lower()}_call_sessions")
        # Renaming a queue can change its region, so delete sessions that no longer belong to this mart.
        mart_sessions = table.upsert(
            add_audit_columns(all_sessions.filter(region_col == region)),
            "sid",
            missing="delete",
        )
        warehouse.watermarks(table.name).advance(
            mart_sessions, lit(SOURCE_NAME), call_date(), sequence="cstts"
        )
        return mart_sessions

    return aggregate_daily_volume(
        union_by_name(run_concurrently(spark, build_mart, regions))
    )
