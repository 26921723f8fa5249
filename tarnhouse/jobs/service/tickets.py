"""Help desk tickets, ingested from JSON Lines files that contain a full ticket snapshot for each change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    col,
    count,
    explode,
    regexp_extract,
    struct,
    transform,
    when,
    year,
)

from tarnhouse.functions.arrays import array_exists
from tarnhouse.functions.dates import localize, parse_local_time
from tarnhouse.functions.logic import label
from tarnhouse.functions.numbers import whole_number
from tarnhouse.functions.text import get_path_level, trim_to_null
from tarnhouse.jobs import job
from tarnhouse.operators.cleaning import map_values
from tarnhouse.operators.columns import drop_internal, reorder_columns
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import (
    filter_active_rows,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.sources.documents import read_json_lines
from tarnhouse.sources.inputs import Inputs
from tarnhouse.sources.landing import deduplicate_by_arrival
from tarnhouse.tables.warehouse import Warehouse

SOURCE_NAME = "HELPDESK"
TICKET_KEYS = EntityKeys("ticket_key", "ticket_id")
ENGINEER_KEYS = EntityKeys("engineer_key", "engineer_id")
DESCRIPTION_FIELDS = "status string, priority string, type string, location string"
MILESTONE_FIELDS = """
    date_creation string, solvedate string, engineers array<bigint>,
    logs array<struct<date_mod string, user_name string, itemtype_link string, old_value string, new_value string>>
"""
# Help desk labels, ordered by their 1-based codes.
STATUSES = (
    "New",
    "Processing (assigned)",
    "Processing (planned)",
    "Pending",
    "Solved",
    "Closed",
    "Accepted",
    "Review",
    "Evaluation",
    "Approval",
    "Testing",
    "Qualification",
    "Refused",
    "Cancelled",
)
PRIORITIES = ("Very Low", "Low", "Medium", "High", "Very High")
TICKET_TYPES = ("Incident", "Request", "Project")
LOCATION_LEVELS = ("site_region", "country", "city")
REGION_CODES = {"Americas": "AMER"}
HELP_DESK_TIMEZONE = "America/Chicago"
# The service account that opens tickets from email; it writes creation times in UTC.
MAIL_GATEWAY = "cron_mailgate"
FIRST_REPORTED_YEAR = 2018


def get_latest_tickets(files: DataFrame, fields_ddl: str) -> DataFrame:
    """Return the latest record for each ticket, with the fields declared in ``fields_ddl``."""
    records = read_json_lines(files, f"id string, {fields_ddl}").withColumn(
        "ticket_id", whole_number("id")
    )
    return deduplicate_by_arrival(drop_null_rows(records, "ticket_id"), "ticket_id")


def decode_ticket_attributes(files: DataFrame) -> DataFrame:
    """Map codes to labels and split the location path into its levels."""

    def decode(code_column: str, labels: tuple[str, ...]) -> Column:
        return label(whole_number(code_column), dict(enumerate(labels, 1)))

    decoded = get_latest_tickets(files, DESCRIPTION_FIELDS).select(
        "ticket_id",
        decode("status", STATUSES).alias("status"),
        decode("priority", PRIORITIES).alias("priority"),
        decode("type", TICKET_TYPES).alias("ticket_type"),
        *(
            get_path_level("location", level).alias(name)
            for level, name in enumerate(LOCATION_LEVELS, 1)
        ),
    )
    return map_values(decoded.fillna("Unknown"), {"site_region": REGION_CODES})


@job
def ticket_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ticket dimension used to slice help desk reports."""
    tickets = decode_ticket_attributes(Inputs(spark, input_dir).landing("ticket_json"))
    members = with_unknown_member(
        TICKET_KEYS.attach(add_audit_columns(tickets, source=SOURCE_NAME))
    )
    stored = (
        Warehouse(spark, output_dir)
        .table("silver_tickets")
        .upsert(members, "ticket_key")
    )
    return filter_active_rows(stored, "ticket_key").select(*tickets.columns)


def _extract_user_id(log: Column) -> Column:
    """Extract the user ID from a log entry whose new value is formatted like ``Ann Lee (38)``."""
    return whole_number(regexp_extract(log.new_value, r"\d+", 0))


def _first_assignment() -> Column:
    """Return the earliest logged assignment of one of the ticket's engineers as an ``(at, engineer)`` struct."""

    def parse_assignment(log: Column) -> Column:
        return struct(
            parse_local_time(log.date_mod).alias("at"),
            _extract_user_id(log).alias("engineer"),
        )

    def is_valid(assignment: Column) -> Column:
        return assignment.at.isNotNull() & array_contains(
            "engineers", assignment.engineer
        )

    users_added = F.filter(
        "logs", lambda log: (log.itemtype_link == "User") & (log.old_value == "")
    )
    return array_min(F.filter(transform(users_added, parse_assignment), is_valid))


def extract_ticket_milestones(files: DataFrame) -> DataFrame:
    """Return each ticket's creation, first assignment and resolution timestamps, along with its engineers."""
    is_from_email = array_exists("logs", lambda log: log.user_name == MAIL_GATEWAY)
    return (
        get_latest_tickets(files, MILESTONE_FIELDS)
        .withColumns(
            {"created": parse_local_time("date_creation"), "first": _first_assignment()}
        )
        .filter(year("created") >= FIRST_REPORTED_YEAR)
        .select(
            "ticket_id",
            col("first.engineer").alias("first_engineer"),
            localize(
                "created", when(is_from_email, "UTC").otherwise(HELP_DESK_TIMEZONE)
            ).alias("created_at"),
            localize("first.at", HELP_DESK_TIMEZONE).alias("assigned_at"),
            localize(parse_local_time("solvedate"), HELP_DESK_TIMEZONE).alias(
                "solved_at"
            ),
            array_distinct(array_compact("engineers")).alias("engineers"),
        )
    )


@job
def ticket_status_fact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ticket fact table for response and resolution times, and the ticket-engineer bridge table."""
    warehouse = Warehouse(spark, output_dir)
    tickets = stage(
        extract_ticket_milestones(Inputs(spark, input_dir).landing("ticket_json"))
    )
    bridge = tickets.select("ticket_id", explode("engineers").alias("engineer_id"))
    warehouse.table("silver_ticket_engineers").overwrite(
        add_audit_columns(bridge, source=SOURCE_NAME)
    )
    fact = add_audit_columns(tickets.drop("engineers"), source=SOURCE_NAME)
    return drop_internal(
        warehouse.table("silver_ticket_status").upsert(fact, "ticket_id")
    )


def engineers(tickets: DataFrame) -> DataFrame:
    """Return each engineer's ticket count and their most recent name in the change logs."""
    assignments = tickets.select(
        explode(array_distinct("engineers")).alias("engineer_id")
    )
    log = col("log")
    user_logs = (
        tickets.select(explode("logs").alias("log"))
        .filter(log.itemtype_link == "User")
        .select(
            _extract_user_id(log).alias("engineer_id"),
            trim_to_null(regexp_extract(log.new_value, r"^[^(\d]*", 0)).alias(
                "engineer_name"
            ),
            parse_local_time(log.date_mod).alias("named_at"),
        )
    )
    names = latest_per_key(
        drop_null_rows(user_logs, "engineer_name"),
        "engineer_id",
        by="named_at, engineer_name",
    )
    ticket_counts = assignments.groupBy("engineer_id").agg(
        count("*").alias("ticket_count")
    )
    return lookup(ticket_counts, names.drop("named_at"), "engineer_id").fillna(
        {"engineer_name": "Unknown"}
    )


@job
def ticket_engineer_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the engineer dimension referenced by the ticket fact and bridge tables."""
    tickets = get_latest_tickets(
        Inputs(spark, input_dir).landing("ticket_json"), MILESTONE_FIELDS
    )
    engineers_df = add_audit_columns(
        engineers(stage(tickets.select("engineers", "logs"))), source=SOURCE_NAME
    )
    members = reorder_columns(with_unknown_member(ENGINEER_KEYS.attach(engineers_df)))
    return drop_internal(
        Warehouse(spark, output_dir)
        .table("silver_engineers")
        .upsert(members, "engineer_key")
    )
