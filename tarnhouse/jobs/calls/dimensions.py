"""Build queue and agent dimensions from call records, the only place the phone system provides their names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, trim, upper, when

from tarnhouse.functions.hashing import hash_key
from tarnhouse.functions.logic import label
from tarnhouse.jobs import job
from tarnhouse.jobs.calls.records import SOURCE_NAME, normalize_nulls
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.dedup import first_per_key, latest_per_key
from tarnhouse.operators.joins import substring_join, lookup, drop_null_rows
from tarnhouse.operators.stamps import add_audit_columns, with_unknown_member
from tarnhouse.session import run_concurrently
from tarnhouse.sources.control import ControlSheet, first_in_sheet_order
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

NO_REGION = "N/A"


def get_latest_names(records: DataFrame, entity: str) -> DataFrame:
    """Return the surrogate key, ID and latest name (uppercased) for each ``queue`` or ``agent``."""
    id_column = f"{entity}_id"
    name_column = f"{entity}_name"
    valid_records = drop_null_rows(
        normalize_nulls(records.select(id_column, name_column, "cstts", "sid")),
        [id_column, name_column],
    )
    return latest_per_key(valid_records, id_column, by="cstts, sid").select(
        hash_key(id_column, lit(SOURCE_NAME)).alias(f"{entity}_key"),
        id_column,
        upper(name_column).alias(name_column),
    )


def build_queue_dimension(records: DataFrame, control: ControlSheet) -> DataFrame:
    """Assign each queue a region by matching keywords in its name, using the first match in control sheet order."""
    queues = get_latest_names(records, "queue")
    keywords = control.entries("QUEUE_REGION").select("key_value", "cvalue", "row_no")
    matches = substring_join(
        queues.select("queue_name").distinct(), "queue_name", keywords, "key_value"
    )
    regions = matches.groupBy("queue_name").agg(
        first_in_sheet_order("cvalue").alias("queue_region")
    )
    return lookup(queues, regions, "queue_name").fillna({"queue_region": NO_REGION})


@job
def call_queue_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the queue and agent dimensions, and return the queues with their latest name and region."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    records = inputs["call_records"]
    dimensions = {
        "queue": build_queue_dimension(records, inputs.control),
        "agent": get_latest_names(records, "agent"),
    }

    def write_dimension(entity: str) -> DataFrame:
        members = with_unknown_member(
            add_audit_columns(dimensions[entity], source=SOURCE_NAME)
        )
        return drop_internal(
            warehouse.table(f"silver_call_{entity}s").upsert(members, f"{entity}_key")
        )

    stored_queues, _ = run_concurrently(spark, write_dimension, dimensions)
    return stored_queues


def _normalize_and_pad_words(text: Column) -> Column:
    """Uppercase the text and surround each word with spaces so substring searches match only whole words."""
    return regexp_replace(
        concat(lit(" "), upper(text), lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def with_geography(
    queues: DataFrame, control: ControlSheet, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``country`` and ``region`` by matching control sheet keywords against whole words in the queue name.

    A keyword wrapped in underscores identifies only a region; any other keyword is a country. Countries take
    precedence over regions because they are more specific. Ties are broken by control sheet order.
    """
    keyword = col("key_value")
    country = when(~keyword.rlike("^_.*_$"), trim(_normalize_and_pad_words(keyword)))
    locations = control.entries("QUEUE_REGION").select(
        _normalize_and_pad_words(keyword).alias("place"),
        country.alias("country"),
        col("cvalue").alias("region"),
        "row_no",
    )
    normalized_name = _normalize_and_pad_words(
        label("queue_name", overrides or {}, col("queue_name"))
    )
    queue_names = queues.select("queue_name", normalized_name.alias("words")).distinct()
    matches = substring_join(
        queue_names, "words", locations.filter(col("place") != " "), "place"
    )
    best_matches = first_per_key(
        matches, "queue_name", col("country").isNull(), col("row_no")
    )
    enriched_queues = lookup(
        queues, best_matches.select("queue_name", "country", "region"), "queue_name"
    )
    return enriched_queues.fillna(NO_REGION, ["country", "region"])


@job
def call_queue_geography(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Assign each queue a country and region for the call centre dashboard maps.

    ``overrides`` maps uppercase queue names with a missing or misleading keyword to the keyword to use instead.
    """
    inputs = Inputs(spark, input_dir)
    enriched_queues = with_geography(
        get_latest_names(inputs["call_records"], "queue"), inputs.control, overrides
    )
    return Warehouse(spark, output_dir).publish(
        "silver_call_queue_geography", enriched_queues
    )
