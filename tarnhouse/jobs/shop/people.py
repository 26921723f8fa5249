"""Deduplication of manually entered person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, struct

from tarnhouse.functions.text import remove_characters
from tarnhouse.jobs import job
from tarnhouse.sources.delimited import Dialect, parse_with_columns
from tarnhouse.sources.files import parquet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

PERSON_COLUMNS = (
    "first_name",
    "middle_name",
    "last_name",
    "gender",
    "birth_date",
    "salary",
    "ssn",
)


def deduplicate_people(records: DataFrame) -> DataFrame:
    """Return one row per person, with a record count and the original name and SSN from one of the records."""
    name_keys = (
        lower(f"{part}_name").alias(f"{part}_key")
        for part in ("first", "middle", "last")
    )
    ssn_digits = remove_characters("ssn", "-").alias("ssn_digits")
    canonical_record = F.min(struct("first_name", "middle_name", "last_name", "ssn"))
    return (
        records.groupBy(*name_keys, ssn_digits, "gender", "birth_date", "salary")
        .agg(count("*").alias("copies"), canonical_record.alias("spelling"))
        .select("*", "spelling.*")
        .drop("spelling")
    )


@job
def people_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, files: int = 8
) -> DataFrame:
    """Deduplicate person records, ignoring case in names and hyphens in SSNs."""
    records = parse_with_columns(
        Inputs(spark, input_dir).landing("people_txt"), PERSON_COLUMNS, Dialect(":")
    )
    export_dir = Warehouse(spark, output_dir).path("exports", "people")
    return parquet().export(deduplicate_people(records), export_dir, files=files)
