"""Ingest manually maintained spreadsheets from their web API's JSON responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    min_by,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from tarnhouse.functions.logic import is_true
from tarnhouse.functions.text import sanitize_identifier
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.stamps import add_audit_columns
from tarnhouse.sources.documents import read_json_documents, find_malformed_json
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

SHEET_FIELDS = """
    columns array<struct<id string, title string>>,
    rows array<struct<rowNumber int, cells array<struct<columnId string, value string>>>>
"""
CONTROL_SHEET_TITLES = {
    "table_id": "TABLE_ID",
    "key_value": "KEY_VALUE",
    "cvalue": "CVALUE",
    "remark": "Comment",
    "active_flg": "ACTIVE_FLG",
}


def parse_sheet_rows(files: DataFrame, column_titles: Mapping[str, str]) -> DataFrame:
    """Return one row per file and row number, with a string column for each ``column: title`` entry.

    Each cell's column title is resolved within its own document, which avoids a join.
    """
    sheets = read_json_documents(files, SHEET_FIELDS).withColumn(
        "columns",
        transform(
            "columns",
            lambda column: column.withField("title", sanitize_identifier(column.title)),
        ),
    )
    rows = sheets.select(
        "file_path", "columns", posexplode("rows").alias("row_place", "row")
    )
    cells = rows.select("*", posexplode("row.cells").alias("cell_place", "cell"))
    cells_with_titles = cells.select(
        "file_path",
        col("row.rowNumber").alias("row_no"),
        struct("row_place", "cell_place").alias("place"),
        trim("cell.value").alias("value"),
        explode(
            F.filter("columns", lambda column: column.id == col("cell.columnId")).title
        ).alias("title"),
    )
    has_value = col("value").isNotNull()
    first_values = (
        min_by("value", when(has_value & (col("title") == title), col("place"))).alias(
            name
        )
        for name, title in column_titles.items()
    )
    return cells_with_titles.groupBy("file_path", "row_no").agg(*first_values)


@job
def sheet_json_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten spreadsheet JSON into a table with one row per sheet row and record malformed files."""
    files = Inputs(spark, input_dir).landing("sheet_json")
    warehouse = Warehouse(spark, output_dir)
    warehouse.table("bronze_sheets_unreadable").overwrite(find_malformed_json(files))
    rows = parse_sheet_rows(files, CONTROL_SHEET_TITLES).withColumn(
        "active_flg", is_true(col("active_flg") == "true")
    )
    return drop_internal(
        warehouse.table("bronze_sheets").overwrite(
            add_audit_columns(rows), unique="file_path, row_no"
        )
    )
