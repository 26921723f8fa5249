"""Round-trip tests for file and JDBC exports."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from tarnhouse.sources import files
from tarnhouse.sources.delimited import split_fixed_width, format_fixed_width
from tarnhouse.sources.jdbc import CONF_PREFIX, Database
from tests.support import assert_rows, get_final_plan

SCHEMA = "text string, part int, amount decimal(10,2), day date, time timestamp_ntz"
TEXTS = [
    None,
    "",
    " padded ",
    '"',
    '""',
    'a"b,c|d',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "null",
    "#1",
    "𝄞é",
]
OTHER_VALUES = (
    Decimal("-1.50"),
    date(1899, 12, 31),
    datetime(2024, 1, 1, microsecond=1),
)
ROWS = [(text, index % 2, *OTHER_VALUES) for index, text in enumerate(TEXTS)]
FORMATS = {
    "csv": files.delimited(compression="gzip"),
    "pipes": files.delimited("|", header=False),
    "json": files.json_per_line("gzip"),
    "parquet": files.parquet("zstd"),
}


@pytest.mark.parametrize("partition_by", [(), "part"])
@pytest.mark.parametrize("name", FORMATS)
def test_round_trip_preserves_values(frame, tmp_path, name, partition_by):
    assert_rows(
        FORMATS[name].export(
            frame(SCHEMA, *ROWS), str(tmp_path / "out"), partition_by=partition_by
        ),
        ROWS,
    )


def test_write_modes_and_file_count(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.range(30)
    parquet = files.parquet()
    parquet.write(df, path, files=3)
    assert len(list((tmp_path / "out").glob("*.snappy.parquet"))) == 3
    assert [
        parquet.export(df, path, mode).count()
        for mode in ("append", "ignore", "overwrite")
    ] == [60, 60, 30]
    with pytest.raises(AnalysisException, match="already exists"):
        parquet.write(df, path)
    with pytest.raises(ValueError, match="write mode"):
        parquet.write(df, path, "merge")


@pytest.mark.parametrize("name", ["csv", "json", "xml"])
def test_types_are_inferred_without_a_schema(spark, frame, tmp_path, name):
    rows = [(1, "A & B", 1.5)]
    file_format = files.get_file_format(name)
    file_format.write(frame("a int, b string, c double", *rows), str(tmp_path / "out"))
    assert_rows(file_format.read(spark, str(tmp_path / "out")), rows)


def test_fixed_width_values_are_padded_but_never_truncated(frame, tmp_path):
    df = frame("id int, region string", (1, "nörth"), (22, None))
    widths = {"id": 3, "region": 5}
    lines_df = files.text_lines().export(
        df.select(format_fixed_width(widths).alias("value")), str(tmp_path / "out")
    )
    assert_rows(lines_df, [("  1nörth",), (" 22     ",)])
    assert_rows(
        split_fixed_width(lines_df, "value", widths), [("1", "nörth"), ("22", None)]
    )
    with pytest.raises(
        SparkRuntimeException,
        match="id must be one line of up to 1 characters, unlike: 22",
    ):
        df.select(format_fixed_width({"id": 1})).collect()


def test_read_parquet_folder_merges_schemas_and_prunes_partitions(
    spark, frame, tmp_path
):
    path = str(tmp_path / "out")
    for df in (
        frame("a int, p string", (1, "x"), (2, "y")),
        frame("a int, b int, p string", (3, 4, "z")),
    ):
        files.parquet().write(df, path, "append", partition_by="p")
    filtered_df = files.read_parquet_folder(spark, path, p=["x", "z"])
    assert_rows(filtered_df, [(1, None, "x"), (3, 4, "z")])
    assert "PartitionFilters: [p#" in get_final_plan(filtered_df)


def test_partitioned_jdbc_read_covers_all_keys_and_pushes_down_filters(spark, frame):
    database = Database.from_session(spark)
    schema = "id bigint, text string, amount decimal(10,2)"
    rows = [
        (key, text, Decimal("0.10"))
        for key, text in zip([None, -5, *range(9), 10**12], TEXTS, strict=True)
    ]
    database.write(frame(schema), "lines", "overwrite")
    assert database.read_in_ranges(spark, "lines", "id").isEmpty()
    database.write(frame(schema, *rows, (1, "free", Decimal(0))), "lines")
    filtered_df = database.read_in_ranges(spark, "lines", "id", ranges=4).filter(
        col("amount") > 0
    )
    assert_rows(filtered_df, rows)
    plan = get_final_plan(filtered_df)
    assert "numPartitions=4" in plan and "*GreaterThan(amount" in plan


def test_database_is_configured_from_session_conf(spark):
    session = spark.newSession()
    for name, value in {
        "url": "jdbc:example://host/db",
        "user": "loader",
        "quote": "`",
    }.items():
        session.conf.set(CONF_PREFIX + name, value)
    assert Database.from_session(session) == Database(
        "jdbc:example://host/db", {"user": "loader"}, "`"
    )
