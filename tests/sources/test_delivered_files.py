"""Tests for loading CSV files from external systems. All test data is synthetic."""

import pytest

from tarnhouse.plans.commands import delete_missing_keys, load_csv_table, load_files
from tarnhouse.sources.files import read_external_files
from tarnhouse.tables.catalog_table import CatalogTable
from tests.support import assert_rows


@pytest.fixture
def csv_file(tmp_path_factory):
    def write_csv(*lines: str, end: str = "\n") -> str:
        file = tmp_path_factory.mktemp("csv") / "batch.csv"
        file.write_bytes("".join(line + end for line in lines).encode())
        return str(file.parent)

    return write_csv


def test_line_endings_do_not_affect_values_and_null_column_keeps_stored_type(
    spark, warehouse, csv_file
):
    for batch in (
        csv_file("id,qty,name", "1,5,ann", "2,6,", end="\r\n"),
        csv_file("name,id,qty,new", "007,3,,1.5"),
    ):
        load_files(spark, batch, warehouse.root, "people", "csv", keys=["id"])
    stored_df = warehouse.table("people").read().select("id", "qty", "name", "new")
    assert_rows(
        stored_df, [(1, 5, "ann", None), (2, 6, None, None), (3, None, "007", 1.5)]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_files(
            spark,
            csv_file("id,qty", "4,many"),
            warehouse.root,
            "people",
            "csv",
            keys=["id"],
        )


def test_large_file_is_split_into_multiple_partitions(spark, settings, csv_file):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    df = read_external_files(
        spark, csv_file("id", *map(str, range(50_000)), end="\r\n"), "csv"
    )
    max_partition_id, total = (
        df.selectExpr("spark_partition_id() task", "id")
        .selectExpr("max(task)", "sum(id)")
        .first()
    )
    assert max_partition_id > 10 and total == sum(range(50_000))


def test_delete_missing_keys_is_scoped_to_source(spark, warehouse, csv_file):
    load_files(
        spark,
        csv_file("source,id", "a,1", "a,2", "b,2"),
        warehouse.root,
        "t",
        "csv",
        keys=["source", "id"],
    )
    keys_path = csv_file("id,note", "1,x")
    delete_missing_keys(
        spark,
        keys_path,
        warehouse.root,
        "t",
        "csv",
        keys=["id"],
        source={"source": "a"},
    )
    assert_rows(
        warehouse.table("t").read().filter("_deleted").select("source", "id"),
        [("a", 2)],
    )
    assert warehouse.table("t").last_noted("rows_deleted") == 1


def test_catalog_table_supports_overwrite_append_and_reregistration(spark, csv_file):
    load_csv_table(spark, csv_file("old", "gone"), "csv_parts", "append")
    load_csv_table(
        spark, csv_file("Part No.,qty", "1,5", end="\r\n"), "csv_parts", "overwrite"
    )
    # Simulate a new session, which starts with an empty catalog when there is no metastore.
    spark.sql("DROP TABLE csv_parts")
    load_csv_table(
        spark, csv_file("qty,Part No.", ",5000000000"), "csv_parts", "append"
    )
    assert_rows(
        spark.sql("SELECT PartNo, qty FROM csv_parts"), [(1, 5), (5_000_000_000, None)]
    )
    assert CatalogTable(spark, "csv_parts").read().dtypes == [
        ("PartNo", "bigint"),
        ("qty", "bigint"),
    ]
