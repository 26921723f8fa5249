"""Tests for schema migration, compaction, archiving and control tables."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tarnhouse.errors import SchemaError
from tarnhouse.tables import alter, compaction
from tarnhouse.tables.archive import Archive
from tarnhouse.tables.key_map import KeyMap, rekey, repair_unknown_keys
from tarnhouse.tables.metrics import (
    METRIC_NAMES,
    collect_write_metrics,
    upsert_with_metrics,
)
from tarnhouse.tables.versions import VersionedFolder
from tests.support import assert_rows, interrupted, to_sorted_rows


def test_migrating_clone_is_idempotent_and_leaves_original_unchanged(warehouse, frame):
    original = warehouse.table("original")
    rows = [(1, " 07 ", None, 0), (2, "XL", "", 0)]
    original.overwrite(frame("id int, size string, color string, junk int", *rows))
    clone = alter.clone_table(original, warehouse.table("clone"))
    migration = [
        alter.add_column("state", "string", "new", after="id"),
        alter.backfill("color", "none"),
        alter.rename_column("size", "size_no"),
        alter.retype_column("size_no", "int"),
        alter.drop_columns("junk"),
    ]
    assert [alter.alter_table(clone, migration, "size_no") for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows(clone.read(), [(1, "new", 7, "none"), (2, "new", None, "")])
    assert clone.current().files.partition_by == ("size_no",)
    assert_rows(original.read(), rows)
    with pytest.raises(SchemaError, match="exactly one"):
        alter.alter_table(clone, [alter.rename_column("id", "color")])


@pytest.fixture
def fragmented(spark, warehouse):
    """Create a table with three files in partition 0 and one file in partition 1."""
    table = warehouse.table("t", partition_by="part")
    for part in (0, 0, 0, 1):
        table.append(spark.range(1000).withColumn("part", lit(part)).coalesce(1))
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(fragmented):
    rows = to_sorted_rows(fragmented.read())
    single_file_folder = fragmented.current().files.folders[-1]
    with interrupted(VersionedFolder, "publish"):
        compaction.compact(fragmented)
    assert_rows(compaction.files_per_partition(fragmented), [(0, 3), (1, 1)])
    assert [compaction.compact(fragmented) for _ in range(2)] == [1, 0]
    assert_rows(compaction.files_per_partition(fragmented), [(0, 1), (1, 1)])
    assert single_file_folder in fragmented.current().files.folders
    assert_rows(fragmented.read(), rows)


def test_large_partitions_are_compacted_to_several_files(fragmented, tmp_path):
    partition_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("part=0/*.parquet")
    )
    compaction.compact(fragmented, target_bytes=partition_bytes // 2 + 1)
    assert_rows(compaction.files_per_partition(fragmented), [(0, 2), (1, 1)])


def test_superseded_files_are_deleted_after_retention_only_by_the_run_that_wrote_them(
    fragmented, warehouse
):
    compaction.compact(fragmented)
    zero_retention = timedelta(0)
    assert compaction.remove_superseded(fragmented) == []
    assert len(compaction.remove_superseded(warehouse.table("t"), zero_retention)) == 3
    assert fragmented.read(3).count() == 4000
    assert compaction.remove_superseded(fragmented, zero_retention) == []
    assert compaction.expired_folders(fragmented, zero_retention) == []
    assert fragmented.read().count() == 4000


def test_orphan_files_from_failed_write_expire(spark, fragmented):
    with interrupted(VersionedFolder, "publish"):
        fragmented.append(spark.range(1).withColumn("part", lit(0)))
    assert compaction.expired_folders(fragmented) == []
    (orphan_folder,) = compaction.expired_folders(fragmented, timedelta(0))
    assert not any(
        folder.startswith(orphan_folder)
        for folder in fragmented.current().files.folders
    )


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("month", [(1, 3, date(2024, 5, 1)), (2, 20, date(2024, 5, 1))]),
        (
            "day",
            [
                (1, 3, date(2024, 5, 3)),
                (2, 3, date(2024, 5, 3)),
                (2, 20, date(2024, 5, 20)),
            ],
        ),
    ],
)
def test_archive_keeps_latest_snapshot_per_key_and_period(
    warehouse, frame, grain, expected
):
    archive = Archive(warehouse, "t", "id", grain)
    archive.add(frame("id int, seen int", (1, 3), (2, 3)), date(2024, 5, 3))
    archive.add(frame("id int, seen int", (2, 20)), date(2024, 5, 20))
    assert_rows(archive.table.read(), expected)


def test_surrogate_keys_stay_stable_and_unique_after_crash(warehouse, frame):
    schema = "id int, system string"
    KeyMap(warehouse, "map").extend(
        frame(schema, (9, "A"), (9, "A"), (None, "A")), "id", "system"
    )
    batch_df = frame(schema, (9, "A"), (1, "A"), (9, "B"))
    with interrupted(VersionedFolder, "publish"):
        KeyMap(warehouse, "map").extend(batch_df, "id", "system")
    KeyMap(warehouse, "map").extend(batch_df, "id", "system")
    df = KeyMap(warehouse, "map").attach(
        batch_df.union(frame(schema, (5, "A"), (None, "A"))), "id", "system", "key"
    )
    assert_rows(
        df,
        [
            (9, "A", "a-1"),
            (1, "A", "a-2"),
            (9, "B", "b-1"),
            (5, "A", "0"),
            (None, "A", "0"),
        ],
    )


def test_repair_updates_only_unknown_keys_and_rekey_updates_all(warehouse, frame):
    fact_table = warehouse.table("facts")
    dim_df = frame("id int, a_key string", (1, "one"), (2, "two"))
    fact_table.overwrite(
        frame(
            "line int, id int, a_key string",
            (10, 1, "stale"),
            (20, 2, "0"),
            (30, 3, "0"),
        )
    )
    repair_unknown_keys(fact_table, "line", dim_df, "id", "a_key")
    assert_rows(fact_table.read(), [(10, 1, "stale"), (20, 2, "two"), (30, 3, "0")])
    rekey(fact_table, dim_df, "id", "a_key")
    assert_rows(fact_table.read(), [(10, 1, "one"), (20, 2, "two"), (30, 3, "0")])


@pytest.mark.usefixtures("far_from_utc")
def test_watermarks_advance_per_source_and_can_be_reset(warehouse, frame):
    watermarks = warehouse.watermarks("t")
    schema = "system string, at timestamp_ntz"
    for target, day in (("t", 10), ("t", 5), ("other", 20)):
        loaded_df = frame(schema, ("A", datetime(2024, 1, day)))
        warehouse.watermarks(target).advance(loaded_df, col("system"), "at", lit(day))
    rows = [
        ("A", datetime(2024, 1, 7, 23)),
        ("A", datetime(2024, 1, 8)),
        ("B", datetime(2020, 1, 1)),
    ]
    assert_rows(
        watermarks.changed_since(
            frame(schema, *rows), "system", "at", look_back_days=2
        ),
        rows[1:],
    )
    assert watermarks.last_sequence() == 10
    watermarks.reset("A")
    assert_rows(watermarks.changed_since(frame(schema, *rows), "system", "at"), rows)
    assert warehouse.watermarks("other").last_sequence() == 20


def test_write_metrics_collection_is_idempotent(warehouse, frame):
    table = warehouse.table("t")
    schema = "id int, tags array<string>, batch int"
    table.append(frame(schema, (1, None, 1), (2, None, 1), (3, ["a"], 1)))
    upsert_with_metrics(
        table,
        frame(schema, (1, None, 2), (2, [], 2), (4, [], 2)),
        "id",
        ignore="batch",
        raw_rows=5,
    )
    for _ in range(2):
        metrics_df = collect_write_metrics([table], warehouse.table("metrics"))
    assert_rows(
        metrics_df.select("operation", *METRIC_NAMES),
        [("append", *[None] * 6), ("upsert", 5, 3, 1, 1, 1, 4)],
    )
