import random

import pytest
from pyspark.sql.functions import col, lit

from tarnhouse.errors import ConcurrentWriteError, DuplicateKeyError, SchemaError
from tarnhouse.folders import Folder
from tarnhouse.operators import joins
from tarnhouse.operators.stamps import (
    DELETED,
    LOADED_AT,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.tables.alter import alter_table
from tarnhouse.tables.table import make_metrics_audit
from tarnhouse.tables.versions import VersionedFolder
from tests.support import assert_rows, interrupted, to_sorted_rows

SCHEMA = "source string, id int, value string"


def folders(table) -> set[str]:
    return set(table.current().files.folders)


@pytest.mark.parametrize(
    ("partition_by", "broadcast_bytes"),
    [((), 10**6), ("source", 10**6), ("value", 10**6), ("source, value", -1)],
)
def test_successive_upserts_match_reference_model(
    warehouse, frame, monkeypatch, partition_by, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("tarnhouse.tables.table._FEW_PARTITIONS", 1)
    table, rng, model = warehouse.table("t", partition_by), random.Random(6), {}
    for missing in ("keep", "keep", "flag", "delete", "flag"):
        sources = rng.sample(["a", "b", None], 2)
        batch = {
            (rng.choice(sources), rng.choice([None, *range(6)])): rng.choice("xy")
            for _ in range(8)
        }
        batch_df = add_audit_columns(
            frame(SCHEMA, *((*key, value) for key, value in batch.items()))
        )
        table.upsert(batch_df, "id", missing=missing, within="source")
        for key in [
            key
            for key in model
            if missing != "keep" and key[0] in {source for source, _ in batch}
        ]:
            value, _ = model.pop(key)
            if missing == "flag":
                model[key] = (value, True)
        model |= {key: (value, False) for key, value in batch.items()}
        assert_rows(
            table.read().drop(LOADED_AT),
            [(*key, *state) for key, state in model.items()],
        )


def test_only_partitions_with_changed_rows_are_rewritten(warehouse, frame):
    table = warehouse.table("t", partition_by="source")
    table.overwrite(
        frame(SCHEMA, ("a", 1, "old"), ("a", 2, "stays"), ("b", 3, "stays"))
    )
    original_folders = folders(table)
    table.upsert(frame(SCHEMA, ("c", 1, "moved")), "id")
    assert_rows(table.read(), [("c", 1, "moved"), ("a", 2, "stays"), ("b", 3, "stays")])
    assert [
        folder.rpartition("/")[2] for folder in original_folders & folders(table)
    ] == ["source=b"]


def test_any_string_can_be_a_partition_value(warehouse, frame):
    sources = [
        None,
        "",
        " ",
        "null",
        "007",
        "a/b",
        "a=b",
        "50% +",
        "*[x]{y}?",
        "..",
        "_hidden",
        "é\n\0",
        "long" * 500,
    ]
    table = warehouse.table("t", partition_by="source")
    table.overwrite(
        frame(SCHEMA, *((source, n, "old") for source in sources for n in (1, 2)))
    )
    table.delete_where(col("id") == 2)
    table.replace_partitions(frame(SCHEMA, ("", 1, "new")))
    assert_rows(
        table.read(),
        [(source, 1, "new" if source == "" else "old") for source in sources],
    )


def test_duplicate_keys_are_rejected_and_leave_no_files(warehouse, frame, tmp_path):
    with pytest.raises(DuplicateKeyError, match="'copies': 2"):
        warehouse.table("t").upsert(
            frame(SCHEMA, ("a", None, "x"), ("a", None, "y")), "id"
        )
    assert not warehouse.table("t").exists()
    assert not list(tmp_path.rglob("*.parquet"))


def test_schema_evolution_allows_new_and_missing_columns_but_not_type_changes(
    warehouse, frame
):
    table = warehouse.table("t")
    table.append(frame("id int, old string", (1, "x"), (2, "y")))
    table.upsert(frame("added int, id int", (7, 2)), "id")
    assert_rows(table.read(), [(1, "x", None), (2, None, 7)])
    with pytest.raises(SchemaError, match="stores id:int"):
        table.append(frame("id bigint", (3,)))


def test_create_rejects_untyped_columns_unknown_partition_columns_and_invalid_names(
    warehouse, frame
):
    with pytest.raises(SchemaError, match="no type"):
        warehouse.table("t").create(frame(SCHEMA).withColumn("void", lit(None)).schema)
    with pytest.raises(SchemaError, match="partition columns"):
        warehouse.table("t", partition_by="month").create(frame(SCHEMA).schema)
    with pytest.raises(ValueError, match="Names are"):
        warehouse.table("../t")


def test_insert_only_columns_are_preserved_on_update(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame(SCHEMA, ("a", 1, None)))
    table.upsert(
        frame(SCHEMA, ("b", 1, "second"), ("b", 2, "second")), "id", insert_only="value"
    )
    assert_rows(table.read(), [("b", 1, None), ("b", 2, "second")])


def test_delete_missing_preserves_unknown_member_and_soft_delete_is_idempotent(
    warehouse, frame
):
    table = warehouse.table("t")
    keys_df = frame("a_key string", ("kept",), ("kept",))
    table.overwrite(
        with_unknown_member(
            add_audit_columns(frame("a_key string", ("kept",), ("gone",)))
        )
    )
    for _ in range(2):
        table.delete_missing(keys_df, soft=True)
    assert table.current().number == 1
    rows_by_key = {row.a_key: row for row in table.read().collect()}
    assert {key: row[DELETED] for key, row in rows_by_key.items()} == {
        "0": False,
        "kept": False,
        "gone": True,
    }
    assert rows_by_key["gone"][LOADED_AT] > rows_by_key["kept"][LOADED_AT]
    table.delete_missing(keys_df, soft=False)
    table.upsert(
        add_audit_columns(frame("a_key string", ("new",))), "a_key", missing="delete"
    )
    assert_rows(table.read(2).select("a_key"), [("0",), ("kept",)])
    assert_rows(table.read().select("a_key"), [("0",), ("new",)])


def test_replace_by_partition_predicate_and_group(warehouse, frame):
    table = warehouse.table("t", partition_by="source")
    table.overwrite(
        frame(SCHEMA, ("a", 1, "x"), ("b", 2, "x"), ("b", None, "y"), ("c", 1, "z"))
    )
    table.replace_partitions(frame(SCHEMA, ("a", 0, "new a")))
    table.replace_where(frame(SCHEMA, ("b", 3, "new b")), col("id") >= 2)
    table.replace_groups(frame(SCHEMA, ("d", 8, "z"), ("d", 8, "z")), "value")
    assert_rows(
        table.read(),
        [
            ("a", 0, "new a"),
            ("b", 3, "new b"),
            ("b", None, "y"),
            ("d", 8, "z"),
            ("d", 8, "z"),
        ],
    )


def test_earlier_versions_and_their_metrics_stay_readable(warehouse, frame):
    table = warehouse.table("t")
    first_version_df = table.overwrite(
        frame("id int", (1,)), audit=make_metrics_audit(delivery=7)
    )
    table.overwrite(frame(SCHEMA, ("a", 2, "x")), partition_by="source")
    reopened = warehouse.table("t")
    assert (
        to_sorted_rows(first_version_df) == to_sorted_rows(reopened.read(0)) == [(1,)]
    )
    assert_rows(
        reopened.history().select("version", "operation"),
        [(0, "overwrite"), (1, "overwrite")],
    )
    assert (reopened.last_noted("delivery"), reopened.last_noted("other")) == (7, None)
    with pytest.raises(LookupError, match="no version 2"):
        reopened.read(2)


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(warehouse, frame):
    table = warehouse.table("t")
    updates_df = frame(SCHEMA, ("a", 1, "new"))
    table.overwrite(frame(SCHEMA, ("a", 1, "old"), ("a", 2, "old")))
    with interrupted(VersionedFolder, "publish"):
        table.upsert(updates_df, "id")
    assert_rows(warehouse.table("t").read(), [("a", 1, "old"), ("a", 2, "old")])
    warehouse.table("t").upsert(updates_df, "id")
    assert_rows(table.read(), [("a", 1, "new"), ("a", 2, "old")])


def test_second_concurrent_commit_is_rejected(warehouse, frame):
    def append_concurrently(written_df):
        warehouse.table("t").append(frame("id int", (2,)))

    with pytest.raises(ConcurrentWriteError):
        warehouse.table("t").append(frame("id int", (1,)), audit=append_concurrently)
    assert_rows(warehouse.table("t").read(), [(2,)])


def test_rewrite_does_not_lose_concurrent_write(warehouse, frame):
    def alter_with_conflict(df):
        warehouse.table("t").append(frame("id int", (2,)))
        return df.withColumn("more", lit(0))

    warehouse.table("t").append(frame("id int", (1,)))
    with pytest.raises(ConcurrentWriteError):
        alter_table(warehouse.table("t"), [alter_with_conflict])
    assert_rows(warehouse.table("t").read(), [(1,), (2,)])


def test_writes_in_a_transaction_commit_atomically(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame("id int", (1,)))
    with pytest.raises(DuplicateKeyError), table.as_one_change("rebuild"):
        table.overwrite(frame("id int", (2,)))
        table.upsert(frame("id int", (3,), (3,)), "id")
    with table.as_one_change("rebuild"):
        table.overwrite(frame("id int", (4,)), audit=make_metrics_audit(delivery=1))
        table.append(frame("id int", (5,)))
        assert_rows(warehouse.table("t").read(), [(1,)])
    assert_rows(warehouse.table("t").read(), [(4,), (5,)])
    assert (table.current().number, table.last_noted("delivery")) == (1, 1)


def test_alert_is_retried_after_write_conflict(warehouse, monkeypatch):
    original_publish = VersionedFolder.publish

    def publish_with_conflict(*args):
        monkeypatch.undo()
        warehouse.alert("quick", "came later")
        original_publish(*args)

    monkeypatch.setattr(VersionedFolder, "publish", publish_with_conflict)
    warehouse.alert("slow", "came first")
    assert_rows(
        warehouse.table("alerts").read().select("subject"), [("quick",), ("slow",)]
    )


def test_folder_removes_only_paths_it_reserved(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    reserved_name = folder.reserve("own-")
    (tmp_path / reserved_name).mkdir()
    for name in ("", "theirs", f"{reserved_name}/../theirs"):
        with pytest.raises(PermissionError):
            folder.remove(name)
    folder.remove(reserved_name)
    assert folder.glob("*") == ["theirs"]
