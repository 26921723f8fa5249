"""Tests for table writes with too many keys to broadcast."""

import pytest
from pyspark.sql.functions import expr, lit

from tarnhouse.operators import joins
from tarnhouse.operators.stamps import DELETED, add_audit_columns
from tarnhouse.tables.metrics import upsert_with_metrics
from tarnhouse.tables.versions import VersionedFolder
from tests.support import assert_rows, count_shuffled_values

pytestmark = pytest.mark.usefixtures("many_keys")

ROWS = 10_000


@pytest.fixture
def lines(spark):
    """Return a DataFrame factory for id ranges. The stored rows fill two files, each with multiple label blocks."""

    def build(ids: range, note: str):
        df = spark.range(ids.start, ids.stop, ids.step, numPartitions=1)
        return add_audit_columns(
            df.withColumns(
                {"part": expr("if(id % 2 = 0, 'a b', null)"), "note": lit(note)}
            )
        )

    return build


@pytest.fixture
def table(warehouse, lines):
    table = warehouse.table("t", partition_by="part", gather=False)
    table.overwrite(lines(range(ROWS), "old"))
    return table


@pytest.mark.parametrize("labels_fit", [True, False])
def test_existing_rows_are_updated_soft_deleted_or_retained_by_key(
    table, lines, monkeypatch, labels_fit
):
    if not labels_fit:
        monkeypatch.setattr("tarnhouse.tables.labels.MAX_BROADCAST_BYTES", -1)
    upsert_ids = range(0, ROWS + 50, 7)
    snapshot_ids = range(0, ROWS, 3)
    upsert_with_metrics(table, lines(upsert_ids, "new"), "id")
    model = {key: ("old", False) for key in range(ROWS)} | {
        key: ("new", False) for key in upsert_ids
    }
    assert (table.last_noted("rows_inserted"), table.last_noted("rows_updated")) == (
        7,
        len(upsert_ids) - 7,
    )

    table.delete_missing(
        lines(range(2 * ROWS), "").filter("id % 5 > 0").select("id"), soft=True
    )
    model = {key: (note, key % 5 == 0) for key, (note, _) in model.items()}
    assert table.last_noted("rows_deleted") == sum(
        deleted for _, deleted in model.values()
    )
    assert_rows(
        table.read().select("id", "note", DELETED),
        [(key, *state) for key, state in model.items()],
    )

    table.upsert(lines(snapshot_ids, "last"), "id", missing="flag")
    expected = [
        (key, "last", False) if key in snapshot_ids else (key, note, True)
        for key, (note, _) in model.items()
    ]
    assert_rows(table.read().select("id", "note", DELETED), expected)


def test_rewritten_rows_are_not_shuffled(table, lines, monkeypatch):
    original_write = VersionedFolder.write
    shuffle_flags = []

    def spy_write(folder, df, partition_by, gather):
        shuffle_flags.append(gather or "note" in count_shuffled_values(df))
        return original_write(folder, df, partition_by, gather)

    monkeypatch.setattr(VersionedFolder, "write", spy_write)
    table.upsert(lines(range(0, ROWS, 7), "new"), "id")
    table.delete_missing(lines(range(10, ROWS), "").select("id"), soft=True)
    assert shuffle_flags == [False] * 3


def test_null_keys_match_and_inserts_do_not_rewrite_existing_files(warehouse, frame):
    table = warehouse.table("t")
    schema = "id int, note string"
    original_files = set(
        table.append(frame(schema, (None, "same"), (1, "old"))).inputFiles()
    )
    upsert_with_metrics(table, frame(schema, (2, "new")), "id")
    assert table.last_noted("rows_inserted") == 1 and original_files < set(
        table.read().inputFiles()
    )
    upsert_with_metrics(table, frame(schema, (None, "same")), "id")
    assert table.last_noted("rows_unchanged") == 1
    assert_rows(table.read(), [(None, "same"), (1, "old"), (2, "new")])


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1])
def test_only_exact_duplicates_are_dropped(frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (None, None),
        (None, None),
        (None, "a"),
    ]
    assert_rows(
        joins.drop_duplicate_rows(frame("id int, note string", *rows), "id"), set(rows)
    )
