"""Tests for load specs and job lists."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tarnhouse.errors import EmptyBatchError, LateBatchError
from tarnhouse.operators.stamps import DELETED
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.plans.job_list import (
    RUN_LOG,
    RunFailedError,
    TableJob,
    group_by_dependency_level,
    run_job_list,
)
from tarnhouse.plans.load import LoadReport, LoadSpec, load, reconcile_row_counts
from tarnhouse.tables.table import Table
from tests.support import assert_rows

SCHEMA = "source string, id int, batch int"


@pytest.mark.parametrize(
    "declaration",
    [
        {"keys": "id", "mode": "merge"},
        {"mode": "upsert"},
        {"mode": "append", "incremental": True},
        {"keys": "id", "mode": "overwrite", "incremental": True},
        {"keys": "id", "mode": "soft_delete", "incremental": True},
    ],
)
def test_rejects_load_specs_that_would_lose_or_duplicate_rows(declaration):
    with pytest.raises(ValueError, match="orders: "):
        LoadSpec("orders", **declaration)


@pytest.mark.parametrize(
    ("mode", "left_over"),
    [
        ("upsert", [("a", 2, 1, False)]),
        ("soft_delete", [("a", 2, 1, True)]),
        ("hard_delete", []),
        ("overwrite", []),
        ("append", [("a", 1, 1, False), ("a", 2, 1, False)]),
    ],
)
def test_load_modes_are_scoped_to_batch_source(warehouse, frame, mode, left_over):
    spec = LoadSpec("t", "source, id", mode, within="source", watermark="batch")
    load(warehouse, spec, frame(SCHEMA, ("a", 1, 1), ("a", 2, 1), ("b", 1, 1)))
    assert load(warehouse, spec, frame(SCHEMA, ("a", 1, 2))) == LoadReport(
        rows=1, watermark=2
    )
    stored_df = warehouse.table("t").read().select("source", "id", "batch", DELETED)
    assert_rows(stored_df, [("a", 1, 2, False), ("b", 1, 1, False), *left_over])


def test_alerts_when_active_row_count_shortfall_reaches_threshold(
    warehouse, frame, monkeypatch
):
    spec = LoadSpec("t", "id", within="source")
    upsert = Table.upsert

    def upsert_and_delete_row(table, *args, **kwargs):
        result = upsert(table, *args, **kwargs)
        table.delete_where(col("id") == 0)
        return result

    monkeypatch.setattr(Table, "upsert", upsert_and_delete_row)
    for source, size in (("large", 21), ("small", 20)):
        load(warehouse, spec, frame(SCHEMA, *((source, key, 1) for key in range(size))))
    alerts_df = warehouse.table("alerts").read().select("message")
    assert_rows(alerts_df, [("The source has 20 keys, but only 19 rows are live.",)])


def test_reconciliation_alerts_for_each_scope_with_missing_rows(warehouse, frame):
    table = warehouse.table("t")
    loaded_df = frame(SCHEMA, ("whole", 1, 1))
    load(warehouse, LoadSpec("t", "id", within="source"), loaded_df)
    assert not warehouse.table("alerts").exists()
    sources = [None, *(f"s{index}" for index in range(45))]
    reconcile_row_counts(
        warehouse,
        table,
        frame(SCHEMA, *((source, 1, 1) for source in sources)).union(loaded_df),
        "source",
    )
    reconcile_row_counts(warehouse, table, frame("id int", (1,), (2,)))
    expected_alerts = [
        (f"t {source}", "The source has 1 keys, but only 0 rows are live.")
        for source in sources
    ]
    expected_alerts.append(("t", "The source has 2 keys, but only 1 rows are live."))
    assert_rows(
        warehouse.table("alerts").read().select("subject", "message"), expected_alerts
    )


def test_empty_batch_raises_without_deleting_rows(warehouse, frame):
    spec = LoadSpec("t", "id", "hard_delete")
    load(warehouse, spec, frame(SCHEMA, ("a", 1, 1)))
    with pytest.raises(EmptyBatchError):
        load(warehouse, spec, frame(SCHEMA))
    assert warehouse.table("t").read().count() == 1


@pytest.mark.usefixtures("far_from_utc")
def test_deliveries_resume_after_last_loaded_batch(warehouse, frame):
    dst_gap_timestamp = datetime(2024, 9, 29, 2, 30, microsecond=7)
    timestamps = [datetime(2024, 1, 1), dst_gap_timestamp, datetime(2025, 1, 1)]
    raw_df = frame("at timestamp_ntz", *zip([*reversed(timestamps), None]))
    spec = LoadSpec("t", mode="append")
    batches = list(deliveries(raw_df, "at"))
    assert [(batch.value, raw_df.filter(batch.rows).count()) for batch in batches] == [
        (ts, 1) for ts in timestamps
    ]
    load(warehouse, spec, raw_df, **batches[1].notes)
    assert [
        batch.value for batch in deliveries(raw_df, "at", new_to=spec.open(warehouse))
    ] == timestamps[2:]


def test_loads_late_rows_of_archived_batch_unless_they_would_overwrite_newer_data(
    warehouse, frame, caplog
):
    spec = LoadSpec("t", "id", incremental=True)

    def load_new_batches(*rows: tuple[int, int]):
        raw_df = frame("id int, batch int", *rows)
        table = spec.open(warehouse)
        for batch in deliveries(raw_df, "batch", new_to=table):
            load(warehouse, spec, raw_df.filter(batch.rows), table, **batch.notes)
        return table.read().select("id", "batch")

    load_new_batches((1, 9), (2, 9), (3, 9))
    assert load_new_batches((1, 9)).count() == 3 and "lost rows" in caplog.text
    load_new_batches((4, 10))
    assert_rows(
        load_new_batches((4, 9), (5, 9), (4, 10)),
        [(1, 9), (2, 9), (3, 9), (4, 10), (5, 9)],
    )
    before_df = load_new_batches((6, 11))
    with pytest.raises(LateBatchError, match="batch 9.*10"):
        load_new_batches((4, 9), (6, 11))
    assert_rows(load_new_batches(), before_df)


def test_rejects_too_many_batches_for_sequential_loading(spark):
    with pytest.raises(ValueError, match="archive"):
        next(deliveries(spark.range(10_001), "id"))


def table_job(name: str, build=None, *dependencies: str) -> TableJob:
    return TableJob(LoadSpec(name, "id", "overwrite"), build, dependencies)


@pytest.mark.parametrize(
    ("jobs", "complaint"),
    [
        ([table_job("a"), table_job("a")], "more than once"),
        ([table_job("a", None, "b")], "doesn't build"),
        ([table_job("a", None, "b"), table_job("b", None, "a")], "cycle"),
    ],
)
def test_rejects_invalid_job_lists(jobs, complaint):
    with pytest.raises(ValueError, match=complaint):
        group_by_dependency_level(jobs)


def test_failed_run_skips_downstream_jobs_and_resumes_without_rerunning_completed_jobs(
    spark, warehouse
):
    def make_jobs(build_silver) -> list[TableJob]:
        return [
            table_job("gold", lambda silver: silver.filter("id > 0"), "silver"),
            table_job("silver", build_silver, "bronze"),
            table_job("other", lambda bronze: bronze, "bronze"),
            table_job("bronze", lambda: spark.range(3)),
        ]

    def get_outcomes(version: int) -> dict[str, str]:
        log = warehouse.table(RUN_LOG)
        run_df = (
            log.read(version).exceptAll(log.read(version - 1))
            if version
            else log.read(version)
        )
        return dict(run_df.select("table_name", "outcome").collect())

    with pytest.raises(RunFailedError, match="gold.*silver"):
        run_job_list(
            warehouse,
            make_jobs(lambda bronze: bronze.withColumn("id", lit(1))),
            date(2024, 6, 12),
        )
    assert get_outcomes(0) == {
        "bronze": "built",
        "other": "built",
        "silver": "failed",
        "gold": "skipped",
    }
    for day in (12, 13):
        run_job_list(warehouse, make_jobs(lambda bronze: bronze), date(2024, 6, day))
    assert get_outcomes(1) == {
        "bronze": "up to date",
        "other": "up to date",
        "silver": "built",
        "gold": "built",
    }
    assert set(get_outcomes(2).values()) == {"built"}
    assert warehouse.table("gold").read().count() == 2
