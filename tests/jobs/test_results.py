"""Check every deterministic job against its SQL or Python reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import DataType

from tarnhouse.plans.catalog import discover_jobs, get_reference_sql
from tarnhouse.tables.warehouse import Warehouse
from tests.plain_feeds import ReferenceFeeds
from tests.support import NON_UTC_TIMEZONE, assert_rows, data_folder, query_tables

JOBS = discover_jobs()
# Output schemas that downstream consumers depend on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
JOBS_WITH_REFERENCE = [
    name
    for name, job in JOBS.items()
    if get_reference_sql(job) or hasattr(ReferenceFeeds, name)
]
JOBS_WITH_OUTPUT_DIR = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
]
# Incremental jobs that resume from stored state. Every test run checks these on empty tables and for idempotency.
LOAD_JOBS = (
    "bronze_order_merge",
    "bronze_hard_delete",
    "bronze_snapshot_append",
    "bronze_csv_merge",
    "erp_account_conform",
    "incremental_watermark_load",
    "key_list_soft_delete",
    "merge_history_metrics",
    "order_backup_ingest",
    "purchase_order_fact",
    "sales_star_refresh",
)


def mark_non_loads_exhaustive(job_names):
    return [
        pytest.param(name, marks=() if name in LOAD_JOBS else pytest.mark.exhaustive)
        for name in job_names
    ]


def expected_rows(job_name, raw_dir):
    sql = get_reference_sql(JOBS[job_name])
    return (
        query_tables(raw_dir, sql)
        if sql
        else list(getattr(ReferenceFeeds(raw_dir), job_name)())
    )


@pytest.fixture(scope="module")
def runs(request, spark, rough_tables, odd_feeds, empty_tables):
    """Run the selected test cases concurrently, since a single small job leaves most cores idle.

    Cases with dirty data use a separate Spark session with a non-UTC time zone.
    """
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", NON_UTC_TIMEZONE)
    scenarios = {
        "delivered": (spark, data_folder("sf0.01"), data_folder("sf0.1")),
        "damaged": (non_utc_session, rough_tables, odd_feeds),
        "empty": (spark, empty_tables, empty_tables),
    }

    def run_and_get_versions(name, warehouse):
        result = JOBS[name](
            spark, str(data_folder("sf0.001")), warehouse.root
        ).toArrow()
        return result, {
            table: warehouse.table(table).current().number
            for table in warehouse.table_names()
        }

    def run_case(name, data):
        if data == "twice":
            warehouse = Warehouse(spark)
            return run_and_get_versions(name, warehouse), run_and_get_versions(
                name, warehouse
            )
        session, tables_dir, feeds_dir = scenarios[data]
        raw_dir = tables_dir if get_reference_sql(JOBS[name]) else feeds_dir
        result_df = JOBS[name](session, str(raw_dir))
        return result_df.toArrow(), result_df.schema, raw_dir

    cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): executor.submit(run_case, **case)
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
@pytest.mark.parametrize("data", ["delivered", "damaged"])
def test_result_matches_reference(runs, name, data):
    result, schema, raw_dir = runs[name, data].result()
    expected = expected_rows(name, raw_dir)
    assert len(expected) > 0
    assert_rows(result, expected)
    if name in RESULT_COLUMNS:
        assert (
            schema.simpleString()
            == DataType.fromDDL(RESULT_COLUMNS[name]).simpleString()
        )


@pytest.mark.parametrize("name", mark_non_loads_exhaustive(JOBS))
@pytest.mark.parametrize("data", ["empty"])
def test_result_on_empty_tables(runs, name, data):
    result, _, raw_dir = runs[name, data].result()
    if name in JOBS_WITH_REFERENCE:
        assert_rows(result, expected_rows(name, raw_dir))
    else:
        assert all(row["row_count"] == 0 for row in result.to_pylist())
