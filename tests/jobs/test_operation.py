"""Test operational job behaviour: failure recovery, partial reloads, reports, alerts and secondary output tables."""

import math
from collections import Counter
from datetime import date, datetime
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tarnhouse.jobs.accounts import conform
from tarnhouse.jobs.accounts.vendors import vendor_dimension
from tarnhouse.jobs.bronze import (
    demand_exports,
    extracts,
    product_feeds,
    sensors,
    vendors,
)
from tarnhouse.jobs.maintenance.tables import CORE_TABLES, table_inventory_report
from tarnhouse.jobs.manufacturing.production import production_kpis
from tarnhouse.jobs.orders import lines, shipping
from tarnhouse.jobs.planning.demand import demand_history_feed
from tarnhouse.jobs.pos.claims import pos_claim_conform
from tarnhouse.jobs.quality.reports import SAMPLE_KEYS, duplicate_key_report
from tarnhouse.jobs.shop.orders import order_backup_split
from tarnhouse.plans.catalog import get_reference_sql
from tarnhouse.plans.commands import reset_watermark
from tarnhouse.tables.file_ledger import FileLedger
from tarnhouse.tables.table import Table
from tarnhouse.tables.versions import VersionedFolder
from tarnhouse.tables.watermarks import Watermarks
from tests.plain_feeds import ReferenceFeeds, grouped
from tests.support import (
    assert_rows,
    data_folder,
    interrupted,
    make_landing_files,
    get_latest_order_lines,
    query_tables,
    read_raw,
    to_sorted_rows,
    write_raw,
)

RAW_DIR = str(data_folder("sf0.001"))


def test_interrupted_order_merge_resumes_from_failed_extract(spark, warehouse):
    with interrupted(VersionedFolder, "publish", at_call=4):
        extracts.bronze_order_merge(spark, RAW_DIR, warehouse.root)
    merged_df = extracts.bronze_order_merge(spark, RAW_DIR, warehouse.root)
    assert_rows(
        merged_df, query_tables(RAW_DIR, get_reference_sql(extracts.bronze_order_merge))
    )
    loads = [
        version.details
        for version in warehouse.table("bronze_order_lines").storage.all_versions()[1:]
    ]
    rows_by_extract = grouped(
        read_raw(RAW_DIR, "order_extracts"), itemgetter("extract_no")
    )
    expected_watermarks = sorted(
        (extract_no, str(max(row["updated_at"] for row in rows)))
        for extract_no, rows in rows_by_extract.items()
    )
    assert [
        (load["delivery"], load["watermark"]) for load in loads
    ] == expected_watermarks
    with pytest.raises(ValueError, match="would lose"):
        extracts.bronze_order_merge(spark, RAW_DIR, mode="overwrite")


def test_interruption_before_watermark_advance_loses_no_rows(spark, warehouse):
    job = lines.incremental_watermark_load
    with interrupted(Watermarks, "advance", at_call=3):
        job(spark, RAW_DIR, warehouse.root)
    assert_rows(
        job(spark, RAW_DIR, warehouse.root),
        query_tables(RAW_DIR, get_reference_sql(job)),
    )


def test_watermark_reset_recovers_late_arriving_row(spark, warehouse, tmp_path):
    on_time_row = {"line_id": 1, "extract_no": 1, "updated_at": datetime(2024, 6, 1)}
    late_row = {"line_id": 2, "extract_no": 2, "updated_at": datetime(2024, 1, 1)}
    raw_dir = write_raw(
        tmp_path,
        "order_extracts",
        [on_time_row, late_row],
        source_system="ERP1",
        order_id=1,
    )
    assert_rows(
        lines.incremental_watermark_load(spark, raw_dir, warehouse.root).select(
            "line_id"
        ),
        [(1,)],
    )
    assert reset_watermark(spark, warehouse.root, "silver_order_changes").isEmpty()
    assert_rows(
        lines.incremental_watermark_load(spark, raw_dir, warehouse.root).select(
            "line_id"
        ),
        [(1,), (2,)],
    )


def accounts(raw_dir, *rows: tuple[str, int, int, str]) -> str:
    columns = ("source_system", "extract_no", "account_id", "account_name")
    return write_raw(
        raw_dir,
        "account_extracts",
        [dict(zip(columns, row), row_id=n) for n, row in enumerate(rows)],
    )


def test_incremental_account_load_reads_only_new_extracts(spark, warehouse, tmp_path):
    initial_rows = [("ERP1", 1, 1, "One"), ("ERP1", 1, 2, "Two")]
    conform.erp_account_conform(
        spark, accounts(tmp_path, *initial_rows), warehouse.root, incremental=True
    )
    raw_dir = accounts(
        tmp_path,
        ("ERP1", 1, 9, "Never read"),
        ("ERP1", 2, 1, "Loses"),
        ("ERP1", 2, 1, "Renamed"),
    )
    result_df = conform.erp_account_conform(
        spark, raw_dir, warehouse.root, incremental=True
    )
    assert_rows(
        result_df.select("account_name", "deleted"),
        [("Renamed", False), ("Two", True), ("unknown", False)],
    )
    assert_rows(warehouse.table("silver_erp1_accounts_duplicates").read(), [(2, 1, 2)])
    assert warehouse.watermarks("silver_erp1_accounts").last_sequence() == 2


def test_reloading_or_retiring_account_source_preserves_other_sources(
    spark, warehouse, tmp_path
):
    write_raw(tmp_path, "control_rows", [])
    for name, sources in (("old", ()), ("new", ["A"])):
        raw_dir = accounts(tmp_path, *((source, 1, 1, name) for source in "ABC"))
        conform.account_source_union(spark, raw_dir, warehouse.root, sources)
    conform.retire_account_source(spark, warehouse.root, "C")
    stored_df = (
        warehouse.table(conform.ALL_ACCOUNTS)
        .read()
        .select("source_system", "account_name")
    )
    assert_rows(stored_df, [("A", "new"), ("B", "old"), ("DEFAULT", "unknown")])
    assert_rows(
        warehouse.watermarks(conform.ALL_ACCOUNTS).read().select("source"),
        [("A",), ("B",)],
    )


def test_reloading_distributor_preserves_other_distributors(spark, warehouse, tmp_path):
    write_raw(tmp_path, "product_master", [])
    claims = [{"claim_id": 1, "distributor": "A"}, {"claim_id": 2, "distributor": "B"}]
    for quantity, distributors in ((1, ()), (2, ["B"])):
        raw_dir = write_raw(tmp_path, "pos_claims", claims, quantity=quantity)
        stored_df = pos_claim_conform(spark, raw_dir, warehouse.root, distributors)
    assert_rows(stored_df.select("distributor", "quantity"), [("A", 1), ("B", 2)])


@pytest.mark.parametrize(
    ("periods", "sent"),
    [
        ({"START_PERIOD": "202404", "CURRENT_PERIOD": "202405"}, [202404]),
        ({"START_PERIOD": "202404", "CURRENT_PERIOD": "*CURRENT"}, [202404, 202405]),
        ({"START_PERIOD": " 202404"}, []),
    ],
)
def test_unparseable_period_settings_default_to_run_month(
    spark, tmp_path, periods, sent
):
    settings = [
        {"key_value": name, "cvalue": value}
        for name, value in (periods | {"SOURCE_SYSTEM": "A"}).items()
    ]
    validity_fields = {
        "active_flg": True,
        "valid_from": date(2024, 1, 1),
        "valid_to": date(2024, 12, 31),
    }
    write_raw(
        tmp_path,
        "control_rows",
        settings,
        row_no=1,
        table_id="CONTROLS",
        **validity_fields,
    )
    write_raw(
        tmp_path, "product_master", [{"item_code": "I", "item_type": "ACCESSORIES"}]
    )
    order_rows = [
        {"line_id": month, "request_date": date(2024, month, 1)}
        for month in range(3, 7)
    ]
    defaults = {"extract_no": 1, "order_id": 1, "updated_at": datetime(2024, 6, 1)}
    raw_dir = write_raw(
        tmp_path,
        "order_extracts",
        order_rows,
        source_system="A",
        item_code="I",
        booked_flag="Y",
        **defaults,
    )
    assert_rows(demand_history_feed(spark, raw_dir).select("demand_period"), zip(sent))


def test_drop_shipments_are_sent_once_and_only_after_hold_release(
    spark, warehouse, tmp_path
):
    defaults = {
        "extract_no": 1,
        "source_system": "ERP1",
        "channel": "DS",
        "booked_flag": "Y",
    }
    defaults |= {"promise_date": date(2024, 6, 15), "updated_at": datetime(2024, 6, 1)}
    for day, released in ((11, False), (12, True)):
        rows = [
            {"line_id": 1, "order_id": 1},
            {"line_id": 2, "order_id": 2, "holds": [{"released": released}]},
        ]
        raw_dir = write_raw(tmp_path, "order_extracts", rows, **defaults)
        sent_df = shipping.drop_ship_fulfilment(
            spark, raw_dir, warehouse.root, date(2024, 6, day)
        )
    assert_rows(
        sent_df.selectExpr("line_id", "day(sent_on)", "day(fulfil_on)"),
        [(1, 11, 17), (2, 12, 17)],
    )


def test_rejected_vendor_file_raises_one_alert(spark, warehouse, odd_feeds):
    for _ in range(2):
        vendors.bronze_csv_merge(spark, str(odd_feeds), warehouse.root)
    (alert,) = warehouse.table("alerts").read().collect()
    assert "rejected" in alert.message and "V2" in alert.message


def test_only_changed_and_deleted_vendors_propagate_to_silver(
    spark, warehouse, tmp_path
):
    landing_files = make_landing_files(
        "vendor_csv",
        "Vendor No.\nV1\nV2\nV3",
        "Vendor No.\nV1\nV2",
        "Vendor No.,Credit-Limit\nV1,5",
    )
    vendor_dimension(
        spark, write_raw(tmp_path, "landing_files", landing_files[:2]), warehouse.root
    )
    warehouse.table("silver_vendors").delete_where(col("vendor_no") == "V3")
    vendors_df = vendor_dimension(
        spark, write_raw(tmp_path, "landing_files", landing_files), warehouse.root
    )
    expected = [("V1", 5, False), ("V2", None, True), ("Unknown", None, False)]
    assert_rows(vendors_df.select("vendor_no", "credit_limit", "deleted"), expected)


def test_file_ingest_is_idempotent_when_interrupted_before_ledger_update(
    spark, warehouse, odd_feeds
):
    with interrupted(FileLedger, "record"):
        demand_exports.demand_export_ingest(spark, str(odd_feeds), warehouse.root)
    for _ in range(2):
        loaded_df = demand_exports.demand_export_ingest(
            spark, str(odd_feeds), warehouse.root
        )
    assert_rows(loaded_df, ReferenceFeeds(odd_feeds).demand_export_ingest())
    assert warehouse.table("bronze_demand_history").current().number == 2


def test_invalid_files_and_conflicting_rows_are_quarantined(
    spark, warehouse, odd_feeds
):
    for job in (
        sensors.sensor_drift_ingest,
        product_feeds.product_json_ingest,
        product_feeds.product_hub_ingest,
    ):
        job(spark, str(odd_feeds), warehouse.root)
    quarantined_df = Table(spark, warehouse.path("quarantine", "sensor_json")).read()
    assert [row.asDict() for row in quarantined_df.collect()] == ReferenceFeeds(
        odd_feeds
    ).files("sensor_json")[1:2]
    unreadable_df = warehouse.table("bronze_product_information_unreadable").read()
    assert_rows(unreadable_df.select("file_name"), [("product_json_2",)])
    conflicts_df = (
        warehouse.table("product_hub_conflicts")
        .read()
        .select("item", "brand", "origin")
    )
    assert_rows(
        conflicts_df,
        [("A", None, None), ("A", None, "PL01"), ("B", "n/a", None), ("B", None, None)],
    )


def test_stale_plant_data_raises_alert_after_one_week(spark, warehouse, odd_feeds):
    for day, expect_alert in ((9, False), (10, True)):
        production_kpis(spark, str(odd_feeds), warehouse.root, date(2024, 6, day))
        assert warehouse.table("alerts").exists() == expect_alert


def test_order_backup_split_outputs_are_queryable_and_consistent(spark, odd_feeds):
    order_backup_split(spark, str(odd_feeds))
    counts_df = spark.sql(
        "SELECT (SELECT sum(line_count) FROM shop_orders), (SELECT count(*) FROM shop_line_items)"
    )
    assert set(counts_df.first()) == {len(ReferenceFeeds(odd_feeds).backup_lines())}
    sales_reps_df = spark.sql(
        "SELECT DISTINCT sales_rep_ssn, error_ssn_format FROM shop_sales_reps"
    )
    assert_rows(sales_reps_df, [(900000001, True), (None, False)])


def test_duplicate_summary_counts_all_keys_and_limits_sample(
    spark, warehouse, tmp_path
):
    duplicate_key_report(
        spark,
        accounts(tmp_path, *[("A", 1, key, "x") for key in range(60)] * 2),
        warehouse.root,
    )
    summary = warehouse.table("quality_duplicate_accounts_summary").read().first()
    assert (summary.duplicate_rows, summary.duplicate_keys, len(summary.sample)) == (
        120,
        60,
        SAMPLE_KEYS,
    )


def test_order_sample_is_deterministic_proportional_subset_of_latest_lines(
    spark, rough_tables
):
    latest_lines = list(
        map(
            itemgetter("line_id", "source_system", "status", "amount"),
            get_latest_order_lines(rough_tables),
        )
    )
    sample, rerun_sample = (
        to_sorted_rows(lines.order_line_sample(spark, str(rough_tables)))
        for _ in range(2)
    )
    assert sample == rerun_sample and Counter(sample) <= Counter(latest_lines)
    sample_sizes = Counter(row[1] for row in sample)
    for source, source_size in Counter(row[1] for row in latest_lines).items():
        assert (
            abs(sample_sizes[source] - source_size / 10)
            <= 1.5 * math.sqrt(source_size) + 1
        )


def test_table_inventory_matches_parquet_metadata(spark, rough_tables):
    def describe_table(name: str) -> tuple:
        path = rough_tables / f"{name}.parquet"
        columns = pq.read_schema(path).names
        row_count = pq.read_metadata(path).num_rows
        return (
            name,
            row_count,
            len(columns),
            ",".join(columns),
            f"file:{path}",
            path.stat().st_size,
        )

    assert_rows(
        table_inventory_report(spark, str(rough_tables)),
        map(describe_table, CORE_TABLES),
    )
    assert all(map(spark.catalog.tableExists, CORE_TABLES))
