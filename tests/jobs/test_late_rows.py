"""Test incremental loads with late-arriving rows, interrupted runs and partial reloads."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse.jobs.bronze.extracts import bronze_order_merge
from tarnhouse.jobs.bronze.key_lists import key_list_soft_delete
from tarnhouse.jobs.inventory.facts import STOCK, inventory_fact
from tarnhouse.jobs.products.dimension import PRODUCTS
from tarnhouse.jobs.sales.star import SalesStarSchema, sales_star_refresh
from tarnhouse.plans.catalog import get_reference_sql
from tarnhouse.plans.daily import lakehouse_daily_run
from tarnhouse.tables.table import Table
from tests.support import (
    assert_rows,
    data_folder,
    get_final_plan,
    interrupted,
    query_tables,
    read_raw,
    write_raw,
)

RAW_DIR = data_folder("sf0.001")
ROW_DEFAULTS = {
    "source_system": "ERP1",
    "order_id": 1,
    "updated_at": datetime(2024, 6, 1),
}


@pytest.mark.parametrize("late_extract", [3, 4])
def test_late_extract_merges_without_data_loss_or_stale_versions(
    spark, warehouse, tmp_path, late_extract
):
    rows = read_raw(RAW_DIR, "order_extracts")
    on_time_rows = [
        row
        for row in rows
        if (row["source_system"], row["extract_no"]) != ("ERP2", late_extract)
    ]
    bronze_order_merge(
        spark, write_raw(tmp_path, "order_extracts", on_time_rows), warehouse.root
    )
    assert_rows(
        bronze_order_merge(spark, str(RAW_DIR), warehouse.root),
        query_tables(RAW_DIR, get_reference_sql(bronze_order_merge)),
    )
    versions = warehouse.table("bronze_order_lines").storage.all_versions()[1:]
    assert [version.details["delivery"] for version in versions] == [1, 2, 3, 4, 4]


def test_daily_run_reads_only_new_extract(spark, warehouse, tmp_path):
    write_raw(tmp_path, "account_extracts", [])
    rows = [
        {"extract_no": 1, "line_id": 1},
        {"extract_no": 1, "line_id": 2},
        {"extract_no": 2, "line_id": 3},
    ]
    for day, available_rows in ((11, rows[:2]), (12, rows)):
        raw_dir = write_raw(tmp_path, "order_extracts", available_rows, **ROW_DEFAULTS)
        lakehouse_daily_run(spark, raw_dir, warehouse.root, date(2024, 6, day))
    assert warehouse.table("bronze_orders").last_noted("rows") == 1
    assert warehouse.table("silver_orders").read().count() == 3


def test_star_refresh_rebuilds_only_affected_months_after_interruption_and_late_rows(
    spark, warehouse, tmp_path
):
    def run_refresh(*lines: tuple[int, int, int], brand: str | None = "Old"):
        rows = [
            {
                "extract_no": extract_no,
                "line_id": line_id,
                "invoice_date": date(2024, month, 5),
            }
            for extract_no, line_id, month in lines
        ]
        write_raw(
            tmp_path,
            "order_extracts",
            rows,
            item_code="I",
            amount=Decimal(1),
            spot_rate=Decimal(8),
            **ROW_DEFAULTS
        )
        write_raw(
            tmp_path,
            "product_master",
            [{"item_code": "I", "brand": brand}] if brand else [],
        )
        gold_df = sales_star_refresh(spark, str(tmp_path), warehouse.root)
        return gold_df.selectExpr(
            "month(invoice_month)", "brand", "double(amount_usd)", "refreshed_in"
        )

    for table in ("org_master", "control_rows"):
        write_raw(tmp_path, table, [])
    star = SalesStarSchema(warehouse)
    lines = [(1, 1, 1), (1, 2, 2)]
    run_refresh(*lines)
    (january_partition,) = [
        folder for folder in star.gold.current().files.folders if "2024-01" in folder
    ]

    lines.append((2, 2, 3))
    with interrupted(Table, "replace_where"):
        run_refresh(*lines)
    assert (
        "load_no"
        in get_final_plan(star.unread())
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )
    assert_rows(
        run_refresh(*lines, (1, 3, 3)), [(1, "Old", 0.13, 2), (3, "Old", 0.26, 2)]
    )
    assert (
        january_partition
        in star.gold.storage.version(star.gold.current().number - 1).files.folders
    )

    assert_rows(
        run_refresh(*lines, (1, 3, 3), brand=None).select("brand"), [("Unknown",)] * 2
    )
    product_counts_df = (
        warehouse.table(PRODUCTS).read().groupBy("item_code", "_deleted").count()
    )
    assert_rows(product_counts_df, [("I", True, 3), ("Unknown", False, 1)])


def test_key_lists_soft_delete_each_line_once_and_record_metrics(
    spark, warehouse, tmp_path
):
    write_raw(
        tmp_path,
        "order_extracts",
        [{"line_id": line_id} for line_id in (1, 2, 3)],
        extract_no=1,
        **ROW_DEFAULTS
    )
    keys = [
        {"extract_no": extract_no, "line_id": line_id}
        for extract_no, line_ids in {2: (1, 2), 3: (1, 3, 9)}.items()
        for line_id in line_ids
    ]
    raw_dir = write_raw(
        tmp_path,
        "order_supplements",
        keys,
        row_id=1,
        row_kind="LINE_KEY",
        source_system="ERP1",
    )
    lines_df = key_list_soft_delete(spark, raw_dir, warehouse.root)
    assert_rows(lines_df.select("line_id", "deleted_in"), [(1, None), (2, 3), (3, 2)])
    load_timestamps = dict(
        warehouse.table("bronze_listed_order_lines")
        .read()
        .select("line_id", "_loaded_at")
        .collect()
    )
    assert load_timestamps[1] < load_timestamps[3] < load_timestamps[2]
    metrics_df = (
        warehouse.table("write_metrics")
        .read()
        .filter("rows_inserted > 0 OR rows_deleted > 0")
    )
    assert_rows(
        metrics_df.select("batch", "rows_inserted", "rows_deleted"),
        [(1, 3, None), (2, None, 1), (3, None, 1)],
    )
    (alert,) = warehouse.table("alerts").read().collect()
    assert alert.message == "The source has 3 keys, but only 1 rows are live."


def test_stock_snapshot_reload_preserves_other_snapshot_files(
    spark, warehouse, tmp_path
):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    files_per_run = []
    write_raw(tmp_path, "product_master", [])
    for lot, snapshot in (("old", None), ("new", february)):
        lots = [
            {"snapshot_date": day, "lot_number": lot} for day in (january, february)
        ]
        raw_dir = write_raw(
            tmp_path,
            "inventory_lots",
            lots,
            source_system="ERP1",
            item_code="I",
            warehouse="W",
        )
        stock_df = inventory_fact(spark, raw_dir, warehouse.root, snapshot=snapshot)
        files_per_run.append(set(warehouse.table(STOCK).read().inputFiles()))
    assert_rows(
        stock_df.select("snapshot_date", "lot_number"),
        [(january, "old"), (february, "new")],
    )
    assert len(files_per_run[0] & files_per_run[1]) == 1
