"""Tests for sales reports built from warehouse tables."""

from tarnhouse.jobs.sales import reports
from tarnhouse.operators.columns import drop_internal
from tarnhouse.plans.catalog import get_reference_sql
from tarnhouse.plans.daily import lakehouse_daily_run
from tarnhouse.plans.reporting import sales_reports_run
from tests.support import assert_rows, data_folder, query_tables, read_raw, write_raw

RAW_DIR = data_folder("sf0.001")
GOLD_REPORTS = {
    "gold_twelve_month_sales": reports.twelve_month_sales,
    "gold_backorders": reports.backorder_report,
    "gold_order_intake": reports.order_intake,
    "gold_regional_sales": reports.regional_sales_summary,
}


def test_reports_do_not_require_raw_extracts_after_daily_run(
    spark, warehouse, tmp_path
):
    lakehouse_daily_run(spark, str(RAW_DIR), warehouse.root)
    for table in ("order_extracts", "account_extracts"):
        write_raw(tmp_path, table, [])
    for table in ("product_master", "control_rows"):
        write_raw(tmp_path, table, read_raw(RAW_DIR, table))
    metrics = {
        row.report: row[1:]
        for row in sales_reports_run(spark, str(tmp_path), warehouse.root).collect()
    }
    for table, report in GOLD_REPORTS.items():
        assert_rows(
            drop_internal(warehouse.table(table).read()),
            query_tables(RAW_DIR, get_reference_sql(report)),
        )
    expected_sales = query_tables(
        RAW_DIR, get_reference_sql(reports.twelve_month_sales)
    )
    assert metrics["twelve_month_sales"] == (
        len(expected_sales),
        sum(expected_sales["net_usd"].to_pylist()),
    )


def test_reports_return_zero_totals_for_empty_tables(spark, empty_tables):
    assert_rows(
        sales_reports_run(spark, str(empty_tables)),
        [(report.__name__, 0, 0) for report in GOLD_REPORTS.values()],
    )
