import json
from collections import Counter
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, input_file_name
from pyspark.sql.pandas.types import from_arrow_schema

from tarnhouse.jobs.planning.interface import planning_interface_export
from tarnhouse.plans.catalog import discover_jobs, get_reference_sql
from tests.rough_tables import write_empty_tables
from tests.support import assert_rows, query_tables, write_raw

# Maps (record set, record type) to the standalone job whose full result it contains.
FEEDS = {
    ("current", "ITEM_UNITS"): "uom_conversion_table",
    ("current", "LOCATION"): "location_master",
    ("current", "SOURCING"): "sourcing_cascade",
    ("current", "PRODUCT_STRUCTURE"): "product_structure_feed",
    ("current", "CHANGED_SERIES"): "item_change_feed",
    ("current", "NEW_SERIES"): "successor_forecast_keys",
    ("current", "OPEN_ORDER"): "supply_documents_feed",
    ("current", "OPENING_STOCK"): "opening_inventory",
    ("history", "DEMAND"): "demand_history_feed",
    ("history", "SHIPPED_DEMAND"): "demand_history_feed",
    ("history", "INVOICED_DEMAND"): "demand_history_feed",
}
# Date expressions for record types that aggregate demand by a date other than request_date.
DEMAND_DATES = {
    "SHIPPED_DEMAND": "list_max([delivery.delivery_date FOR delivery IN deliveries])",
    "INVOICED_DEMAND": "invoice_date",
}


def test_exported_feeds_round_trip_and_match_control_totals(
    spark, rough_tables, warehouse
):
    export_df = planning_interface_export(spark, str(rough_tables), warehouse.root)
    for (record_set, record_type), job in FEEDS.items():
        sql = get_reference_sql(discover_jobs()[job]).replace(
            "request_date", DEMAND_DATES.get(record_type, "request_date")
        )
        expected = query_tables(rough_tables, sql)
        assert len(expected) > 0
        key, payload = (
            from_json(json_column, from_arrow_schema(expected.schema))
            for json_column in ("record_id", "payload")
        )
        records_df = export_df.where(
            f"record_set = '{record_set}' AND record_type = '{record_type}'"
        )
        columns = (
            coalesce(key[name], payload[name]).alias(name)
            for name in expected.column_names
        )
        assert_rows(records_df.select(*columns), expected)
    record_counts = Counter(dict(export_df.groupBy("record_set").count().collect()))
    assert (
        record_counts["change"]
        == record_counts["archive"]
        == record_counts["current"] + record_counts["history"]
    )
    totals_df = warehouse.table("interface_planning_totals").read()
    assert (
        totals_df.agg(F.sum("records")).first()[0]
        == record_counts.total() - record_counts["archive"]
    )


def test_export_of_single_small_file_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_empty_tables(tmp_path)
    sites = [{"warehouse": f"DC{number}", "status": "Active"} for number in range(200)]
    write_raw(
        tmp_path,
        "product_master",
        [{"item_code": f"I{number}", "sites": sites} for number in range(10)],
    )
    planning_interface_export(spark, str(tmp_path), warehouse.root)
    archive_df = warehouse.table("interface_planning_archive").read()
    rows_per_file = [
        row_count
        for _, row_count in archive_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) > 2000 and max(rows_per_file) < 500


def test_changes_are_computed_against_previous_export_date(spark, warehouse, tmp_path):
    write_empty_tables(tmp_path)

    def run_export(day: int, **brands: str | None):
        write_raw(
            tmp_path,
            "product_master",
            [{"item_code": item, "brand": brand} for item, brand in brands.items()],
        )
        export_df = planning_interface_export(
            spark, str(tmp_path), warehouse.root, date(2024, 6, day)
        )
        return export_df.where("record_type = 'ITEM'").collect()

    run_export(11, same="A", cleared="B", dropped="C")
    run_export(12, mistake="X")
    records = run_export(12, same="A", cleared=None, new="D")
    changes = {
        row.item_code: (row.action, json.loads(row.payload))
        for row in records
        if row.record_set == "change"
    }
    assert changes == {
        "cleared": ("update", {}),
        "dropped": ("delete", {"brand": "C"}),
        "new": ("add", {"brand": "D"}),
    }
    assert Counter(
        row.sent_on.day for row in records if row.record_set == "archive"
    ) == {11: 3, 12: 3}
