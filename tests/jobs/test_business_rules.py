"""Check business rules against hand-computed results to catch errors shared by a job and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tarnhouse.jobs.calls.dimensions import call_queue_geography
from tarnhouse.jobs.orders.order_types import order_type_dimension
from tarnhouse.jobs.orders.shipping import on_time_shipping
from tarnhouse.jobs.planning.plan_reports import cheapest_vendors, planned_order_summary
from tarnhouse.jobs.pos.mart import global_pos_mart
from tarnhouse.jobs.shop.traffic import top_traffic_sources
from tests.support import assert_rows, write_raw


def order_lines(raw_dir, rows, **common_fields) -> str:
    defaults = {
        "extract_no": 1,
        "order_id": 1,
        "source_system": "ERP1",
        "updated_at": datetime(2024, 6, 1),
    }
    return write_raw(
        raw_dir,
        "order_extracts",
        [row | {"line_id": n} for n, row in enumerate(rows)],
        **defaults,
        **common_fields
    )


def supply_plan(raw_dir, rows, **common_fields) -> str:
    rows_with_ids = [row | {"plan_order_id": n} for n, row in enumerate(rows)]
    return write_raw(
        raw_dir,
        "supply_orders",
        rows_with_ids,
        exported_at=datetime(2024, 6, 1),
        item_code="I",
        **common_fields
    )


def write_control_list(raw_dir, table_id: str, entries: dict[str, str]) -> str:
    rows = [
        {"row_no": n, "key_value": key, "cvalue": value}
        for n, (key, value) in enumerate(entries.items())
    ]
    return write_raw(raw_dir, "control_rows", rows, table_id=table_id, active_flg=True)


def test_order_types_use_first_whole_word_match_with_amount_fallback(spark, tmp_path):
    expected = [
        ("Normal Order", 5, "Sale"),
        ("Standard Pharma", 5, "Sale"),
        ("Money back", -5, "Refund"),
        ("Gift", 0, "No charge"),
        ("rma-receipt", 5, "Goods back"),
        ("RMA loan_unit", 5, "Loan"),
    ]
    raw_dir = order_lines(
        tmp_path,
        [
            {"order_type": name, "amount": Decimal(amount)}
            for name, amount, _ in expected
        ],
    )
    order_types_df = order_type_dimension(
        spark, raw_dir, rules={"Loan unit": "Loan", "RMA": "Goods back"}
    )
    assert_rows(
        order_types_df.filter("order_type_key <> '0'").select("order_type", "category"),
        [row[::2] for row in expected],
    )


def test_queue_geography_matches_whole_keywords_from_control_table(spark, tmp_path):
    write_control_list(
        tmp_path, "QUEUE_REGION", {"_WEST_": "W", "CHAD": "S", "New Zealand": "E"}
    )
    expected = [
        ("Q_WEST_1", "N/A", "W"),
        ("Q_WEST_NEW_ZEALAND", "NEW ZEALAND", "E"),
        ("NEW ZEALAND/CHAD", "CHAD", "S"),
        ("Q_CHADWICK", "N/A", "N/A"),
        ("HEAD OFFICE", "CHAD", "S"),
    ]
    calls = [
        {"sid": name, "queue_id": name, "queue_name": name.lower()}
        for name, *_ in expected
    ]
    raw_dir = write_raw(tmp_path, "call_records", calls, record_type="CSR")
    geography_df = call_queue_geography(
        spark, raw_dir, overrides={"HEAD OFFICE": "chad"}
    )
    assert_rows(geography_df.select("queue_name", "country", "region"), expected)


def test_on_time_shipping_excludes_returns_and_reports_piece_counts(spark, tmp_path):
    write_raw(tmp_path, "control_rows", [])
    write_raw(
        tmp_path,
        "product_master",
        [{"item_code": "I", "uom_rates": [{"uom": "BX", "pieces": 10}]}],
    )
    delivery_dates = {2: date(2024, 3, 9), 3: date(2024, 3, 13), -7: date(2024, 3, 9)}
    rows = [
        {"quantity": boxes, "deliveries": [{"delivery_date": day}]}
        for boxes, day in delivery_dates.items()
    ]
    raw_dir = order_lines(
        tmp_path, rows, item_code="I", uom="BX", request_date=date(2024, 3, 10)
    )
    metric_columns = (
        "line_count",
        "on_time",
        "within_2_days",
        "within_5_days",
        "pieces",
        "on_time_pieces",
    )
    assert_rows(
        on_time_shipping(spark, raw_dir).select(*metric_columns),
        [(2, 1, 1, 2, 50.0, 20.0)],
    )


def test_planned_order_summary_includes_all_orders_with_same_route_and_date(
    spark, tmp_path
):
    orders = [{"resource_id": "A", "quantity": 1}, {"resource_id": "B", "quantity": 2}]
    raw_dir = supply_plan(tmp_path, orders, order_kind="PLANNED", ship_date="20240701")
    assert_rows(
        planned_order_summary(spark, raw_dir).select("resource_id", "quantity"),
        [("A", 1), ("B", 2)],
    )


def test_cheapest_vendors_includes_ties(spark, tmp_path):
    orders = [
        {"source_location": vendor, "unit_price": Decimal(price)}
        for vendor, price in zip("ABC", (2, 2, 5))
    ]
    raw_dir = supply_plan(
        tmp_path, orders, order_kind="PURCHASE", uom="PC", quantity=10
    )
    cheapest_df = cheapest_vendors(spark, raw_dir).select(
        "vendor", "vendor_count", "possible_saving_usd"
    )
    assert_rows(cheapest_df, [("A", 3, 30), ("B", 3, 30)])


def test_territory_rules_apply_per_sales_organisation(spark, tmp_path):
    for table in ("pos_claims", "product_master"):
        write_raw(tmp_path, table, [])
    write_control_list(tmp_path, "TERRITORY_DEFAULT", {"FOOD": "first"})
    rules = [
        (2, "ZIP", "100", None, "area"),
        (2, "ZIP", "100", "FOOD", "market"),
        (2, "PRODUCT", "special", None, "product"),
        (2, "CUSTOMER", "key account", None, "customer"),
        (3, "ZIP", "100", None, "third"),
        (3, "ZIP", "100", None, "listed later"),
    ]
    columns = ("organisation", "rule_kind", "match_value", "vertical", "territory")
    rule_rows = [dict(zip(columns, rule), row_no=n) for n, rule in enumerate(rules)]
    write_raw(tmp_path, "org_master", rule_rows, row_kind="TERRITORY")
    territories_by_sale = {
        ("key account", "special", "10001", "FOOD"): ("first", "customer", "third"),
        ("other", "special", "20001", "FOOD"): ("first", "product", "unknown"),
        ("other", "plain", " 10001", "FOOD"): ("first", "market", "third"),
        ("other", "plain", "10001", "EMS"): ("unknown", "area", "third"),
    }
    columns = ("distributor", "item_code", "postal_code", "vertical")
    entries = [
        dict(zip(columns, sale), entry_id=n)
        for n, sale in enumerate(territories_by_sale)
    ]
    mart_df = global_pos_mart(
        spark, write_raw(tmp_path, "pos_entries", entries, entry_kind="ADJUSTMENT")
    )
    assert_rows(
        mart_df.select("first_territory", "second_territory", "third_territory"),
        territories_by_sale.values(),
    )


def test_large_revenue_is_preserved_and_overflow_raises(spark, tmp_path):
    def rank_traffic_sources(revenue: float):
        raw_dir = write_raw(
            tmp_path,
            "web_events",
            [{"ecommerce": {"purchase_revenue_in_usd": revenue}}],
        )
        return top_traffic_sources(spark, raw_dir).collect()

    assert_rows(rank_traffic_sources(1e16), [(1, None, 1e16, 1e16)])
    with pytest.raises(Exception, match="too large"):
        rank_traffic_sources(1e30)
