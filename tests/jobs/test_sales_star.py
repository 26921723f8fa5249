from datetime import date
from decimal import Decimal
from itertools import groupby

from pyspark.sql.functions import broadcast, lit

from tarnhouse.jobs.sales.star import build_sales_fact, build_sales_report
from tarnhouse.operators.staging import stage
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.inputs import Inputs
from tests.support import assert_rows, count_shuffled_values, write_raw

ROW_DEFAULTS = {
    "source_system": "ERP1",
    "warehouse": "W",
    "amount": Decimal(1),
    "spot_rate": Decimal(1),
}


def write_sales_fact(spark, warehouse, base_dir):
    order_lines = [
        {"line_id": line_id, "item_code": ("A", "B", None)[line_id % 3]}
        for line_id in range(30)
    ]
    raw_dir = write_raw(
        base_dir,
        "order_extracts",
        order_lines,
        invoice_date=date(2024, 1, 5),
        **ROW_DEFAULTS
    )
    return warehouse.table("fact", MONTH, gather=False).overwrite(
        build_sales_fact(Inputs(spark, raw_dir)["order_extracts"])
    )


def test_fact_rows_are_clustered_by_item_key(spark, warehouse, tmp_path):
    item_keys = (
        write_sales_fact(spark, warehouse, tmp_path).select("item_key").collect()
    )
    assert [len(list(group)) for _, group in groupby(item_keys)] == [10] * 3


def test_large_product_dimension_join_does_not_shuffle_warehouse_key(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = write_sales_fact(spark, warehouse, tmp_path)
    products_df = stage(
        add_audit_columns(
            fact_df.filter("item_key != '0'")
            .select("item_key", lit("Own").alias("brand"))
            .distinct()
        )
    )
    warehouses_df = stage(
        add_audit_columns(
            fact_df.select("warehouse_key", lit("LE1").alias("legal_entity")).distinct()
        )
    )
    report_df = build_sales_report(fact_df, products_df, broadcast(warehouses_df), 1)
    shuffle_counts = count_shuffled_values(report_df)
    assert shuffle_counts["item_key"] and "warehouse_key" not in shuffle_counts
    assert_rows(
        report_df.select("legal_entity", "brand", "order_lines"),
        [("LE1", "Own", 20), ("LE1", "Unknown", 10)],
    )
