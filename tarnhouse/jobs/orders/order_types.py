"""Order type dimension, mapping ERP-specific order types to common categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, to_date

from tarnhouse.functions.logic import case_when
from tarnhouse.functions.text import classify, build_whole_word_regex
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal, reorder_columns
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.stamps import add_audit_columns, with_unknown_member
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

ORDER_TYPE_KEYS = EntityKeys("order_type_key", "order_type", source="source_system")
SALE = "Sale"
REFUND = "Refund"
NO_CHARGE = "No charge"


def classify_order_types(extracts: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each source system's order types with their category and ``is_sale`` flag.

    The first entry in ``rules`` whose phrase appears in the type name as whole words sets the category. Otherwise,
    the most common sign of the line amounts decides: positive (sale), negative (refund) or zero (no charge).
    """
    amount = col("amount")
    sale_count, refund_count, no_charge_count = (
        count_if(condition) for condition in (amount > 0, amount < 0, amount == 0)
    )
    category_by_amount = case_when(
        [
            (sale_count >= greatest(refund_count, no_charge_count), SALE),
            (refund_count >= no_charge_count, REFUND),
        ],
        NO_CHARGE,
    )
    category_by_name = classify(
        "order_type",
        {
            build_whole_word_regex(phrase): category
            for phrase, category in rules.items()
        },
    )
    order_types = extracts.groupBy("source_system", "order_type").agg(
        to_date(F.max("ordered_at")).alias("last_used"),
        coalesce(category_by_name, category_by_amount).alias("category"),
    )
    return ORDER_TYPE_KEYS.attach(
        order_types.withColumn("is_sale", col("category") == SALE)
    )


@job
def order_type_dimension(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify the order types of all source systems into common categories that reports use to identify sales.

    ``rules`` maps phrases to categories, in order of precedence, to override the amount-based classification.
    """
    order_types = with_unknown_member(
        add_audit_columns(
            classify_order_types(
                Inputs(spark, input_dir)["order_extracts"], rules or {}
            )
        )
    )
    table = Warehouse(spark, output_dir).table("silver_order_types")
    return drop_internal(table.upsert(reorder_columns(order_types), "order_type_key"))
