"""Pass/fail data quality checks. With ``fail`` set, a job writes its results, then raises if any check failed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from tarnhouse.functions.numbers import total
from tarnhouse.jobs import DEFAULT_RUN_DATE, job
from tarnhouse.jobs.accounts.conform import get_latest_extract_numbers
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.quality import (
    Check,
    check_referential_integrity,
    deleted_share,
    fresh,
    never,
    counts_reconcile,
    require_passed,
    run_checks,
)
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse

# SQL predicates that match invalid order lines.
ORDER_RULES = {
    "invoice_before_order": "invoice_date < to_date(ordered_at)",
    "request_before_order": "request_date < to_date(ordered_at)",
    "closed_without_invoice": "upper(status) = 'CLOSED' AND invoice_date IS NULL",
    "rate_not_positive": "spot_rate IS NULL OR spot_rate <= 0",
}
HEALTH_CHECKS = (
    "not_empty",
    "key_not_null",
    "key_unique",
    "deleted_share",
    "row_count",
)


def _store_check_results(
    warehouse: Warehouse, table_name: str, results: DataFrame, fail: bool
) -> DataFrame:
    stored_results = warehouse.table(table_name).overwrite(results)
    if fail:
        require_passed(stored_results)
    return stored_results


@job
def referential_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fail: bool = False,
) -> DataFrame:
    """Count the order, stock and supply rows whose account or item is missing from the master data."""
    inputs = Inputs(spark, input_dir)
    references = {
        "order_account": (
            inputs["order_extracts"],
            inputs["account_extracts"],
            ACCOUNT_KEY,
        ),
        "order_item": (inputs["order_extracts"], inputs.products, "item_code"),
        "inventory_item": (inputs["inventory_lots"], inputs.products, "item_code"),
        "supply_item": (inputs["supply_orders"], inputs.products, "item_code"),
    }
    return _store_check_results(
        Warehouse(spark, output_dir),
        "quality_references",
        check_referential_integrity(references),
        fail,
    )


def check_account_health(
    extracts: DataFrame, check_names: Sequence[str] = HEALTH_CHECKS
) -> DataFrame:
    """Validate each source's latest account extract, including the share of earlier accounts missing from it."""
    account_counts = (
        lookup(extracts, get_latest_extract_numbers(extracts), "source_system")
        .groupBy(*ACCOUNT_KEY)
        .agg(count_if(col("extract_no") == col("last_extract")).alias("rows"))
    )
    has_id = col("account_id").isNotNull()
    row_count = total("rows")
    non_null_count = total("rows", has_id)
    known_count = count_if(has_id)
    active_count = count_if(has_id & (col("rows") > 0))
    checks = [
        Check("not_empty", row_count, row_count > 0),
        Check("key_not_null", row_count - non_null_count, row_count == non_null_count),
        Check(
            "key_unique", non_null_count - active_count, non_null_count == active_count
        ),
        deleted_share(known_count - active_count, known_count),
        Check("row_count", active_count, counts_reconcile(row_count, active_count)),
    ]
    if unknown_checks := set(check_names) - set(HEALTH_CHECKS):
        raise ValueError(
            f"The health checks are {HEALTH_CHECKS}, not {sorted(unknown_checks)}."
        )
    return run_checks(
        account_counts,
        [check for check in checks if check.name in check_names],
        per="source_system",
    )


@job
def table_health_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checks: Sequence[str] = HEALTH_CHECKS,
    fail: bool = False,
) -> DataFrame:
    """Check before loading that each source's account extract is non-empty and complete, with unique non-null keys."""
    results = check_account_health(Inputs(spark, input_dir)["account_extracts"], checks)
    return _store_check_results(
        Warehouse(spark, output_dir), "quality_account_health", results, fail
    )


@job
def business_rule_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Mapping[str, str] = ORDER_RULES,
    fail: bool = False,
) -> DataFrame:
    """Count business rule violations in each source's order lines and check source freshness."""
    checks = [never(name, expr(violation)) for name, violation in rules.items()]
    checks.append(fresh("stale_source", "updated_at", run_date))
    results = run_checks(
        Inputs(spark, input_dir).order_lines, checks, per="source_system"
    )
    rule_results = results.withColumnsRenamed(
        {"check_name": "rule_name", "observed": "violations"}
    )
    return _store_check_results(
        Warehouse(spark, output_dir), "quality_order_rules", rule_results, fail
    )
