"""The general ledger and its payables and receivables subledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last_day,
    lit,
    try_to_date,
    when,
)

from tarnhouse.functions.logic import is_true, label
from tarnhouse.functions.numbers import total
from tarnhouse.jobs import job
from tarnhouse.operators.columns import drop_internal, map_columns, union_by_name
from tarnhouse.operators.joins import drop_null_rows
from tarnhouse.operators.schemas import conform_to_schema
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.session import run_concurrently
from tarnhouse.sources.control import ControlSheet
from tarnhouse.sources.inputs import Inputs
from tarnhouse.tables.warehouse import Warehouse

SEGMENTS = tuple(f"segment{number}" for number in range(1, 7))
# For each output column, the control list that names its source segment column per chart of accounts.
SEGMENT_LISTS = {
    "cost_center": "SEG_COST_CENTER",
    "gl_account": "SEG_ACCOUNT",
    "profit_center": "SEG_PROFIT_CENTER",
}
# Larger amounts are treated as data entry errors and count as 0 in general ledger reports.
MAX_AMOUNT = 1_000_000_000
MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
BALANCE_TYPE = "decimal(26,2)"
TRANSACTION_SCHEMA = {
    "journal_line_id": "bigint",
    "cost_center": "string",
    "gl_account": "string",
    "profit_center": "string",
    "document_amount": "decimal(18,2)",
    "local_amount": "decimal(18,2)",
    "side": "string",
    "period_end": "date",
}
SUBLEDGER_TABLES = {"AP": "silver_payables", "AR": "silver_receivables"}
# Per subledger: the accounting class that holds a document's gross amount, and its sign (1 = debit, -1 = credit).
GROSS_CLASSES = {"AP": ("LIABILITY", -1), "AR": ("RECEIVABLE", 1)}


def filter_posted(ledger_lines: DataFrame) -> DataFrame:
    """Return only posted journal lines."""
    return ledger_lines.filter(col("status") == "P")


def period_end() -> Column:
    """Return the month-end date for a ``period_name`` such as ``Jan-24``, or null for adjustment periods."""
    period_name = col("period_name")
    return when(
        period_name.rlike(rf"^({MONTH_NAMES})-\d\d\z"),
        last_day(try_to_date(period_name, "MMM-yy")),
    )


def with_mapped_segments(lines: DataFrame, control: ControlSheet) -> DataFrame:
    """Add cost centre, account and profit centre from the segment columns configured for each line's chart."""
    lines_with_mapping = control.with_labels(lines, "chart_code", **SEGMENT_LISTS)
    return map_columns(
        lines_with_mapping,
        SEGMENT_LISTS,
        lambda segment: label(segment, {name: col(name) for name in SEGMENTS}),
    )


def sanitize_amount(amount_col: str) -> Column:
    """Return the amount for general ledger reporting, replacing nulls and values above ``MAX_AMOUNT`` with 0."""
    return when(col(amount_col) <= MAX_AMOUNT, col(amount_col)).otherwise(0)


def _entered_balance() -> Column:
    return coalesce("entered_dr", lit(0)) - coalesce("entered_cr", lit(0))


def conform_transactions(ledger_lines: DataFrame, control: ControlSheet) -> DataFrame:
    """Conform posted journal lines, with signed amounts in both document and ledger currency."""
    derived_columns = {
        "document_amount": sanitize_amount("entered_dr")
        - sanitize_amount("entered_cr"),
        "local_amount": sanitize_amount("accounted_dr")
        - sanitize_amount("accounted_cr"),
        "side": when(_entered_balance() < 0, "CREDIT").otherwise("DEBIT"),
        "period_end": period_end(),
    }
    return conform_to_schema(
        with_mapped_segments(filter_posted(ledger_lines), control).withColumns(
            derived_columns
        ),
        TRANSACTION_SCHEMA,
    )


@job
def ledger_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert posted journal lines from all charts of accounts into one conformed table, partitioned by period."""
    inputs = Inputs(spark, input_dir)
    lines = add_audit_columns(
        conform_transactions(inputs["ledger_lines"], inputs.control),
        month_of="period_end",
    )
    table = Warehouse(spark, output_dir).table(
        "silver_ledger_transactions", partition_by=MONTH
    )
    return drop_internal(table.upsert(lines, "journal_line_id"))


def aggregate_period_balances(
    ledger_lines: DataFrame, control: ControlSheet
) -> DataFrame:
    """Aggregate posted lines by chart, account and period, in ledger currency."""
    debit = F.sum(sanitize_amount("accounted_dr"))
    credit = F.sum(sanitize_amount("accounted_cr"))
    return (
        with_mapped_segments(filter_posted(ledger_lines), control)
        .groupBy("chart_code", "gl_account", "period_name")
        .agg(
            debit.cast(BALANCE_TYPE).alias("debit"),
            credit.cast(BALANCE_TYPE).alias("credit"),
            (debit - credit).cast(BALANCE_TYPE).alias("net"),
            count("*").alias("line_count"),
            count_distinct("journal_id").alias("journal_count"),
        )
    )


@job
def ledger_period_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each ledger account's debits, credits and net movement per period."""
    inputs = Inputs(spark, input_dir)
    table = Warehouse(spark, output_dir).table("gold_ledger_balances")
    return table.overwrite(
        aggregate_period_balances(inputs["ledger_lines"], inputs.control)
    )


def documents(ledger_lines: DataFrame, subledger: str) -> DataFrame:
    """Aggregate a subledger's posted lines into documents, signed so that standard invoices are positive."""
    gross_class, sign = GROSS_CLASSES[subledger]
    is_gross, is_tax = (
        is_true(col("accounting_class") == name) for name in (gross_class, "TAX")
    )
    amount = _entered_balance() * sign
    lines = drop_null_rows(
        filter_posted(ledger_lines).filter(col("subledger") == subledger), "document_no"
    )
    return lines.groupBy("subledger", "chart_code", "document_no", "currency").agg(
        total(amount, is_gross).cast(BALANCE_TYPE).alias("gross_amount"),
        total(-amount, is_tax).cast(BALANCE_TYPE).alias("tax_amount"),
        total(-amount, ~is_gross & ~is_tax).cast(BALANCE_TYPE).alias("net_amount"),
        (total(amount) == 0).alias("balanced"),
        count("*").alias("line_count"),
    )


@job
def subledger_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payable and receivable documents with net, tax and gross amounts, flagging unbalanced ones."""
    lines = Inputs(spark, input_dir)["ledger_lines"]
    warehouse = Warehouse(spark, output_dir)

    def upsert_documents(subledger: str) -> DataFrame:
        table = warehouse.table(SUBLEDGER_TABLES[subledger])
        return table.upsert(
            add_audit_columns(documents(lines, subledger)),
            "chart_code, document_no, currency",
        )

    return drop_internal(
        union_by_name(run_concurrently(spark, upsert_documents, SUBLEDGER_TABLES))
    )
