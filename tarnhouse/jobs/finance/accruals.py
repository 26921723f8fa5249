"""Accruals for the rebates and fees that customers earn under trade promotion funds."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, last_day, pmod, when

from tarnhouse.functions.dates import fiscal_month
from tarnhouse.functions.logic import is_true
from tarnhouse.functions.numbers import positive_or_default, divide_and_round
from tarnhouse.jobs import job
from tarnhouse.jobs.accounts.conform import customer_group, is_internal_customer
from tarnhouse.jobs.finance.ledger import period_end, filter_posted
from tarnhouse.jobs.orders.terms import MONEY_TYPE, is_cancelled, order_type_contains
from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.keys import EntityKeys
from tarnhouse.operators.partitioning import rebalance_by_month
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.operators.stamps import MONTH, add_audit_columns
from tarnhouse.sources.inputs import ACCOUNT_KEY, Inputs
from tarnhouse.tables.warehouse import Warehouse

# A fund pays one customer group a share of its invoiced amounts, settled every `settlement_months` fiscal months.
FUND_SCHEMA = """
    fund_id string, category string, forecast_group string, rate decimal(6,4), settlement_months int,
    valid_from date, valid_to date
"""
_FUND_TERMS = r"([^,]+),(\w+),([^,]+),(\d\.\d{1,4}),(\d+)(?:,([\d-]*))?(?:,([\d-]*))?"
# Placeholder terms for trying out the job; pass the terms of your own agreements instead.
EXAMPLE_FUNDS = (
    "distributor_rebate,rebate,Distributor,0.03,3",
    "distributor_volume,volume_bonus,Distributor,0.01,12",
    "hospital_fee,admin_fee,Hospital,0.02,1",
    "retail_rebate,rebate,Retail,0.02,6",
)
# Orders whose type contains one of these keywords are excluded from accruals.
INELIGIBLE_TYPES = ("SAMPLE", "REPLACEMENT", "INTERCOMPANY", "SERVICE")
ACCRUAL_KEYS = EntityKeys(
    "accrual_key",
    "line_id, fund_id",
    {
        "line_key": "line_id",
        "order_key": "order_id",
        "invoice_key": "order_id, invoice_date",
        "item_key": "item_code",
        "ship_to_key": "account_id",
        "bill_to_key": "bill_to_id",
    },
    source="source_system",
)


class Fund(NamedTuple):
    """The terms of one promotion fund."""

    fund_id: str
    category: str
    forecast_group: str
    rate: Decimal
    settlement_months: int
    valid_from: date | None
    valid_to: date | None

    @classmethod
    def parse(cls, terms: str) -> Fund:
        """Parse comma-separated values in field order. An empty or omitted date leaves that validity bound open."""
        if not (match := re.fullmatch(_FUND_TERMS, terms)):
            raise ValueError(
                f"A fund is written as {','.join(cls._fields)}, unlike {terms!r}."
            )
        validity_dates = (
            date.fromisoformat(value) if value else None for value in match.group(6, 7)
        )
        return cls(
            *match.group(1, 2, 3), Decimal(match[4]), int(match[5]), *validity_dates
        )


def calculate_accruals(
    lines: DataFrame, accounts: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return one accrual per eligible invoice line and fund valid for its customer group on the invoice date.

    Internal customers are excluded. The ship-to is the account itself; the bill-to is its parent, if it has one.
    """
    bill_to = coalesce("parent_id", "account_id").alias("bill_to_id")
    customers = accounts.filter(~is_internal_customer()).select(
        *ACCOUNT_KEY, customer_group(), bill_to
    )
    is_eligible = (
        ~is_cancelled()
        & ~is_true(order_type_contains(*INELIGIBLE_TYPES))
        & (col("amount") != 0)
    )
    invoice_lines = lookup(
        drop_null_rows(lines, "invoice_date").filter(is_eligible),
        customers,
        ACCOUNT_KEY,
        "inner",
    )
    is_fund_active = col("invoice_date").between(
        *(coalesce(bound, "invoice_date") for bound in ("valid_from", "valid_to"))
    )
    accrual_lines = lookup(invoice_lines, funds, "forecast_group", "inner").filter(
        is_fund_active
    )
    return accrual_lines.withColumn(
        "amount_accrued", (col("amount") * col("rate")).cast(MONEY_TYPE)
    )


def get_receivables_close_date(ledger_lines: DataFrame) -> Column:
    """Return the end date of the last closed period, i.e. the month before the latest one with posted receivables."""
    posted_periods = (
        filter_posted(ledger_lines)
        .filter(col("subledger") == "AR")
        .select("period_name")
        .distinct()
    )
    return posted_periods.agg(last_day(add_months(F.max(period_end()), -1))).scalar()


def conform_accruals(
    accruals: DataFrame, close_date: Column, categories: Iterable[str]
) -> DataFrame:
    """Add surrogate keys to accruals and split the outstanding amount into one column per fund category.

    An accrual is settled once the ledger closes its settlement period. Returns are recorded as reversals.
    """
    months_left = pmod(
        -fiscal_month("invoice_date"), positive_or_default("settlement_months", 1)
    )
    accrued = col("amount_accrued")
    remaining = col("amount_remaining")
    balances = accruals.withColumn(
        "settles_on", last_day(add_months("invoice_date", months_left))
    ).withColumn(
        "amount_remaining", when(col("settles_on") <= close_date, 0).otherwise(accrued)
    )
    return ACCRUAL_KEYS.attach(balances).select(
        ACCRUAL_KEYS.key,
        *ACCRUAL_KEYS.foreign,
        *ACCOUNT_KEY,
        "order_id",
        "line_id",
        "fund_id",
        "category",
        when(col("amount") < 0, "REVERSAL").otherwise("ACCRUAL").alias("accrual_type"),
        "invoice_date",
        "settles_on",
        "currency",
        accrued,
        (accrued - remaining).cast(MONEY_TYPE).alias("amount_settled"),
        remaining,
        divide_and_round(remaining, col("spot_rate"), scale=2)
        .cast(MONEY_TYPE)
        .alias("remaining_usd"),
        *(
            when(col("category") == category, remaining).otherwise(0).alias(category)
            for category in categories
        ),
    )


@job
def trade_promotion_accruals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    funds: Sequence[str] = EXAMPLE_FUNDS,
) -> DataFrame:
    """Build the trade promotion accruals table, with foreign keys to orders, invoices and customer sites.

    No source system provides fund terms. Pass each of the ``funds`` as a comma-separated id, category, customer group,
    rate, settlement interval in months, and optional start and end dates. Each category gets a balance column.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    parsed_funds = [Fund.parse(terms) for terms in funds]
    accrual_lines = calculate_accruals(
        inputs.order_lines,
        inputs.accounts,
        create_local_df(spark, parsed_funds, FUND_SCHEMA),
    )
    close_date = get_receivables_close_date(inputs["ledger_lines"])
    categories = {fund.category for fund in parsed_funds}
    accruals = conform_accruals(
        rebalance_by_month(accrual_lines, "invoice_date"),
        close_date,
        sorted(categories),
    )
    table = warehouse.table(
        "silver_promotion_accruals", partition_by=MONTH, gather=False
    )
    return drop_internal(
        table.upsert(
            add_audit_columns(accruals, month_of="invoice_date"),
            "accrual_key",
            missing="flag",
        )
    )
