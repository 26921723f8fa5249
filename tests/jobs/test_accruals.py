from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tarnhouse.jobs.finance.accruals import (
    EXAMPLE_FUNDS,
    Fund,
    trade_promotion_accruals,
)
from tests.plain_feeds import month_end
from tests.support import assert_rows, query_tables, to_sorted_rows, write_raw

# Synthetic fund terms: a rebate that is settled quarterly, and a monthly fee that ended in January.
FUNDS = [
    "rebate,contract_rebate,Retail,0.1,3",
    "fee,admin_fee,Retail,0.0125,1,2024-01-01,2024-01-31",
]
# Reference queries for accrual-eligible order lines and the ledger's open period.
EARNING_LINES_SQL = """
    WITH lines AS (
        SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
    ), accounts AS (
        SELECT * FROM account_extracts
        QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
    )
    SELECT line_id, invoice_date, amount, coalesce(nullif(nullif(trim(forecast_group, ' '), ''), 'null'), 'Other')
    FROM lines JOIN accounts USING (source_system, account_id)
    WHERE invoice_date IS NOT NULL AND amount <> 0
        AND upper(lines.status) IS DISTINCT FROM 'CANCELLED' AND trim(customer_type, ' ') IS DISTINCT FROM 'I'
        AND regexp_matches(upper(order_type), 'SAMPLE|REPLACEMENT|INTERCOMPANY|SERVICE') IS NOT TRUE
"""
OPEN_PERIOD_SQL = r"""
    SELECT max(try_strptime(period_name, '%b-%y'))::DATE FROM ledger_lines
    WHERE status = 'P' AND subledger = 'AR' AND period_name SIMILAR TO '[A-Z][a-z]{2}-\d\d'
"""


def test_accruals_are_earned_reversed_and_settled_as_periods_close(
    spark, warehouse, tmp_path
):
    accounts = [
        {"row_id": 1, "account_id": 1},
        {"row_id": 2, "account_id": 2, "customer_type": " I"},
    ]
    write_raw(
        tmp_path,
        "account_extracts",
        accounts,
        source_system="A",
        extract_no=1,
        forecast_group=" Retail",
    )
    edge_cases = [
        {"invoice_date": date(2024, 1, 31)},
        {"amount": Decimal(-50), "spot_rate": Decimal(0)},
        {"invoice_date": None},
        {"amount": None},
        {"status": "Cancelled"},
        {"order_type": "Sample Order"},
        {"account_id": 2},
        {"account_id": None},
    ]
    defaults = {
        "source_system": "A",
        "extract_no": 1,
        "order_id": 1,
        "account_id": 1,
        "updated_at": datetime(2024, 3, 1),
    }
    defaults |= {
        "invoice_date": date(2024, 2, 1),
        "amount": Decimal(102),
        "spot_rate": Decimal(2),
    }
    write_raw(
        tmp_path,
        "order_extracts",
        [line | {"line_id": n} for n, line in enumerate(edge_cases)] * 2,
        **defaults
    )

    def run_accruals(open_period: str):
        posting = {
            "journal_line_id": 1,
            "journal_id": 1,
            "chart_code": "C",
            "status": "P",
            "subledger": "AR",
        }
        raw_dir = write_raw(
            tmp_path, "ledger_lines", [posting], period_name=open_period
        )
        accruals_df = trade_promotion_accruals(spark, raw_dir, warehouse.root, FUNDS)
        return accruals_df.select(
            "fund_id",
            "accrual_type",
            "amount_accrued",
            "contract_rebate",
            "remaining_usd",
        )

    fee = ("fee", "ACCRUAL", Decimal("1.28"))
    rebate = ("rebate", "ACCRUAL", Decimal("10.20"))
    reversal = ("rebate", "REVERSAL", -5)
    expected_march = [
        (*fee, 0, 0),
        (*rebate, Decimal("10.20"), Decimal("5.10")),
        (*reversal, -5, None),
    ]
    assert_rows(run_accruals("Mar-24"), expected_march)
    assert_rows(
        run_accruals("Apr-24"), [(*fee, 0, 0), (*rebate, 0, 0), (*reversal, 0, None)]
    )


def test_accruals_match_brute_force_reference(spark, rough_tables):
    ((open_period_start,),), expected = (
        to_sorted_rows(query_tables(rough_tables, OPEN_PERIOD_SQL)),
        [],
    )
    for line_id, invoice_date, amount, group in to_sorted_rows(
        query_tables(rough_tables, EARNING_LINES_SQL)
    ):
        for fund_id, _, fund_group, rate, months, *_ in map(Fund.parse, EXAMPLE_FUNDS):
            if group == fund_group:
                month_ends = (
                    month_end(invoice_date.year + offset // 12, offset % 12 + 1)
                    for offset in range(24)
                )
                settles_on = next(
                    end
                    for end in month_ends
                    if end >= invoice_date and (end.month - 6) % months == 0
                )
                accrued = (amount * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
                expected.append(
                    (
                        line_id,
                        fund_id,
                        settles_on,
                        accrued,
                        0 if settles_on < open_period_start else accrued,
                    )
                )
    columns = ("line_id", "fund_id", "settles_on", "amount_accrued", "amount_remaining")
    assert_rows(
        trade_promotion_accruals(spark, str(rough_tables)).select(*columns), expected
    )


def test_fund_parse_rejects_malformed_terms():
    with pytest.raises(ValueError, match="fund_id,category"):
        Fund.parse("rebate,Retail,3 percent")
