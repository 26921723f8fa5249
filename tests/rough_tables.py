"""Generate deliberately corrupted copies of the raw tables as synthetic test data.

Only the source systems' guarantees are preserved: required columns stay populated, and duplicate rows
remain duplicates. Any other value, including those nested in lists, may be null, blank, padded, lowercased,
zero or negative. Keys are also skewed: one account, order, item, queue and user are each assigned to about
a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarnhouse.sources.control import SETTINGS_TABLE_ID
from tests.support import write_raw

PROTECTED_COLUMNS = {
    "order_extracts": {
        "extract_no",
        "line_id",
        "order_id",
        "source_system",
        "updated_at",
    },
    "account_extracts": {"extract_no", "row_id", "source_system"},
    "product_master": {"item_code"},
    "inventory_lots": {"snapshot_date", "source_system"},
    "supply_orders": {"exported_at", "order_kind", "plan_order_id"},
    "forecast_exports": set(),
    "pos_claims": {"claim_id", "distributor"},
    "ledger_lines": {"chart_code", "journal_id", "journal_line_id"},
    "call_records": {"record_type", "sid"},
    "web_events": set(),
    "control_rows": {"row_no"},
    "landing_files": {"arrived_at", "content", "feed", "file_name", "file_path"},
    "order_supplements": {"row_id"},
    "org_master": {"row_kind", "row_no"},
    "pos_entries": {"entry_id", "entry_kind"},
    "service_records": {"record_kind", "row_id", "source_system"},
    "customer": {"c_custkey"},
    "orders": {"o_orderkey"},
}
SKEWED_COLUMNS = {
    "order_extracts": ("account_id", "order_id", "item_code"),
    "account_extracts": ("parent_id", "account_id"),
    "product_master": ("style",),
    "inventory_lots": ("item_code",),
    "supply_orders": ("item_code", "shipment_id"),
    "forecast_exports": ("item_code",),
    "call_records": ("queue_id", "agent_id"),
    "web_events": ("user_id",),
    "pos_entries": ("item_code", "distributor"),
    "service_records": ("account_id", "parent_id"),
}
CORRUPTION_RATE = 0.06


def _corrupt_value(value: object, rng: random.Random) -> object:
    if isinstance(value, list):
        entries = [
            {name: _corrupt_value(field, rng) for name, field in entry.items()}
            for entry in value
        ]
        return (
            rng.choice([None, [], entries * 2])
            if rng.random() < CORRUPTION_RATE
            else entries
        )
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if value is None or rng.random() >= CORRUPTION_RATE:
        return value
    if isinstance(value, str):
        return rng.choice(
            [
                None,
                "",
                " ",
                "null",
                f" {value} ",
                f"{value}\n",
                value.lower(),
                f'é"{value}\\|,',
            ]
        )
    if isinstance(value, bool):
        return rng.choice([None, not value])
    if isinstance(value, float):
        return rng.choice([None, float("nan"), 0.0, -value])
    if isinstance(value, Decimal) or (isinstance(value, int) and abs(value) < 10**9):
        return rng.choice([None, value * 0, -value])
    if isinstance(value, date) and not isinstance(value, datetime):
        return rng.choice([None, date(1899, 12, 31), value.replace(day=12)])
    return None


def write_corrupted_tables(source_dir: Path, output_dir: Path, seed: int = 0) -> None:
    """Write a corrupted copy of every raw table."""
    for name, protected in PROTECTED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        hot_keys = {
            column: table[column].drop_null()[0].as_py()
            for column in SKEWED_COLUMNS.get(name, ())
        }
        for row in rows:
            if row.get("table_id") == SETTINGS_TABLE_ID:
                # A corrupted run setting disables an entire feed, which would leave nothing to compare.
                continue
            rng = random.Random(f"{seed}{row}")
            row |= {
                column: value
                for column, value in hot_keys.items()
                if rng.random() < 1 / 3
            }
            row |= {
                column: _corrupt_value(value, rng)
                for column, value in row.items()
                if column not in protected
            }
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def write_empty_tables(output_dir: Path) -> None:
    """Write an empty version of every raw table."""
    for name in PROTECTED_COLUMNS:
        write_raw(output_dir, name, [])
