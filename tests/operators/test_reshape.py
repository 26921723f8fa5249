"""Tests for conforming DataFrames to declared schemas and detecting schema drift."""

from decimal import Decimal

from tarnhouse.operators import schemas
from tests.support import assert_rows


def test_conform_to_schema_casts_adds_drops_and_reorders_columns(frame):
    target_schema = {"amount": "decimal(4,2)", "id": "int", "added": "date"}
    df = schemas.conform_to_schema(
        frame("id string, extra int, amount string", ("1", 0, "2.5"), ("x", 0, "1000")),
        target_schema,
    )
    assert schemas.export_schema(df) == target_schema
    assert_rows(df, [(Decimal("2.50"), 1, None), (None, None, None)])


def test_detect_schema_drift_counts_lossy_casts(frame):
    source_schema = "id int, amount string, n bigint, extra int"
    df = frame(
        source_schema, (1, " 1.50 ", 1, 0), (2, "1.505", 2**40, 0), (3, None, 1, 0)
    )
    expected = [
        ("id", "int", "int", "match", 0),
        ("amount", "decimal(6,2)", "string", "type_differs", 1),
        ("n", "int", "bigint", "type_differs", 1),
        ("day", "date", None, "missing", 0),
        ("extra", None, "int", "extra", 0),
    ]
    target_schema = {
        "id": "INTEGER",
        "amount": "decimal(6, 2)",
        "n": "int",
        "day": "date",
    }
    assert_rows(schemas.detect_schema_drift(df, target_schema), expected)
