"""Sync a dimension table with a full snapshot of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tarnhouse.operators.columns import drop_internal
from tarnhouse.operators.stamps import (
    filter_active_rows,
    add_audit_columns,
    with_unknown_member,
)
from tarnhouse.tables.table import Table, make_metrics_audit

# Name of the fingerprint metric in a dimension's history, used to detect changes to its members.
CONTENT_TAG = "content"


def upsert_dimension(
    table: Table, members: DataFrame, key: str, **tags: str
) -> DataFrame:
    """Upsert the members and the unknown member, soft-delete missing ones, and return the active rows.

    Duplicate keys are rejected. The write is skipped if the members are unchanged since the last run.
    """
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
    fingerprint = " ".join(map(str, members.agg(count("*"), checksum).first()))
    if table.last_noted(CONTENT_TAG) != fingerprint:
        table.upsert(
            with_unknown_member(add_audit_columns(members, **tags)),
            key,
            missing="flag",
            audit=make_metrics_audit(content=fingerprint),
        )
    return drop_internal(filter_active_rows(table.read()))
