"""Iteration over a raw table's deliveries (extracts, exports or file drops), with late-arriving data detection."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from numbers import Number
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tarnhouse.errors import LateBatchError
from tarnhouse.functions.logic import any_of
from tarnhouse.tables.table import Table

logger = logging.getLogger(__name__)

# Table history metadata keys: the delivery that a version loaded, and the row count of each delivery up to that point.
DELIVERY = "delivery"
DELIVERED_ROWS = "delivered_rows"
# Each delivery is a separate load. If a raw table exceeds this limit, its oldest deliveries must be archived.
MAX_DELIVERIES = 10_000


class Delivery(NamedTuple):
    """A delivery's identifier (``value``), row filter (``rows``) and the metadata its load must record (``notes``)."""

    value: Any
    rows: Column
    notes: dict[str, Any]

    @property
    def raw_rows(self) -> int:
        """The number of raw rows in this delivery, including duplicates."""
        return self.notes[DELIVERED_ROWS][str(self.value)]


def deliveries(
    raw_df: DataFrame,
    column: str,
    new_to: Table | None = None,
    merge_late: bool = False,
) -> Iterator[Delivery]:
    """Yield one delivery per value of ``column``, oldest first.

    If the target table ``new_to`` is given, only deliveries after the last one it loaded are yielded. If an earlier
    delivery is new or has gained rows (e.g. from a late source), all deliveries from that point on are replayed.
    Writes remain unpublished until the table has caught up, so readers never see it revert to an older state. With
    ``merge_late``, the replayed deliveries are combined into one instead.

    Loaded deliveries may be archived, but only in full. Late rows for a delivery older than an archived one raise
    ``LateBatchError``. A delivery that has only lost rows logs a warning and isn't reloaded.
    """
    counts = (
        raw_df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .take(MAX_DELIVERIES + 1)
    )
    if len(counts) > MAX_DELIVERIES:
        raise ValueError(
            f"There are more than {MAX_DELIVERIES} values of {column}; archive the oldest deliveries."
        )
    counts.sort()
    loaded_counts = (new_to and new_to.last_noted(DELIVERED_ROWS)) or {}
    raw_values = {str(value) for value, _ in counts}
    archived_counts = {name: 0 for name in loaded_counts if name not in raw_values}
    if truncated := [
        str(value)
        for value, count in counts
        if count < loaded_counts.get(str(value), 0)
    ]:
        logger.warning(
            "%s: %s %s lost rows since its load, and isn't read again.",
            new_to.name,
            column,
            truncated,
        )

    def build_delivery(index: int) -> Delivery:
        value = counts[index][0]
        # Pass the value as a string so the session time zone isn't applied to timezone-naive timestamps.
        row_filter = col(column) == lit(str(value)).cast(raw_df.schema[column].dataType)
        delivered_counts = archived_counts | {
            str(key): count for key, count in counts[: index + 1]
        }
        return Delivery(
            value, row_filter, {DELIVERY: value, DELIVERED_ROWS: delivered_counts}
        )

    resume_index = 1 + max(
        (i for i, (value, _) in enumerate(counts) if str(value) in loaded_counts),
        default=-1,
    )
    start_index = next(
        (
            i
            for i, (value, count) in enumerate(counts)
            if count > loaded_counts.get(str(value), 0)
        ),
        None,
    )
    if start_index is None:
        return
    oldest = counts[start_index][0]
    if to_restore := _filter_later_values(oldest, archived_counts):
        raise LateBatchError(
            f"{new_to.name}: {column} {oldest} came late. Restore {to_restore} to have it loaded."
        )
    if start_index < resume_index:
        logger.warning(
            "%s: rows of %s %s came late, and are loaded now.",
            new_to.name,
            column,
            oldest,
        )
        to_replay = [build_delivery(i) for i in range(start_index, resume_index)]
        if merge_late:
            yield to_replay[-1]._replace(
                rows=any_of(delivery.rows for delivery in to_replay)
            )
        else:
            with new_to.as_one_change("reload"):
                yield from to_replay
    yield from map(build_delivery, range(resume_index, len(counts)))


def _filter_later_values(value: Any, recorded_values: Iterable[str]) -> list[str]:
    """Return the recorded strings that sort after ``value``. Dates and timestamps sort correctly as strings."""
    sort_key = type(value) if isinstance(value, Number) else str
    return [
        recorded for recorded in recorded_values if sort_key(recorded) > sort_key(value)
    ]
