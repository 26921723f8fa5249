"""Shared business definitions and column expressions for raw order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, upper

from tarnhouse.functions.logic import any_of, is_true
from tarnhouse.functions.numbers import safe_divide

# Order IDs are not unique across source systems.
ORDER_KEY = ("source_system", "order_id")
DROP_SHIP_CHANNEL = "DS"
FINISHED_STATUSES = ("CLOSED", "SHIPPED", "CANCELLED")
MONEY_TYPE = "decimal(24,2)"


def has_status(*statuses: str) -> Column:
    """Return whether the upper-cased status is in ``statuses``; never null."""
    return is_true(upper("status").isin(*statuses))


def is_cancelled() -> Column:
    """Return whether the line is cancelled; never null."""
    return has_status("CANCELLED")


def is_open() -> Column:
    """Return whether the line is awaiting shipment; a null status counts as open."""
    return ~has_status(*FINISHED_STATUSES)


def is_booked() -> Column:
    """Return whether the order has been accepted."""
    return col("booked_flag") == "Y"


def order_type_contains(*keywords: str) -> Column:
    """Return whether the free-form order type contains any keyword, ignoring case. Pass keywords in upper case."""
    order_type = upper("order_type")
    return any_of(order_type.contains(keyword) for keyword in keywords)


def active_holds() -> Column:
    """Return the line's unreleased holds."""
    return F.filter("holds", lambda hold: ~is_true(hold.released))


def amount_usd() -> Column:
    """Convert the amount to floating-point USD at the line's spot rate; null if the rate is 0."""
    return safe_divide("amount", "spot_rate")


def decimal_amount_usd() -> Column:
    """Convert the amount to USD as a decimal, so sums don't depend on aggregation order."""
    return try_divide("amount", "spot_rate")
