"""Reports on the shop's clickstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_contains,
    array_join,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    dayname,
    desc,
    explode,
    explode_outer,
    get,
    grouping,
    inline,
    sort_array,
    split,
    struct,
    timestamp_micros,
    weekday,
    when,
)

from tarnhouse.functions.dates import utc_date
from tarnhouse.functions.logic import case_when
from tarnhouse.functions.numbers import (
    truncate_to_cents,
    to_decimal,
    finite_or_null,
    divide_and_round,
    total,
)
from tarnhouse.jobs import job
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.ordering import top_rows
from tarnhouse.sources.inputs import Inputs

# Maximum relative standard deviation for approximate distinct user counts.
USER_COUNT_RELATIVE_ERROR = 0.035
OPTIONS = ("size", "quality")
# Zero-based word index of each option in an item name, by product class.
OPTION_WORD_POSITIONS = {
    "Mattress": {"quality": 0, "size": 1},
    "Pillow": {"size": 0, "quality": 1},
}


def is_purchase() -> Column:
    """Return whether an event completes an order."""
    return col("event_name") == "finalize"


def is_mobile() -> Column:
    """Return whether an event came from a phone or tablet, or null if its device is null."""
    return col("device").isin("Android", "iOS")


def event_time() -> Column:
    """Convert the event time from epoch microseconds to a timestamp."""
    return timestamp_micros("event_timestamp")


def revenue() -> Column:
    """Return an event's revenue as a decimal, so that sums don't depend on row order."""
    return to_decimal(
        finite_or_null("ecommerce.purchase_revenue_in_usd"), "decimal(32,8)"
    )


def active_users() -> Column:
    """Approximate the distinct user count with a fixed-size sketch to avoid shuffling user IDs."""
    return approx_count_distinct("user_id", USER_COUNT_RELATIVE_ERROR)


def aggregate_revenue_by_source(events: DataFrame) -> DataFrame:
    """Compute total and average revenue per traffic source."""
    return (
        drop_null_rows(
            events.select("traffic_source", revenue().alias("revenue")), "revenue"
        )
        .groupBy("traffic_source")
        .agg(
            F.round(F.sum("revenue"), 2).cast("double").alias("total_rev"),
            divide_and_round(F.sum("revenue"), F.count("*"), scale=2)
            .cast("double")
            .alias("avg_rev"),
        )
    )


@job
def top_traffic_sources(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Return the top traffic sources by total revenue."""
    sources = aggregate_revenue_by_source(Inputs(spark, input_dir)["web_events"])
    top_sources = top_rows(
        sources, count, "place", [desc("total_rev"), asc_nulls_last("traffic_source")]
    )
    return top_sources.select("place", *sources.columns)


def aggregate_purchases_by_location(events: DataFrame) -> DataFrame:
    """Aggregate purchases by city and by state. Revenue is truncated to cents so it is never overstated."""
    purchases = events.filter(is_purchase()).select(
        "geo.state",
        "geo.city",
        "user_id",
        "ecommerce.total_item_quantity",
        revenue().alias("revenue"),
    )
    return purchases.groupingSets([["state", "city"], ["state"]], "state", "city").agg(
        when(grouping("city") == 1, "state").otherwise("city").alias("grain"),
        F.count("*").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        total("total_item_quantity").alias("item_quantity"),
        avg("total_item_quantity").alias("avg_quantity"),
        truncate_to_cents(total("revenue")).alias("revenue_usd"),
    )


@job
def purchases_by_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report purchases, buyers and revenue by state and city."""
    return aggregate_purchases_by_location(Inputs(spark, input_dir)["web_events"])


def average_active_users_by_weekday(events: DataFrame) -> DataFrame:
    """Average the approximate daily active user counts by day of week."""
    events_by_day = drop_null_rows(events, "event_timestamp").groupBy(
        utc_date(event_time()).alias("day")
    )
    day_label = concat_ws(
        "-", (weekday("day") + 1).cast("string"), dayname("day")
    ).alias("day_label")
    return (
        events_by_day.agg(active_users().alias("users"))
        .groupBy(day_label)
        .agg(F.count("*").alias("day_count"), avg("users").alias("avg_users"))
    )


@job
def weekday_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the average daily active users for each day of the week."""
    return average_active_users_by_weekday(Inputs(spark, input_dir)["web_events"])


def count_abandoned_items(events: DataFrame) -> DataFrame:
    """For each item, count the users who had it in a cart and never made any purchase."""
    cart_items = (
        events.select("user_id", explode("cart_items.item_id").alias("item_id"))
        .dropna()
        .distinct()
    )
    buyers = events.filter(is_purchase()).select("user_id").distinct()
    return (
        lookup(cart_items, buyers, "user_id", "anti")
        .groupBy("item_id")
        .agg(F.count("*").alias("abandoned_users"))
    )


@job
def abandoned_carts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report cart abandonment per product among users who never made a purchase."""
    return count_abandoned_items(Inputs(spark, input_dir)["web_events"])


def summarize_conversions(events: DataFrame) -> DataFrame:
    """Return each user's last event time, distinct cart item count and conversion outcome."""
    exploded_events = drop_null_rows(events, "user_id").withColumn(
        "item_id", explode_outer("cart_items.item_id")
    )
    n_items = count_distinct("item_id")
    return exploded_events.groupBy("user_id").agg(
        F.max(event_time()).alias("last_seen_at"),
        n_items.alias("cart_items"),
        case_when(
            [(bool_or(is_purchase()), "converted"), (n_items > 0, "abandoned")],
            "browsed",
        ).alias("outcome"),
    )


@job
def user_conversions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each user converted, abandoned a cart or only browsed, for targeting reminders."""
    return summarize_conversions(Inputs(spark, input_dir)["web_events"])


def collect_purchased_options(events: DataFrame) -> DataFrame:
    """Collect the distinct sizes and qualities each user has purchased. List lengths are bounded by the catalogue."""
    purchases = drop_null_rows(events, "user_id").filter(is_purchase())
    items = purchases.select("user_id", explode("cart_items.item_name").alias("name"))
    words = split("name", " ")

    def parse_options(product_class: str) -> Column:
        options = (
            get(words, OPTION_WORD_POSITIONS[product_class][option]).alias(option)
            for option in OPTIONS
        )
        return when(array_contains(words, product_class), struct(*options))

    def concat_distinct(option: str) -> Column:
        return array_join(sort_array(collect_set(option)), ",").alias(
            f"{option}_options"
        )

    item_options = items.select(
        "user_id",
        inline(array_compact(array(*map(parse_options, OPTION_WORD_POSITIONS)))),
    )
    return item_options.groupBy("user_id").agg(*map(concat_distinct, OPTIONS))


@job
def bundle_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the mattress and pillow sizes and qualities each customer has purchased, for bundle offers."""
    return collect_purchased_options(Inputs(spark, input_dir)["web_events"])
