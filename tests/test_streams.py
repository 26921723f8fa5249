"""Tests for stream restarts, late data and approximation accuracy. The general job tests cover exact stream results."""

import json
from datetime import datetime, timedelta, timezone
from itertools import product
from operator import itemgetter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tarnhouse.errors import DataQualityError
from tarnhouse.jobs.shop.traffic import weekday_active_users
from tarnhouse.streaming import web_events
from tarnhouse.streaming.control import (
    report_active_streams,
    running_streams,
    build_stateful_session,
)
from tarnhouse.streaming.game_events import stream_game_weekly_users
from tarnhouse.streaming.shop_orders import stream_order_append
from tarnhouse.tables.table import Table
from tests.plain_feeds import ReferenceFeeds, grouped
from tests.support import (
    SimulatedCrash,
    assert_rows,
    data_folder,
    interrupted,
    read_raw,
    to_sorted_rows,
    write_raw,
)

RAW_DIR = data_folder("sf0.01")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROS_PER_HOUR = 3_600_000_000


def assert_rows_approx(result, expected, rel_tol: float, abs_tol: int) -> None:
    """Assert that rows match, allowing a relative or absolute tolerance on the last column only."""
    actual, expected = to_sorted_rows(result), to_sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=rel_tol, abs=abs_tol
    )


def read_timestamped_events(raw_dir) -> list[dict]:
    """Return web events with a non-null timestamp, adding an ``hour`` field truncated to the hour."""
    events = [
        event
        for event in read_raw(raw_dir, "web_events")
        if event["event_timestamp"] is not None
    ]
    return [
        event
        | {"hour": EPOCH + timedelta(hours=event["event_timestamp"] // MICROS_PER_HOUR)}
        for event in events
    ]


def users(events: list[dict]) -> int:
    return len({event["user_id"] for event in events} - {None})


def add_input_file(
    base_dir, file_stem: str, rows: list[dict], table: str = "web_events"
) -> str:
    """Add a Parquet file to a raw table and return the raw input directory."""
    table_dir = base_dir / f"raw tables/{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    write_raw(base_dir, table, rows)
    (base_dir / f"{table}.parquet").rename(table_dir / f"{file_stem}.parquet")
    return str(table_dir.parent)


def write_three_files(base_dir, table: str, rows: list[dict]) -> str:
    """Split rows across three input files, preserving order, and return the raw input directory."""
    chunk_size = len(rows) // 3 + 1
    for start in range(0, len(rows), chunk_size):
        raw_dir = add_input_file(
            base_dir, str(start), rows[start : start + chunk_size], table
        )
    return raw_dir


def test_weekday_active_users_estimates_are_within_tolerance(spark, rough_tables):
    events_by_date = grouped(
        read_timestamped_events(rough_tables), lambda event: event["hour"].date()
    )
    weekdays = grouped(events_by_date, lambda day: f"{day:%u-%a}")
    expected = [
        (name, len(dates), mean(users(events_by_date[day]) for day in dates))
        for name, dates in weekdays.items()
    ]
    assert_rows_approx(
        weekday_active_users(spark, str(rough_tables)), expected, 0.15, 2
    )


def test_hourly_traffic_counts_exactly_once_despite_crash_after_write(
    spark, warehouse, rough_tables, tmp_path
):
    sorted_events = sorted(
        read_raw(rough_tables, "web_events"),
        key=lambda event: event["event_timestamp"] or 0,
    )
    raw_dir = write_three_files(tmp_path, "web_events", sorted_events)
    with interrupted(Table, "register", at_call=2):
        web_events.stream_hourly_traffic(spark, raw_dir, warehouse.root, batch_bytes=1)
    assert not spark.table("hourly_traffic").isEmpty()
    events_by_source_hour = grouped(
        read_timestamped_events(rough_tables), itemgetter("traffic_source", "hour")
    )
    expected = [
        (*key, len(events), users(events))
        for key, events in events_by_source_hour.items()
    ]
    assert_rows_approx(
        web_events.stream_hourly_traffic(spark, raw_dir, warehouse.root, batch_bytes=1),
        expected,
        0.25,
        4,
    )


def test_users_by_source_recovers_from_crash_and_registers_table(
    spark, warehouse, rough_tables, tmp_path
):
    raw_dir = write_three_files(
        tmp_path, "web_events", read_raw(rough_tables, "web_events")
    )
    with interrupted(Table, "overwrite", at_call=2):
        web_events.stream_users_by_source(spark, raw_dir, warehouse.root, batch_bytes=1)
    web_events.stream_users_by_source(spark, raw_dir, warehouse.root, batch_bytes=1)
    events_by_source = grouped(
        read_raw(rough_tables, "web_events"), itemgetter("traffic_source")
    )
    expected = [
        (source, len(events), users(events))
        for source, events in events_by_source.items()
    ]
    assert_rows_approx(spark.table("users_by_source"), expected, 0.15, 3)
    assert report_active_streams(spark) == []


def test_game_events_reach_gold_exactly_once_despite_crash_in_silver(
    spark, warehouse, tmp_path
):
    files = [
        file
        for file in read_raw(RAW_DIR, "landing_files")
        if file["feed"] in ("game_json", "device_csv")
    ]
    raw_dir = write_three_files(tmp_path, "landing_files", files)
    with interrupted(Table, "replace_partitions", at_call=2):
        stream_game_weekly_users(spark, raw_dir, warehouse.root, batch_bytes=1)
    expected = ReferenceFeeds(RAW_DIR).stream_game_weekly_users()
    assert_rows(
        stream_game_weekly_users(spark, raw_dir, warehouse.root, batch_bytes=1),
        expected,
    )


def test_restart_appends_only_new_files_and_keeps_stream_id(spark, warehouse, tmp_path):
    for user, device in (("first", "iOS"), ("second", None)):
        raw_dir = add_input_file(
            tmp_path,
            user,
            [{"user_id": user, "device": device, "traffic_source": "email"}] * 2,
        )
        traffic_df = web_events.stream_email_traffic(spark, raw_dir, warehouse.root)
    assert_rows(traffic_df, [("first", None, True), ("second", None, None)] * 2)
    runs_df = warehouse.table("stream_runs").read()
    assert_rows(
        runs_df.agg(count_distinct("id"), F.sum("input_rows"), F.max("last_batch")),
        [(1, 4, 1)],
    )


def test_overwritten_single_file_source_raises_data_quality_error(
    spark, warehouse, tmp_path
):
    web_events.stream_email_traffic(
        spark, write_raw(tmp_path, "web_events", [{}]), warehouse.root
    )
    with pytest.raises(DataQualityError, match="has changed"):
        web_events.stream_email_traffic(
            spark, write_raw(tmp_path, "web_events", [{"user_id": "u"}]), warehouse.root
        )


def test_hourly_traffic_updates_open_windows_from_new_files(spark, warehouse, tmp_path):
    for file_stem, hours in (("first", [9, 1]), ("second", [9, 10, 1])):
        raw_dir = add_input_file(
            tmp_path,
            file_stem,
            [{"event_timestamp": hour * MICROS_PER_HOUR} for hour in hours],
        )
        traffic_df = web_events.stream_hourly_traffic(spark, raw_dir, warehouse.root)
    assert_rows(
        traffic_df.selectExpr("hour(hour_start)", "event_count"),
        [(1, 1), (9, 2), (10, 1)],
    )


def test_order_stream_ingests_standalone_json_files_incrementally(
    spark, warehouse, tmp_path
):
    for day in ("monday", "tuesday"):
        file = tmp_path / f"landing_files/order_json/{day}/order.json"
        file.parent.mkdir(parents=True)
        file.write_text(
            json.dumps(
                {"orderId": day, "products": [{"quantity": 1}, {"quantity": 2}]},
                indent=1,
            )
        )
        orders_df = stream_order_append(spark, str(tmp_path), warehouse.root)
    assert_rows(
        orders_df.select("order_id", "product_quantity"),
        product(("monday", "tuesday"), (1, 2)),
    )


def test_late_events_are_counted_only_within_two_hour_watermark(
    spark, warehouse, frame, tmp_path
):
    schema = "user_id string, event_timestamp bigint, traffic_source string"
    input_dir = str(tmp_path / "in")
    counts = {}

    def collect_counts(batch_df, batch_id):
        counts.update(to_sorted_rows(batch_df.select("hour_start", "event_count")))

    with running_streams(warehouse) as streams:
        for hours in ([1, 3, 5], [1, 3]):
            frame(
                schema, *(("u", hour * MICROS_PER_HOUR, None) for hour in hours)
            ).coalesce(1).write.parquet(input_dir, "append")
            traffic_df = web_events.hourly_traffic(
                spark.readStream.schema(schema).parquet(input_dir)
            )
            streams.start(
                "hours",
                traffic_df.writeStream.outputMode("update").foreachBatch(
                    collect_counts
                ),
            ).awaitTermination()
    assert counts == {
        EPOCH + timedelta(hours=hour): count for hour, count in [(1, 1), (3, 2), (5, 1)]
    }


def test_state_partitions_override_shuffle_partitions_for_stream_only(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "5000"})
    web_events.stream_users_by_source(
        spark, add_input_file(tmp_path, "one", [{}]), warehouse.root, state_partitions=3
    )
    assert len(list(tmp_path.rglob("state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_stateful_session_inherits_conf_despite_non_modifiable_settings(spark):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    # Mimic how SparkSession.builder applies its options to an existing session.
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    assert (
        build_stateful_session(parent_session, 3).conf.get("spark.sql.session.timeZone")
        == "Asia/Tokyo"
    )


def test_job_failure_stops_active_streams(spark, warehouse):
    with pytest.raises(SimulatedCrash), running_streams(warehouse) as streams:
        streams.append("ticks", spark.readStream.format("rate").load())
        raise SimulatedCrash
    assert report_active_streams(spark) == []
