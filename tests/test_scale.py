"""Query plan tests with broadcasting disabled and skewed data, where one key has a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    spark_partition_id,
    when,
    xxhash64,
)

from tarnhouse.jobs import DEFAULT_RUN_DATE
from tarnhouse.jobs.bronze.extracts import bronze_order_merge
from tarnhouse.jobs.maintenance.tables import merge_history_metrics
from tarnhouse.jobs.orders.lines import conform_order_lines, build_order_headers
from tarnhouse.jobs.sales.reports import aggregate_monthly_sales
from tarnhouse.operators import joins, ordering
from tarnhouse.operators.dedup import latest_per_key
from tarnhouse.plans.daily import lakehouse_daily_run
from tarnhouse.sources.inputs import BRONZE_DIR_CONF, Inputs
from tarnhouse.tables.batch import Batch
from tarnhouse.tables.versions import VersionedFolder
from tests.support import (
    assert_rows,
    data_folder,
    get_final_plan,
    read_raw,
    to_sorted_rows,
    write_raw,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 90_000


@pytest.fixture
def facts(spark) -> DataFrame:
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, ROWS, numPartitions=16).withColumns(
        {"key": skewed_key, "payload": xxhash64("id")}
    )


@pytest.fixture
def inputs(spark) -> Inputs:
    return Inputs(spark, str(data_folder("sf0.01")))


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: joins.lookup(df, df.select("key").distinct(), "key", "inner"),
            id="lookup",
        ),
        pytest.param(
            lambda df: joins.with_group_aggregates(df, "key", F.count("*")),
            id="group totals",
        ),
        pytest.param(
            lambda df: ordering.number_rows(df, "n", ["id"], "key"), id="numbering"
        ),
        pytest.param(
            lambda df: ordering.with_lag_and_lead(df, "payload", ["id"], "key"),
            id="neighbours",
        ),
    ],
)
def test_skewed_key_is_split_across_tasks(facts, operator):
    partition_ids = (
        operator(facts).withColumn("task", spark_partition_id()).toPandas()["task"]
    )
    assert len(partition_ids) == ROWS
    assert partition_ids.value_counts().max() < ROWS / 5


def test_row_numbering_does_not_reshuffle_sorted_rows(facts, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    plan = get_final_plan(ordering.number_rows(facts, "n", ["payload"]))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_skewed_partition_is_written_by_multiple_tasks(facts, warehouse):
    stored_df = warehouse.table("t", partition_by="hot").overwrite(
        facts.withColumn("hot", col("key") == 0)
    )
    assert (
        max(
            count
            for _, count in to_sorted_rows(stored_df.groupBy(input_file_name()).count())
        )
        < ROWS / 10
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(facts):
    below_shuffle = get_final_plan(latest_per_key(facts, "key", by="id")).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", below_shuffle)


def test_small_upsert_does_not_shuffle_existing_rows(spark, warehouse, monkeypatch):
    df = spark.range(100).withColumn("part", col("id") % 10)
    table = warehouse.table("t", "part")
    shuffle_flags = []
    table.overwrite(df)
    original_write = VersionedFolder.write

    def spy_write(folder, written_df, partition_by, gather):
        shuffle_flags.append(
            gather or "ShuffleQueryStage" in get_final_plan(written_df)
        )
        return original_write(folder, written_df, partition_by, gather)

    monkeypatch.setattr(VersionedFolder, "write", spy_write)
    table.upsert(df.where("id < 10"), "id")
    incoming_shuffled, existing_shuffled = shuffle_flags
    assert incoming_shuffled and not existing_shuffled


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bronze_order_merge, "bronze_order_lines"),
        (merge_history_metrics, "bronze_raw_order_lines"),
    ],
)
def test_single_row_extract_rewrites_only_one_file(
    spark, warehouse, tmp_path, job, table
):
    full_extract = [
        row
        for row in read_raw(data_folder("sf0.001"), "order_extracts")
        if row["extract_no"] == 1
    ]
    files = []
    for rows in (full_extract, [*full_extract, full_extract[0] | {"extract_no": 2}]):
        job(
            spark.newSession(),
            write_raw(tmp_path, "order_extracts", rows),
            warehouse.root,
        )
        files.append(set(warehouse.table(table).read().inputFiles()))
    assert len(files[0]) > 10 and len(files[0] - files[1]) == 1


def test_batch_stats_are_computed_in_one_pass_and_key_range_is_pushed_down(
    spark, inputs, monkeypatch
):
    batch = Batch(spark.range(7, 10).toDF("line_id"), ["line_id"], watermark="line_id")
    batch.require_unique("lines")
    with monkeypatch.context() as patch:
        patch.setattr(batch, "rows", None)
        assert (batch.size, batch.watermark, batch.has_few_keys) == (3, 9, True)
        filtered_df = inputs["order_extracts"].where(batch.in_key_range())
    assert (
        "GreaterThanOrEqual(line_id,7), LessThanOrEqual(line_id,9)"
        in get_final_plan(filtered_df)
    )


def test_watermark_filter_is_pushed_down(inputs, warehouse, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    lines_df = inputs["order_extracts"].select("source_system", "updated_at")
    watermarks = warehouse.watermarks("t")
    watermarks.advance(lines_df, col("source_system"), "updated_at")
    plan = get_final_plan(
        watermarks.changed_since(
            lines_df, "source_system", "updated_at", look_back_days=30
        )
    )
    assert (
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(updated_at", plan)
        and "Join" not in plan
    )


def test_skewed_key_is_split_without_forced_skew_join_optimization(facts, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    joined_df = joins.lookup(facts, facts.select("key").distinct(), "key", "inner")
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").agg(F.max("payload")))


def test_hash_keys_are_computed_after_last_shuffle(inputs):
    plan = get_final_plan(
        conform_order_lines(inputs.order_lines, inputs.products, inputs.control)
    )
    above_shuffle, _, below_shuffle = plan.partition("Exchange")
    assert "sha2" in above_shuffle and "sha2" not in below_shuffle


def test_reports_prune_columns_and_push_down_filters(inputs):
    sales_df = aggregate_monthly_sales(
        inputs.order_lines,
        inputs.accounts,
        inputs.products,
        inputs.control,
        DEFAULT_RUN_DATE,
    )
    plan = get_final_plan(sales_df)
    assert not re.search(
        r"customer_po|holds|contacts|aliases|Cartesian|NestedLoop|Python", plan
    )
    assert "Not(EqualTo(item_type,EXPENSE))" in plan


def test_reports_can_read_bronze_tables_instead_of_shuffling_history(
    spark, inputs, warehouse
):
    lakehouse_daily_run(spark, inputs.folder, warehouse.root)
    session = spark.newSession()
    session.conf.set(BRONZE_DIR_CONF, warehouse.root)
    bronze = Inputs(session, inputs.folder)
    for bronze_df, derived_df in (
        (bronze.order_lines, inputs.order_lines),
        (bronze.accounts, inputs.accounts),
    ):
        assert "Exchange" not in get_final_plan(bronze_df)
        assert_rows(bronze_df, derived_df.toArrow())


def test_latest_export_filter_is_pushed_down(inputs):
    assert re.search(
        r"PushedFilters: .*EqualTo\(exported_at", get_final_plan(inputs.supply_plan)
    )


def test_order_lines_are_partially_aggregated_before_shuffle(inputs):
    below_shuffle = get_final_plan(build_order_headers(inputs.order_lines)).partition(
        "Exchange hashpartitioning(source"
    )[2]
    assert "partial_count" in below_shuffle
