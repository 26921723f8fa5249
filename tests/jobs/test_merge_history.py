from datetime import datetime

from tarnhouse.jobs.maintenance.tables import merge_history_metrics
from tarnhouse.tables import metrics
from tests.support import assert_rows, count_shuffled_values, write_raw


def test_shuffles_full_rows_only_for_duplicate_and_matched_keys(
    spark, warehouse, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tarnhouse.tables.batch.MAX_BROADCAST_BYTES", -1)
    upsert = metrics.Table.upsert
    with_changes = metrics.with_changes
    source_shuffle_counts = []
    target_shuffle_counts = []

    def spy_upsert(table, df, *args, **kwargs):
        source_shuffle_counts.append(count_shuffled_values(df)["status"])
        return upsert(table, df, *args, **kwargs)

    def spy_with_changes(*args):
        target_shuffle_counts.append(
            count_shuffled_values(with_changes(*args))["other"]
        )
        return with_changes(*args)

    monkeypatch.setattr(metrics.Table, "upsert", spy_upsert)
    monkeypatch.setattr(metrics, "with_changes", spy_with_changes)
    source_lines = [
        *((1, line_id, "OPEN") for line_id in (*range(100), 7)),
        (2, 0, "OPEN"),
        (2, 99, "CLOSED"),
        (2, 100, "OPEN"),
    ]
    rows = [
        {"extract_no": extract_no, "line_id": line_id, "status": status}
        for extract_no, line_id, status in source_lines
    ]
    raw_dir = write_raw(
        tmp_path, "order_extracts", rows, ordered_at=datetime(2024, 1, 5)
    )
    metrics_df = merge_history_metrics(spark, raw_dir, warehouse.root)
    assert_rows(metrics_df, [(1, 101, 100, 100, 0, 0, 100), (2, 3, 3, 1, 1, 1, 101)])
    assert (source_shuffle_counts, target_shuffle_counts) == ([1, 0], [0, 2])
