import threading

import pytest

from tarnhouse import session
from tarnhouse.operators.staging import stage


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = stage(spark.range(3)).inputFiles()
    assert files and all(f"{checkpoint_dir}/tarnhouse/" in file for file in files)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action(item: int) -> tuple[int, str]:
        barrier.wait()
        return item, sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert session.run_concurrently(spark, action, [1, 2]) == [
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        sc.setJobDescription(None)
