"""SparkSession setup, shared storage for intermediate data, and concurrent execution of Spark jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance; they don't affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On a single machine, task startup is cheap and listing files on the driver is faster than launching a listing job.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tarnhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, which ``settings`` may override.

    Omit ``master`` when using ``spark-submit`` so that the cluster's configured master applies.
    """
    settings = dict(settings or {})
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_SETTINGS | settings
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark):
        sc = spark.sparkContext
        shuffle_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        for name, value in (LOCAL_SETTINGS | shuffle_settings).items():
            if name not in settings and not sc.getConf().contains(name):
                spark.conf.set(name, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share this machine's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether the entire application runs in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the library's subdirectory in storage that is shared by all executors and survives executor loss.

    The parent directory is set by ``spark.checkpoint.dir``, which is required unless running on a single machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tarnhouse"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to independent items concurrently, so that straggler tasks don't leave executors idle.

    Results are returned in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
