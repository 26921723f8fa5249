"""Temporary tables for the intermediate results of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.folders import Folder
from tarnhouse.session import get_shared_dir

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared directory, so that it survives executor loss.

    The tables are deleted on exit, so pass the final result through ``stage`` first. No step needs an earlier step's
    shuffle files, so Spark cleans them up after each write unless the session explicitly configures shuffle cleanup.
    """
    folder = Folder(spark, get_shared_dir(spark))
    dir_name = folder.reserve(f"{label}-")
    table_ids = count()
    cleanup_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder.path}/{dir_name}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    if cleanup_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield materialize
    finally:
        folder.remove(dir_name)
        if cleanup_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
