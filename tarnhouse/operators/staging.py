"""Lineage truncation that is resilient to executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarnhouse.folders import Folder
from tarnhouse.session import get_shared_dir


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Use this for expensive results that several steps reuse, for values that must not change on retry, and for
    small aggregates of large tables, where Spark needs the actual size to avoid shuffling the other side of a
    join. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    folder = Folder(spark, get_shared_dir(spark))
    name = folder.reserve(f"{label}-")
    df.write.parquet(f"{folder.path}/{name}")
    folder.remove_at_exit(name)
    return spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")
