"""Fixtures shared by all tests."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.schemas import create_local_df
from tarnhouse.session import build_session
from tarnhouse.tables.warehouse import Warehouse
from tests.odd_files import all_odd_files
from tests.rough_tables import write_empty_tables, write_corrupted_tables
from tests.support import NON_UTC_TIMEZONE, data_folder, write_raw

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def pytest_sessionstart() -> None:
    """Fail fast with a single error if the test data is missing."""
    data_folder("sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    shared_dir = tmp_path_factory.mktemp("shared")
    dir_conf = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(shared_dir / "catalog"),
    }
    session = build_session("tarnhouse-tests", "local[*]", SPARK_CONF | dir_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> Path:
    """Raw tables with corrupted values and skewed keys."""
    folder = tmp_path_factory.mktemp("rough")
    write_corrupted_tables(data_folder("sf0.01"), folder)
    return folder


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    """Empty raw tables."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return folder


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory) -> Path:
    """Edge-case input files for every feed."""
    folder = tmp_path_factory.mktemp("odd")
    write_raw(folder, "landing_files", all_odd_files())
    write_raw(
        folder,
        "product_master",
        [{"item_code": "A", "std_uom": "PR", "uom_rates": [{"uom": "BX"}]}],
    )
    shutil.copy(data_folder("sf0.001") / "control_rows.parquet", folder)
    return folder


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Make Spark plan small inputs like large ones: no auto-broadcast, many partitions, low skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def many_keys(settings, monkeypatch) -> None:
    """Make the keys of every batch and key list exceed the broadcast threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in ("operators.joins", "tables.batch"):
        monkeypatch.setattr(f"tarnhouse.{module}.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def far_from_utc(settings) -> None:
    """Set a non-UTC session time zone to expose time zone dependent bugs."""
    settings({"spark.sql.session.timeZone": NON_UTC_TIMEZONE})
