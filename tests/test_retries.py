"""Tests that task retries do not change results. Requires a separate Spark application."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tarnhouse.session import build_session
from tarnhouse.tables.key_map import KeyMap
from tarnhouse.tables.warehouse import Warehouse
from tests.plain_feeds import hash_key

NUM_KEYS = 3000


def load_with_failing_writes(folder: str) -> tuple[list[tuple], int]:
    """Assign and upsert surrogate keys while each write task's first attempt fails after its last row."""
    spark = build_session("retries", "local[4,2]", {"spark.checkpoint.dir": folder})
    spark.sparkContext.setLogLevel("OFF")
    retries = spark.sparkContext.accumulator(0)
    original_init = DataFrameWriter.__init__

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        retries.add(1)

    DataFrameWriter.__init__ = lambda writer, df: original_init(
        writer, df.mapInArrow(fail_once, df.schema)
    )
    warehouse = Warehouse(spark)
    key_map = KeyMap(warehouse, "map")
    table = warehouse.table("t")
    for count in (NUM_KEYS // 2, NUM_KEYS):
        df = spark.range(count).withColumn("system", lit("A"))
        key_map.extend(df, "id", "system")
        table.upsert(
            key_map.attach(df.filter(col("id") >= count - 2000), "id", "system", "key"),
            "id",
        )
    return sorted(map(tuple, table.read().select("id", "key").collect())), retries.value


def test_task_retries_leave_no_key_gaps_or_duplicates(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        stored_rows, retries = pool.submit(
            load_with_failing_writes, str(tmp_path)
        ).result()
    assignment_order = sorted(
        range(NUM_KEYS), key=lambda key: (key >= NUM_KEYS // 2, hash_key(key, "A"))
    )
    assert retries > 5
    assert stored_rows == sorted(
        (key, f"a-{number}") for number, key in enumerate(assignment_order, 1)
    )
