"""Tests that task retries do not change results. Requires a separate Spark application."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tarnhouse.llm.near_copies import drop_near_duplicates
from tarnhouse.llm.repeats import drop_duplicate_passages
from tarnhouse.llm.sharding import assign_shards
from tarnhouse.operators.schemas import create_local_df
from tarnhouse.session import build_session
from tests.llm.support import generate_prose

# Synthetic texts. Each appears twice in the input, with a shared passage appended.
TEXTS = {doc_id: f"{generate_prose(100, doc_id)}{doc_id}" for doc_id in range(8)}


def clean_with_failing_writes(folder: str) -> tuple[list[tuple], int]:
    """Deduplicate and shard, failing the first attempt of every write task after its last row."""
    spark = build_session("retries", "local[2,2]", {"spark.checkpoint.dir": folder})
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
    rows = [
        (doc_id + id_offset, text + generate_prose(50, "passage"))
        for doc_id, text in TEXTS.items()
        for id_offset in (0, 100)
    ]
    sharded_df = assign_shards(
        drop_duplicate_passages(
            drop_near_duplicates(
                create_local_df(spark, rows, "doc_id long, text string")
            )
        ),
        2,
    )
    return sorted(map(tuple, sharded_df.collect())), retries.value


def test_task_retries_do_not_change_results(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        sharded_rows, retries = pool.submit(
            clean_with_failing_writes, str(tmp_path)
        ).result()
    assert retries > 10
    assert [row[:2] for row in sharded_rows] == list(TEXTS.items())
    assert sorted(row[2:] for row in sharded_rows) == [
        (shard, slot) for shard in range(2) for slot in range(4)
    ]
