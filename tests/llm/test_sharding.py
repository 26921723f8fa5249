"""Tests for consistent hashing with bounded loads: balance, slots, limited reassignment and the no-overflow case."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, xxhash64

from tarnhouse.llm.sharding import (
    assign_shards,
    build_hash_ring,
    walk_ring,
    write_shards,
)
from tests.llm.support import assert_columns_preserved, documents
from tests.support import assert_rows


def test_overflow_continues_clockwise_past_full_shards():
    # Shard 0 is full after two rows. The next shard on the ring takes its own row, then one of the three overflow rows.
    runs = walk_ring({0: 5, 1: 1}, owners=[0, 1, 0, 2], capacities=[2, 2, 2])
    assert runs == [(0, 0, 0), (2, 1, 1), (3, 2, 0), (5, 1, 0)]


def test_keys_map_to_next_virtual_node_without_overflow(spark):
    ring = build_hash_ring(5, 4)
    sharded_df = assign_shards(
        spark.range(500).toDF("doc_id"), 5, slack=5, virtual_nodes=4
    )
    for key_hash, shard in sharded_df.select(xxhash64("doc_id"), "shard").collect():
        assert shard == ring[bisect_left(ring, (key_hash,)) % len(ring)][1]


def test_adding_a_shard_reassigns_few_rows(spark):
    ids_df = spark.range(9000).toDF("doc_id")
    before, after = (
        dict(assign_shards(ids_df, num_shards).select("doc_id", "shard").collect())
        for num_shards in (8, 9)
    )
    assert set(Counter(after.values()).values()) == {1000}
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1600


def test_identical_texts_map_to_same_shard(spark):
    texts = [f"group {i % 30}" for i in range(120)] + [
        f"single {i}" for i in range(400)
    ]
    sharded_df = assign_shards(documents(spark, enumerate(texts)), 8, key="text")
    assert sharded_df.select("text", "shard").distinct().count() == 430


def test_hot_key_and_edge_case_rows_are_balanced_and_written_in_contiguous_slot_order(
    spark, tmp_path
):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(300)
    ]
    rows += [(None, None), (None, None), (1, "1"), (2, ""), (400, "long " * 50_000)]
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("shard", lit("replaced")), 8, key="text"
    )
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("shards/shard=*/*.parquet")):
        slots_by_shard[file.parent.name] += (
            pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        )
    assert list(slots_by_shard.values()) == [list(range(39))] + [list(range(38))] * 7
