"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in Spark expressions.

Each shard owns many virtual nodes on a hash ring, and a key maps to the next node clockwise from its hash. When a
shard is full, rows overflow to the following nodes. Rows in the same arc share a probe sequence, so the assignment is
computed from per-arc row counts alone (one per virtual node), and each row only needs its rank along the ring.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tarnhouse.functions.logic import named
from tarnhouse.llm.columns import array_literal
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.operators.joins import flag_matches
from tarnhouse.operators.ordering import number_rows

VIRTUAL_NODES = 256


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return sorted (signed 64-bit position, shard) pairs. A shard's positions do not depend on the other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard} {node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack, shard sizes differ by at
    most one. Adding a shard or a few rows leaves most rows in the same shard.

    Rows that share a ``key``, including null, are assigned before rows with unique keys, so a group is split only if
    such groups alone overflow a shard. Each group is ordered by ``doc_id``; duplicate rows each get their own slot.
    All columns are carried through a sort, so pass only those that are needed.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node at least, and the slack can't be negative."
        )
    positions, owners = zip(*build_hash_ring(num_shards, virtual_nodes), strict=True)
    payload_cols = df.drop("shard", "slot").columns
    sort_cols = ["position", "doc_id", "arrival"]
    with scratch_tables(df.sparkSession, "shards") as materialize:
        exprs = (
            xxhash64(named(key)),
            "doc_id",
            monotonically_increasing_id(),
            struct(*map(named, payload_cols)),
        )
        hashed = materialize(df.select(*exprs).toDF(*sort_cols, "row"))
        duplicate_keys = hashed.groupBy("position").count().filter(col("count") > 1)
        arc = _count_below(positions, col("position")) % len(owners)
        queue = when(col("grouped"), arc).otherwise(arc + len(owners))
        queued = flag_matches(
            hashed, materialize(duplicate_keys), "position", "grouped"
        ).withColumn("queue", queue)
        ranked = number_rows(queued, "rank", ["queue", *sort_cols])
    queue_sizes = dict(ranked.groupBy("queue").count().collect())
    runs = walk_ring(
        queue_sizes,
        owners,
        _shard_capacities(sum(queue_sizes.values()), num_shards, slack),
    ) or [(0, 0, 0)]
    run = element_at(
        array_literal(runs, "array<array<long>>"),
        _count_below([run[0] for run in runs], col("rank")),
    )
    row_offset, shard, first_slot = (col("run")[field] for field in range(3))
    return ranked.withColumn("run", run).select(
        "row.*",
        shard.cast("int").alias("shard"),
        (first_slot + col("rank") - row_offset - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def walk_ring(
    queue_sizes: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> list[tuple[int, ...]]:
    """Assign queued rows to shards, and return a (row offset, shard, first slot) tuple per run of consecutive rows.

    Queue q starts at virtual node ``q % len(owners)`` and is assigned in phase ``q // len(owners)``. Within a phase,
    every queue tries its own node before any probes the next, which minimizes overflow to other shards.
    """
    queues = sorted(queue_sizes)
    end_offsets = dict(
        zip(queues, accumulate(queue_sizes[queue] for queue in queues), strict=True)
    )
    loads, runs = [0] * len(capacities), []
    for phase in sorted({queue // len(owners) for queue in queues}):
        pending = {
            queue: queue_sizes[queue]
            for queue in queues
            if queue // len(owners) == phase
        }
        for step in count():
            for queue, remaining in pending.items():
                shard = owners[(queue + step) % len(owners)]
                if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((end_offsets[queue] - remaining, shard, loads[shard]))
                    loads[shard] += num_assigned
                    pending[queue] -= num_assigned
            if not (
                pending := {
                    queue: remaining
                    for queue, remaining in pending.items()
                    if remaining
                }
            ):
                break
    return sorted(runs)


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` that are less than ``value``, using binary search."""
    bounds = array_literal(list(sorted_values), "array<long>")
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(acc: Column, stride: Column) -> Column:
        return when(get(bounds, acc + stride - 1) < value, acc + stride).otherwise(acc)

    return aggregate(strides, lit(0), advance)
