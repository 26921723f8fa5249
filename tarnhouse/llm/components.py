"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tarnhouse.llm.scratch import Materializer
from tarnhouse.operators.joins import lookup

EDGES_PER_TASK = 1_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node in ``0 .. n_nodes - 1``, return the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract_within_tasks(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract each bounded chunk of edges into star graphs with the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for start in range(0, len(batch), links_per_task):
                buffer.append(batch.slice(start, links_per_task))
                n_buffered += len(buffer[-1])
                if n_buffered >= links_per_task:
                    yield _build_star_edges(buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield _build_star_edges(buffer)

    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    return edges.coalesce(n_partitions).mapInArrow(
        contract_partition, "node long, parent long"
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping.

    Each node is pointed at the minimum parent of its minimum parent, and its other edges are moved up to its parents.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = lookup(
        lookup(edges, min_parents, "node"),
        min_parents.toDF("parent", "grandparent"),
        "parent",
    )
    is_min_parent = col("parent") == col("smallest")
    src = when(is_min_parent, col("node")).otherwise(col("smallest"))
    dst = coalesce("grandparent", "parent")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("parent"),
        (~is_min_parent | col("grandparent").isNotNull()).alias("moved"),
    )


def connected_components(
    edges: DataFrame, materialize: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest ID in its connected component.

    ``edges`` is an undirected edge list with two ID columns. Duplicates, self-loops and edges with a null endpoint are
    ignored. Each iteration contracts edges within tasks and then halves the paths across tasks, so the iteration count
    is logarithmic in the longest path. A task only holds a bounded chunk of edges, regardless of component size.
    """
    edges = materialize(
        edges.toDF("node", "parent").filter(col("node") != col("parent"))
    )
    while True:
        edges = materialize(
            _hook_and_jump(
                materialize(
                    _contract_within_tasks(
                        edges.select("node", "parent"), links_per_task
                    )
                )
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("root")).distinct()


def with_component_id(
    df: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag that is true for the smallest ID in each component and for null IDs."""
    joined = lookup(df, components.toDF(id_column, "root"), id_column)
    new_columns = {
        "component_id": coalesce("root", id_column),
        "kept": col("root").isNull(),
    }
    return joined.withColumns(new_columns).drop("root")
