"""Resolve replacement chains to their final targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow ``node`` to ``target`` edges, one per node, until reaching a target with no outgoing edge.

    Returns each node's final ``target`` and number of ``hops``. If the path leads into a cycle, both are null
    and ``cyclic`` is true.

    Uses pointer jumping: each iteration extends a path by its target's path, doubling its length, so a chain
    of n edges needs about log2(n) joins. The shortest unresolved acyclic path always resolves in the next
    iteration, so once an iteration resolves nothing, all remaining paths lead into cycles.
    """
    initial_df = edges_df.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    paths_df = stage(initial_df, "walks")
    unresolved_count = paths_df.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        paths_df = stage(_jump_pointers(paths_df), "walks")
        unresolved_count, previous_count = (
            paths_df.filter(~col("ended")).count(),
            unresolved_count,
        )
    is_resolved = col("ended")
    return paths_df.select(
        "node",
        when(is_resolved, col("target")).alias("target"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    successors_df = paths_df.select(
        col("node").alias("target"), struct("target", "hops", "ended").alias("onward")
    )
    extended_df = lookup(
        paths_df.filter(~col("ended")), successors_df, "target"
    ).select(
        "node",
        coalesce("onward.target", "target").alias("target"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
    return paths_df.filter("ended").unionByName(extended_df)
