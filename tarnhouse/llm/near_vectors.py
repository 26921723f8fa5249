"""Near-duplicate embedding detection: collision counting on sorted projections, verified by cosine similarity.

Pairs are never shuffled; each task emits only a vector's degree and one edge that connects it to its component.
Two optimisations keep very large duplicate clusters cheap. Identical vectors are deduplicated to a single point.
Points within half the threshold angle of a pivot all match each other by the triangle inequality, so when such a ball
exceeds the block size, its points are only counted and are compared only with points outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tarnhouse.llm.collisions import CollisionSearch
from tarnhouse.llm.columns import sample_lowest_hashes
from tarnhouse.llm.components import (
    connected_components,
    find_component_roots,
    with_component_id,
)
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tasks import make_udf, map_groups, map_rows
from tarnhouse.llm.tiles import TILE_KEY, replicate_to_tiles, get_comparison_pairs
from tarnhouse.operators.joins import lookup, with_group_aggregates, drop_null_rows
from tarnhouse.operators.staging import stage

BLOCK_ROWS = 4096
CUTS_PER_PASS = 3
_QUERIES_PER_BATCH = 256
# Enough that a cluster with a few percent of all points is likely to contain a pivot.
_NUM_PIVOTS = 256
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    search: CollisionSearch | None = None,
    block_rows: int = BLOCK_ROWS,
    cuts_per_pass: int = CUTS_PER_PASS,
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id``, ``embedding`` and ``label``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Only vectors with the same label and dimension are
    compared, and the cosine threshold is inclusive. A row matches nothing if its id, label or vector is null, or if
    the vector is zero or has a null or non-finite element. Duplicate rows match each other, and rows that share an id
    share a component.

    Each task compares two blocks of about ``block_rows`` rows at a time. A large label is partitioned into cells
    multiple times, and each partitioning (cut) replicates its vectors; ``cuts_per_pass`` limits how many replicas are
    on executor disks at once. Neither setting affects the result.
    """
    if block_rows < 1 or cuts_per_pass < 1:
        raise ValueError("A block must hold a row at least, and a pass a cut.")
    search = search or CollisionSearch()
    input_df = vectors.select(
        col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    )
    # Vectors are shuffled in their input precision and upcast only inside tasks.
    stored = "<f4" if dict(input_df.dtypes)["embedding"] == "array<float>" else "<f8"
    with scratch_tables(vectors.sparkSession, "near-vectors") as materialize:
        packed = materialize(
            map_rows(
                input_df,
                partial(_pack_vector, stored),
                "vec_id long, space string, point binary, vector binary",
            )
        )
        point_aggregates = (
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        unique_points = materialize(
            drop_null_rows(packed, "point")
            .groupBy("space", "point")
            .agg(*point_aggregates)
        )
        points = materialize(_assign_cells(unique_points, stored, search, block_rows))
        cuts = range(points.agg(F.max(size("cells"))).first()[0] or 1)
        cut_batches = [
            cuts[start : start + cuts_per_pass] for start in cuts[::cuts_per_pass]
        ]

        balls = drop_null_rows(points, "ball").groupBy("ball")
        ball_aggregates = (
            count("*").alias("size"),
            F.sum("copies").alias("ball_copies"),
            F.min("first_id").alias("ball_id"),
        )
        points = lookup(
            points,
            materialize(balls.agg(*ball_aggregates).filter(col("size") > block_rows)),
            "ball",
        )
        search_cuts = partial(_search_cells, points, stored, search, block_rows)
        matches = reduce(
            DataFrame.union, [materialize(search_cuts(batch)) for batch in cut_batches]
        )

        degrees = matches.groupBy("point").agg(F.sum("links").alias("links"))
        implicit_degree = coalesce("ball_copies", "copies") - 1
        point_stats = points.join(degrees, "point", "left").select(
            "point",
            (implicit_degree + zeroifnull("links")).alias("n_links"),
            coalesce("ball_id", "first_id").alias("twin"),
        )
        with_degrees = materialize(
            lookup(packed.select("vec_id", "point"), point_stats, "point").drop("point")
        )
        edges = matches.select("first_id", "partner").union(
            with_degrees.select("vec_id", "twin")
        )
        result = with_degrees.select("vec_id", zeroifnull("n_links").alias("n_links"))
        return stage(
            with_component_id(
                result, "vec_id", connected_components(edges, materialize)
            ),
            "near-vectors",
        )


def _pack_vector(
    stored: str, vec_id: int | None, label: str | None, embedding: list | None
) -> list[tuple]:
    """Return a vector's id, ``space`` (dimension and label), ``point`` digest, and bytes in the ``stored`` dtype."""
    vector = np.array(embedding or [0], stored)
    if (
        vec_id is None
        or label is None
        or not np.isfinite(vector).all()
        or not vector.any()
    ):
        return [(vec_id, None, None, None)]
    space = f"{len(vector)} {label}"
    return [
        (
            vec_id,
            space,
            xxhash.xxh3_128_digest(space.encode() + vector.tobytes()),
            vector.tobytes(),
        )
    ]


def _unpack_unit_vectors(vector_bytes: Sequence[bytes], stored: str) -> np.ndarray:
    """Unpack one space's vectors and L2-normalise them in double precision, rescaling first to avoid overflow."""
    vectors = (
        np.frombuffer(b"".join(vector_bytes), stored)
        .reshape(len(vector_bytes), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    points: DataFrame, stored: str, search: CollisionSearch, block_rows: int
) -> DataFrame:
    """Add each point's ``cells``, unique ``number`` and ``ball`` (the first pivot within half the threshold angle)."""
    sample = sample_lowest_hashes(
        points.select("space", "vector", xxhash64("point").alias("draw")), _NUM_PIVOTS
    ).collect()
    pivot_ids = {
        row.space: np.flatnonzero([other.space == row.space for other in sample])
        for row in sample
    }
    pivots = {
        space: _unpack_unit_vectors([sample[i].vector for i in ids], stored)
        for space, ids in pivot_ids.items()
    }
    half_angle_cosine = math.cos(math.acos(search.threshold) / 2) + _ROUNDING_MARGIN

    def assign_point(
        space: str, vector: bytes, space_size: int
    ) -> tuple[np.ndarray, int | None]:
        (unit_vector,) = _unpack_unit_vectors([vector], stored)
        nearby_pivots = (
            pivot_ids[space][pivots[space] @ unit_vector >= half_angle_cosine].tolist()
            if space in pivot_ids
            else []
        )
        return search.cells(unit_vector, space_size / block_rows), min(
            nearby_pivots, default=None
        )

    assignment = make_udf(assign_point, "cells array<long>, ball long")(
        "space", "vector", "size"
    )
    assigned = with_group_aggregates(
        points, "space", count("*").alias("size")
    ).withColumn("place", assignment)
    return assigned.select(
        *points.columns, "place.*", monotonically_increasing_id().alias("number")
    )


def _search_cells(
    points: DataFrame,
    stored: str,
    search: CollisionSearch,
    block_rows: int,
    cuts: range,
) -> DataFrame:
    """Return each matched point's degree (``links``) and component root (``partner``) within each tile."""
    value_columns = ["point", "vector", "earlier_cells", "first_id", "copies", "family"]
    exploded = points.select("*", posexplode("cells").alias("cut", "cell")).filter(
        col("cut").isin(*cuts)
    )
    members = exploded.withColumns(
        {
            "bucket": concat_ws(" ", "cut", "cell", "space"),
            "family": when(col("ball_id").isNull(), col("number")).otherwise(
                -1 - col("ball")
            ),
            "weight": lit(1),
            "earlier_cells": F.slice("cells", 1, col("cut")),
        }
    )
    tiles = replicate_to_tiles(
        members.select("bucket", "weight", *value_columns), "point", block_rows
    )
    schema = "point binary, first_id long, links long, partner long"
    return map_groups(
        tiles,
        TILE_KEY,
        [*value_columns, "block"],
        partial(_search_tile, stored, search),
        schema,
    )


def _search_tile(
    stored: str, search: CollisionSearch, tile: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    digests, vector_bytes, *int_columns = zip(*rows, strict=True)
    earlier_cells, ids, copy_counts, cluster_ids, blocks = (
        np.array(column, np.int64) for column in int_columns
    )
    left, right, pair_mask = get_comparison_pairs(tile, blocks, cluster_ids)
    if not pair_mask.any():
        return
    unit_vectors = _unpack_unit_vectors(vector_bytes, stored)
    pair_mask &= search.candidates(unit_vectors[left], unit_vectors[right])
    degrees = np.zeros(len(digests))
    roots = np.arange(len(digests))
    for start in range(0, len(left), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        left_idx, right_idx = np.nonzero(
            search.verified(
                unit_vectors[left[batch]], unit_vectors[right], pair_mask[batch]
            )
        )
        pairs = np.stack([left[batch][left_idx], right[right_idx]])
        # Count a pair only in the first cell it shares, to avoid double counting.
        for cell in earlier_cells.T:
            pairs = pairs[:, cell[pairs[0]] != cell[pairs[1]]]
        degrees += np.bincount(
            pairs.ravel(), copy_counts[pairs[::-1].ravel()], len(digests)
        )
        roots = find_component_roots(len(digests), *roots[pairs])[roots]
    for row in np.flatnonzero(degrees):
        yield digests[row], int(ids[row]), int(degrees[row]), int(ids[roots[row]])
