"""Near-duplicate document detection: MinHash LSH candidates, Bayesian pruning and exact Jaccard verification.

Documents with identical word sequences are deduplicated first. The search then runs in two passes, so a cluster of
near-duplicates costs about one comparison per member. The first pass compares each document only with the most
frequent leader (smallest id) of its buckets. The second compares every pair that shares a bucket and is not yet
connected, so no candidate is skipped. Between passes, buckets skewed by a common passage are pruned of documents that
provably have no match in them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, mode, sequence, substring, xxhash64

from tarnhouse.llm.columns import pack_extra_columns, text_bytes, unpack_extra_columns
from tarnhouse.llm.components import connected_components, with_component_id
from tarnhouse.llm.crowds import find_skewed_buckets, prune_candidates
from tarnhouse.llm.minhash import SIGNATURE_VALUE, MinHash
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tasks import map_groups, map_rows
from tarnhouse.llm.tiles import (
    TILE_KEY,
    TILE_SCHEMA,
    replicate_to_tiles,
    get_comparison_pairs,
)
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import lookup, drop_null_rows
from tarnhouse.operators.staging import stage

BLOCK_SHINGLES = 250_000
# Fixed per-document cost added to the shingle count. Bounds the rows per block, and therefore the pairs per tile.
_DOCUMENT_WEIGHT = 400
_PAIRS_PER_BATCH = 16_384
# With at least this many blocks of unconnected documents, counting a bucket's shingles is cheaper than comparing pairs.
_SKEW_THRESHOLD_BLOCKS = 2


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    Null or blank texts match nothing. Rows with a null id also match nothing; they are kept and have no component.
    Rows that share an id are treated as one document that can match on any of their texts, and each gets an output
    row. Texts are never truncated. Each task compares two blocks of about ``block_shingles`` shingles at a time; the
    block size doesn't affect the result.
    """
    minhash = minhash or MinHash()
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))

    def compute_sketch(doc_id: int | None, text: bytes) -> list[tuple]:
        return [(doc_id, *minhash.sketch(text))]

    with scratch_tables(docs.sparkSession, "near-copies") as materialize:
        sketches = materialize(
            map_rows(
                texts,
                compute_sketch,
                "doc_id long, n_shingles long, digest binary, signature binary",
            )
        )
        valid_sketches = drop_null_rows(sketches, ["doc_id", "digest"])
        unique_sketches = materialize(
            first_per_key(valid_sketches, "digest", col("doc_id"))
        )
        exact_matches = lookup(
            valid_sketches,
            unique_sketches.select("digest", col("doc_id").alias("original")),
            "digest",
            "inner",
        )

        members = materialize(_find_shared_buckets(unique_sketches, minhash))
        candidate_texts = materialize(
            lookup(
                texts, members.select("doc_id").distinct(), "doc_id", "semi"
            ).distinct()
        )
        find_edges = partial(
            _find_verified_edges,
            unique_sketches,
            candidate_texts,
            minhash,
            block_shingles,
        )

        components = materialize(
            connected_components(
                find_edges(_build_leader_buckets(members)), materialize
            )
        )
        clustered = _with_cluster_id(members, components)
        skewed_buckets = materialize(
            find_skewed_buckets(
                clustered, _SKEW_THRESHOLD_BLOCKS * block_shingles // _DOCUMENT_WEIGHT
            )
        )
        if not skewed_buckets.isEmpty():
            remaining = materialize(
                prune_candidates(
                    lookup(clustered, skewed_buckets, "bucket", "semi"),
                    candidate_texts,
                    minhash,
                    materialize,
                )
            )
            components = materialize(
                connected_components(
                    components.union(find_edges(_build_leader_buckets(remaining))),
                    materialize,
                )
            )
            members = lookup(members, skewed_buckets, "bucket", "anti").unionByName(
                remaining.drop("family")
            )
            clustered = _with_cluster_id(members, components)
        edges = components.union(find_edges(clustered)).union(
            exact_matches.select("doc_id", "original")
        )
        shingle_counts = sketches.select("doc_id", "n_shingles")
        return stage(
            with_component_id(
                shingle_counts, "doc_id", connected_components(edges, materialize)
            ),
            "near-copies",
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    unique_by_id = first_per_key(
        drop_null_rows(pack_extra_columns(docs), "doc_id"),
        "doc_id",
        col("text").asc_nulls_last(),
    )
    deduplicated = unpack_extra_columns(
        unique_by_id.join(duplicate_ids, "doc_id", "anti"), docs.columns
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _find_shared_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per document and LSH band shared with another. A bucket's ``leader`` is its smallest id."""
    band_bytes = minhash.band_rows * SIGNATURE_VALUE.itemsize
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    ).select(
        xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "doc_id",
        (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return lookup(
        banded, buckets.filter(col("size") > 1).drop("size"), "bucket", "inner"
    )


def _with_cluster_id(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's cluster id (``family``): the smallest id it is known to be connected to."""
    return (
        with_component_id(members, "doc_id", components)
        .withColumnRenamed("component_id", "family")
        .drop("kept")
    )


def _build_leader_buckets(members: DataFrame) -> DataFrame:
    """Build two-cluster buckets: a leader, and the documents that share more bands with it than with other leaders."""
    assignments = (
        members.filter(col("doc_id") != col("leader"))
        .groupBy("doc_id")
        .agg(
            mode("leader", deterministic=True).alias("bucket"),
            F.max("weight").alias("weight"),
        )
    )
    leaders = (
        assignments.groupBy("bucket")
        .agg(F.max("weight").alias("weight"))
        .withColumn("doc_id", col("bucket"))
    )
    leader_buckets = assignments.withColumn("family", lit(0)).unionByName(
        leaders.withColumn("family", lit(1))
    )
    return leader_buckets.withColumn("band", lit(0))


def _find_verified_edges(
    signatures: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_shingles: int,
    members: DataFrame,
) -> DataFrame:
    """Return verified edges between clusters in each bucket. Texts are shuffled to a tile only for unpruned pairs."""
    tiles = replicate_to_tiles(
        members.select("bucket", "band", "doc_id", "family", "weight"),
        "doc_id",
        block_shingles,
    )
    candidates = map_groups(
        lookup(tiles, signatures.select("doc_id", "signature"), "doc_id", "inner"),
        TILE_KEY,
        ["signature", "doc_id", "block", "family", "band"],
        partial(_prune_tile, minhash),
        f"{TILE_SCHEMA}, doc_id long, partners array<long>",
    )
    with_texts = lookup(candidates, texts, "doc_id", "inner")
    verify = partial(_verify_tile, minhash)
    return map_groups(
        with_texts,
        TILE_KEY,
        ["doc_id", "partners", "text"],
        verify,
        "doc_id long, partner long",
    )


def _prune_tile(
    minhash: MinHash, tile: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Return the documents in unpruned pairs. Each pair is listed under one document, in its first shared band."""
    signature_bytes, *int_columns = zip(*rows, strict=True)
    ids, blocks, cluster_ids, bands = np.array(int_columns, np.int64)
    signatures = np.frombuffer(b"".join(signature_bytes), SIGNATURE_VALUE).reshape(
        len(ids), -1
    )
    left, right, pair_mask = get_comparison_pairs(tile, blocks, cluster_ids)
    left_idx, right_idx = np.nonzero(pair_mask)
    candidates = np.column_stack([left[left_idx], right[right_idx]])
    adjacency: dict[int, list[int]] = {}
    for start in range(0, len(candidates), _PAIRS_PER_BATCH):
        pairs = minhash.prune(signatures, candidates[start : start + _PAIRS_PER_BATCH])
        for left_id, right_id in ids[
            pairs[~minhash.met_before(signatures, pairs, bands[pairs[:, 0]])]
        ].tolist():
            adjacency.setdefault(left_id, []).append(right_id)
            adjacency.setdefault(right_id, [])
    return (
        (*tile, doc_id, candidate_ids) for doc_id, candidate_ids in adjacency.items()
    )


def _verify_tile(
    minhash: MinHash, tile: tuple, rows: Iterable[tuple]
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets, adjacency = defaultdict(dict), {}
    for doc_id, candidate_ids, text in rows:
        adjacency[doc_id] = candidate_ids
        shingle_sets[doc_id][text] = np.fromiter(
            set(map(shingle_ids.__getitem__, minhash.shingles(text))), np.int64
        )
    clusters = {doc_id: [doc_id] for doc_id in shingle_sets}
    in_left = np.zeros(len(shingle_ids), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        in_left[left] = True
        intersection_size = int(np.count_nonzero(in_left[right]))
        in_left[left] = False
        return intersection_size > 0 and minhash.is_similar(
            intersection_size, len(left) + len(right) - intersection_size
        )

    for doc_id, candidate_ids in adjacency.items():
        for candidate_id in candidate_ids:
            if clusters[doc_id] is clusters[candidate_id]:
                continue
            if any(
                is_similar(*pair)
                for pair in product(
                    shingle_sets[doc_id].values(), shingle_sets[candidate_id].values()
                )
            ):
                smaller, larger = sorted(
                    (clusters[doc_id], clusters[candidate_id]), key=len
                )
                larger += smaller
                clusters.update(dict.fromkeys(smaller, larger))
                yield doc_id, candidate_id
