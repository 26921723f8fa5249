"""Candidate pruning for skewed LSH buckets, where many documents share a passage without being near-duplicates.

Pairwise comparison is quadratic in the bucket size. However, a document's overlap with another family is bounded by
the number of its shingles that occur outside its own family. Counting these is linear in the amount of text, and
proves for most documents in the bucket that no candidate can reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, struct

from tarnhouse.llm.minhash import MinHash
from tarnhouse.llm.scratch import Materializer
from tarnhouse.llm.tasks import map_rows
from tarnhouse.operators.joins import lookup

_SHINGLES_PER_ROW = 4096
_ROUNDING_MARGIN = 1e-9


def find_skewed_buckets(members: DataFrame, skew_threshold: int) -> DataFrame:
    """Return each ``bucket`` with more than ``skew_threshold`` rows outside its largest ``family``."""
    family_counts = members.groupBy("bucket", "family").count()
    buckets = family_counts.groupBy("bucket").agg(
        (F.sum("count") - F.max("count")).alias("strangers")
    )
    return buckets.filter(col("strangers") > skew_threshold).select("bucket")


def prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Keep the rows whose ``doc_id`` could match another ``family`` in its ``bucket``. No true match is dropped.

    Each row's ``leader`` is set to the eligible candidate with the highest size limit. The window runs over a
    bucket's distinct sizes rather than its documents.
    """
    with_limits = lookup(
        members,
        materialize(_compute_size_limits(members, texts, minhash, materialize)),
        "doc_id",
        "inner",
    )
    candidates = with_limits.select(
        "bucket", col("size").alias("limit"), struct("limit", "doc_id").alias("offer")
    )
    breakpoints = candidates.unionByName(
        with_limits.select("bucket", "limit"), allowMissingColumns=True
    )
    running_max = F.max(F.max("offer")).over(
        Window.partitionBy("bucket").orderBy("limit")
    )
    leaders = materialize(
        breakpoints.groupBy("bucket", "limit").agg(running_max.alias("partner"))
    )
    eligible = lookup(with_limits, leaders, ["bucket", "limit"], "inner").filter(
        col("size") <= col("partner.limit")
    )
    return eligible.select(
        *members.drop("leader").columns, col("partner.doc_id").alias("leader")
    )


def _compute_size_limits(
    members: DataFrame, texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Compute each document's shingle set ``size`` and the maximum set size of a match (``limit``).

    Documents with too little overlap with other families are dropped. Two sets reach a Jaccard similarity of t only
    if (1 + t) times the size of their intersection is at least t times the sum of their sizes.
    """

    def chunk_shingles(doc_id: int, family: int, text: bytes) -> Iterator[tuple]:
        hashes = minhash.hashed_set(text.lower().split()).view(np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_ROW):
            yield doc_id, family, len(hashes), hashes[start : start + _SHINGLES_PER_ROW]

    docs = lookup(
        members.select("doc_id", "family").distinct(), texts, "doc_id", "inner"
    )
    chunks = materialize(
        map_rows(
            docs,
            chunk_shingles,
            "doc_id long, family long, size long, shingles array<long>",
        )
    )
    shingles = chunks.select(
        "doc_id", "family", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("family") < F.max("family")).alias("common")
    )
    shared_shingles = materialize(shingle_flags.filter("common").select("shingle"))

    size = col("size")
    overlap = col("count")
    threshold = float(minhash.threshold) * (1 - _ROUNDING_MARGIN)
    overlap_counts = (
        lookup(shingles, shared_shingles, "shingle", "semi")
        .groupBy("doc_id", "size")
        .count()
    )
    limits = F.min(size).alias("size"), F.max(
        floor(overlap * (1 + 1 / threshold)) - size
    ).alias("limit")
    return (
        overlap_counts.filter(overlap >= threshold * size)
        .groupBy("doc_id")
        .agg(*limits)
    )
