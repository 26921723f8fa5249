"""Tests for embedding near-deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tarnhouse.llm.collisions import CollisionSearch
from tarnhouse.llm.near_vectors import find_near_duplicate_vectors
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_near_duplicate_vectors_match_brute_force(frame, block_rows):
    rng = np.random.default_rng(0)

    def generate_cluster(count: int, stddev: float) -> np.ndarray:
        return normalize_vectors(rng.normal(size=16)) + stddev * rng.normal(
            size=(count, 16)
        )

    vectors = np.vstack(
        [
            generate_cluster(120, 0.01),
            generate_cluster(150, 0.04),
            generate_cluster(40, 0),
            generate_cluster(200, 5),
        ]
    )
    vectors *= rng.choice([1, 2, 1e-3], size=(len(vectors), 1))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, int(row.sum()) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in zip(ids.tolist(), adjacency, strict=True)
    ]
    embeddings_df = frame(
        SCHEMA, *zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True)
    )
    assert_rows(
        find_near_duplicate_vectors(embeddings_df, block_rows=block_rows), expected
    )


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (30, [1e300, 1e298], 1)]
    result_df = find_near_duplicate_vectors(with_clashing_columns(frame(SCHEMA, *rows)))
    assert_rows(
        result_df,
        [*singletons, (30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)],
    )


@pytest.mark.parametrize("projections", [1, 7, 32])
def test_bitset_collision_counts_match_brute_force(projections):
    search = CollisionSearch(0.7, 0.01, projections)
    queries, targets = np.split(
        normalize_vectors(np.random.default_rng(2).normal(size=(200, 3))), [70]
    )
    projection_matrix = np.random.default_rng(0).standard_normal((projections, 3))
    collisions = (
        np.abs((queries[:, None] - targets) @ projection_matrix.T)
        <= 2 * math.sqrt(2 - 2 * 0.7)
    ).sum(axis=2)
    assert np.array_equal(
        search.candidates(queries, targets), collisions >= search.min_collisions
    )


def test_candidates_meet_recall_target_at_threshold_and_exclude_dissimilar_pairs():
    rng = np.random.default_rng(1)
    search = CollisionSearch(miss_probability=0.05)
    queries, targets = normalize_vectors(rng.normal(size=(2, 1000, 64)))
    orthogonal = normalize_vectors(
        targets - (queries * targets).sum(axis=1, keepdims=True) * queries
    )
    targets = 0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal
    candidates = search.candidates(queries, targets)
    shares_cell = [
        (search.cells(a, 10**6) == search.cells(b, 10**6)).any()
        for a, b in zip(queries, targets, strict=True)
    ]
    assert 0.95 <= (candidates.diagonal() & shares_cell).mean() < 1
    assert candidates.sum() == candidates.diagonal().sum()
    assert len({search.cells(vector, 10**6)[0] for vector in queries}) > 900
