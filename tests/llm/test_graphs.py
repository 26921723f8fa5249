"""Tests for connected components, tiling and scratch tables."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from tarnhouse.llm.components import connected_components
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tiles import TILE_KEY, replicate_to_tiles, get_comparison_pairs
from tests.llm.support import find_connected_components
from tests.support import SimulatedCrash, assert_rows


def test_connected_components_merge_across_tasks(spark, frame):
    rng = random.Random(0)
    nodes = rng.sample(range(-(10**12), 10**12), 200)
    chain_edges = list(pairwise(nodes[:40]))
    star_edges = [(nodes[40], node) for node in nodes[41:120]]
    edges = (
        chain_edges
        + star_edges
        + star_edges[:5]
        + [tuple(rng.choices(nodes[120:], k=2)) for _ in range(50)]
    )
    rng.shuffle(edges)
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    with scratch_tables(spark, "test") as materialize:
        result_df = connected_components(
            frame("a long, b long", *edges, (1, None), (2, 2)),
            materialize,
            links_per_task=16,
        )
        assert_rows(result_df, expected)


def test_tiles_emit_cross_family_pairs_once_without_replicating_large_family(frame):
    rows = [("hot", i, -1 if i < 300 else i, 1) for i in range(305)]
    rows += [("mixed", i, i // 2, 1) for i in range(400, 460)]
    rows += [("small", i, i, 1) for i in range(500, 503)] + [
        ("alone", 600, 0, 1),
        ("alone", 601, 0, 1),
    ]
    tiled_rows = replicate_to_tiles(
        frame("bucket string, id long, family long, weight long", *rows), "id", 20
    ).collect()
    tiles, pairs = defaultdict(list), []
    for row in tiled_rows:
        tiles[tuple(row[name] for name in TILE_KEY)].append(
            (row.id, row.block, row.family)
        )
    for tile, members in tiles.items():
        ids, blocks, families = np.array(members).T
        left, right, pair_mask = get_comparison_pairs(tile, blocks, families)
        pairs += [
            tuple(sorted((ids[left[i]], ids[right[j]])))
            for i, j in np.argwhere(pair_mask)
        ]
    assert sorted(pairs) == [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert max(map(len, tiles.values())) <= 60
    assert set(Counter(row.id for row in tiled_rows if row.family == -1).values()) == {
        1
    }


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), scratch_tables(spark, "test") as materialize:
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
        raise SimulatedCrash
    assert not file.exists()
    assert spark.conf.getAll == original_conf
