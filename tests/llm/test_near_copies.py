"""Tests for MinHash near-deduplication against a brute-force all-pairs comparison. All texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import least, lit

from tarnhouse.llm.columns import text_bytes
from tarnhouse.llm.crowds import find_skewed_buckets, prune_candidates
from tarnhouse.llm.minhash import SIGNATURE_VALUE, MinHash
from tarnhouse.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tarnhouse.llm.scratch import scratch_tables
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_words,
    generate_prose,
    find_connected_components,
)
from tests.support import assert_rows


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    comparable = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(comparable, 2)
        if 100 * len(x & y) >= 75 * len(x | y)
    ]
    roots = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edited_text(seed: str, length: int, *edit_positions: int) -> str:
    return " ".join(
        f"x{edit_positions}" if i in edit_positions else word
        for i, word in enumerate(generate_words(length, seed))
    )


def edge_case_rows() -> list[tuple]:
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "la " * 50,
        "la " * 9,
    ]
    texts += [
        make_numbered_words("tie", 0, 84),
        make_numbered_words("tie", 0, 64),
        make_numbered_words("under", 0, 84),
        make_numbered_words("under", 0, 63),
    ]
    texts += [
        make_numbered_words("chain", start, start + 104)
        for start in (50, 0, 30, 10, 40, 20, 60)
    ]
    texts += [
        generate_prose(30_000, "long"),
        generate_prose(30_000, "long") + " end",
        generate_prose(30_000, "long")[:90_000],
    ]
    texts += [generate_prose(60, "copy")] * 40 + [
        make_edited_text("close", 120, i) for i in range(60)
    ]
    texts += [
        make_edited_text("borderline", 130, i, (i * 7 + 31) % 130) for i in range(60)
    ]
    texts += [
        generate_prose(50, "passage") + " " + generate_prose(20 + i, i)
        for i in range(40)
    ]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "a b"), (None, None), (5000, "a b c"), (5000, "É")]


@pytest.mark.parametrize("block_shingles", [250_000, 5000])
def test_duplicate_clusters_match_brute_force(spark, block_shingles):
    rows = edge_case_rows()
    assert_rows(
        find_near_duplicates(documents(spark, rows), block_shingles=block_shingles),
        brute_force_deduplicate(rows),
    )


def make_boilerplate_text(variant_id: int, num_unique_words: int) -> str:
    """Build a shared 120-shingle passage followed by words unique to ``variant_id``."""
    return f"{make_numbered_words('form', 0, 124)} {make_numbered_words(f'own{variant_id}-', 0, num_unique_words)}"


def test_finds_all_duplicates_in_buckets_skewed_by_boilerplate(spark):
    texts = [make_boilerplate_text(i, 45 - i % 33) for i in range(400)]
    texts += [
        make_boilerplate_text(i, 60) + suffix
        for i in range(400, 420)
        for suffix in ("", " again")
    ]
    rows = [
        *enumerate(texts),
        (1000, make_numbered_words("form", 0, 100)),
        (0, None),
        (1, make_boilerplate_text(2, 44)),
    ]
    assert_rows(
        find_near_duplicates(documents(spark, rows), block_shingles=10_000),
        brute_force_deduplicate(rows),
    )


def test_prunes_documents_without_possible_match_from_skewed_buckets(spark):
    # Two documents match if they have at most 40 unique words combined. The last two are already known duplicates.
    texts = [
        make_boilerplate_text(*args)
        for args in [(0, 10), (1, 30), (2, 31), (3, 40), (4, 200), (5, 90), (5, 91)]
    ]
    docs_df = documents(spark, enumerate(texts)).select(
        "doc_id", text_bytes().alias("text")
    )
    members_df = docs_df.select(
        lit(0).alias("bucket"), "doc_id", least("doc_id", lit(5)).alias("family")
    )
    assert [
        find_skewed_buckets(members_df, threshold).count() for threshold in (4, 5)
    ] == [1, 0]
    with scratch_tables(spark, "test") as materialize:
        assert_rows(
            prune_candidates(members_df, docs_df, MinHash(), materialize).select(
                "doc_id", "leader"
            ),
            [(0, 0), (1, 0)],
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (4, None),
        (5, None),
        (6, ""),
        (None, "a b"),
        (7, "y"),
        (7, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A b"), (4, None), (5, None), (6, ""), (None, "a b"), (7, "x")],
    )
    assert_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(("shared", "surviving"), [(150, 500), (80, 0)])
def test_posterior_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, surviving
):
    minhash = MinHash()
    texts = [
        make_numbered_words(f"{pair}-", 0, size + 4)
        for pair in range(500)
        for size in (200, shared)
    ]
    signatures = np.array(
        [
            np.frombuffer(minhash.sketch(text.encode())[2], SIGNATURE_VALUE)
            for text in texts
        ]
    )
    pairs = np.arange(1000).reshape(500, 2)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 200, abs=0.01
    )
    assert len(minhash.prune(signatures, pairs)) == surviving
    assert (
        minhash.met_before(signatures, pairs, np.full(500, minhash.bands)).sum()
        >= surviving
    )
