"""Tests for suffix arrays and duplicate passages against naive sorting and window counting. All texts are synthetic."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm.repeats import cut_duplicate_spans, drop_duplicate_passages
from tarnhouse.llm.suffix_array import build_suffix_array
from tarnhouse.llm.windows import SortedWindows, SubstringHashes
from tests.llm.support import assert_columns_preserved, documents, generate_prose
from tests.support import assert_rows


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove every repeated byte window and return each row's ID, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                kept_bytes,
            )
        )
    return results


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"aab"])).map(b"".join)
)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text("ab \0", min_size=5, max_size=30).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_distinct_spans_contain_each_window_exactly_once(texts):
    def extract_windows(parts) -> list[bytes]:
        return [
            part[start : start + 5] for part in parts for start in range(len(part) - 4)
        ]

    spans = SortedWindows(texts, 5, SubstringHashes()).distinct()
    assert sorted(
        extract_windows(texts[i][start:end] for i, start, end in spans)
    ) == sorted(set(extract_windows(texts)))


def test_removed_spans_match_brute_force(spark):
    def generate_text(size: int, seed: str) -> str:
        return "".join(random.Random(seed).choices("abcdefgh \0", k=size))

    long_text = generate_prose(20_000, "long")
    split_text = generate_text(300, "split")
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 30_000,
        long_text,
        long_text[32_600:33_100],
        long_text[-300:],
    ]
    texts += [
        f"{marker}{generate_text(size, str(size))}{marker}"
        for size in (199, 200, 201)
        for marker in "12"
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        generate_text(250, "twice") + "-" + generate_text(250, "twice"),
    ]
    texts += [
        "é" + generate_text(220, "edge") + "é",
        "©" + generate_text(220, "edge") + "è",
    ]
    rows = [
        *enumerate(texts),
        *[(50, generate_prose(60, "row"))] * 2,
        (50, generate_prose(60, "id")),
    ]
    rows += [(None, long_text[:400]), (None, split_text[1:])]
    result_df = cut_duplicate_spans(documents(spark, rows)).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    assert_rows(result_df, brute_force_remove_repeats(rows, 200))


def test_skewed_buckets_are_split_without_missing_duplicates(spark):
    rng = random.Random(1)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = list(
        enumerate(
            [generate_noise() + "-shared part-" + generate_noise() for _ in range(600)]
            + [generate_prose(12, "copy")] * 300
        )
    )
    result_df = cut_duplicate_spans(
        documents(spark, rows), min_bytes=24, array_bytes=4096
    )
    assert_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_remove_repeats(rows, 24),
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    rows = [
        (1, "1é0123456789é"),
        (2, "2©0123456789è!"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (None, "other"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_duplicate_passages(docs_df, min_bytes=10)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "1"), (2, "2!"), *rows[3:]]
    )
    assert_columns_preserved(deduplicated_df)


def test_rejects_invalid_min_bytes(spark):
    with pytest.raises(ValueError, match="2 bytes"):
        cut_duplicate_spans(documents(spark, []), min_bytes=1)
