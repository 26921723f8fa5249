"""Removing passages that occur more than once in a corpus, found with suffix arrays of bounded size.

One suffix array over everything is not needed, as long as equal windows meet in the same small one:

1. Each window gets an anchor from its own bytes. Where an anchor occurs once in the corpus, nothing repeats.
2. Other windows go to their anchor's *home*, one of the places where it occurs. Neighbouring windows mostly share a
   home, so they travel as excerpts, and a copied passage is sent about once.
3. A task builds the suffix array of each home's excerpts. Its neighbours, compared byte by byte, are the repeats.
4. A home with too many bytes is split into parts. Each part passes on one of every distinct window, and these are
   searched again in the same way, until no home is split.

Hashes only choose where windows meet, so a collision can't make different windows count as equal.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    length,
    lit,
    pmod,
    shiftright,
    size,
    when,
    xxhash64,
)

from tarnhouse.llm.columns import (
    attach,
    pack_extra_columns,
    unique_column_name,
    text_bytes,
    unpack_extra_columns,
)
from tarnhouse.llm.scratch import Materializer, scratch_tables
from tarnhouse.llm.tasks import make_udf, map_groups, map_rows
from tarnhouse.llm.windows import (
    WINDOWS_PER_BATCH,
    Anchors,
    SortedWindows,
    SubstringHashes,
)
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage

MIN_BYTES = 200
ARRAY_BYTES = 512 * 1024
SPANS_TYPE = "array<struct<start: long, end: long>>"
# Rows are keyed by id and text hash, so ids may be null or duplicated.
_LOCATION_SCHEMA = "doc_id long, text_hash long, start long"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``start`` and ``end`` byte offsets of duplicate spans.

    Spans may overlap. They cover every substring of ``min_bytes`` that also occurs at another position, in the same
    row or any other, including its first occurrence. ``array_bytes`` is the approximate size limit of one suffix
    array; it bounds task memory and does not affect the result.
    """
    if min_bytes < 2 or array_bytes < 16 * min_bytes:
        raise ValueError(
            "A repeat must have 2 bytes or more, and a suffix array room for 16 repeats."
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        lit(0).cast("long").alias("start"),
        text_bytes().alias("content"),
    )
    # Even unmerged, this many windows fill only half a suffix array, so splitting a bucket always makes progress.
    bucket_windows = array_bytes // (2 * min_bytes)
    anchors = Anchors(min_bytes, max(1, min_bytes // 3))
    spans = []
    with scratch_tables(docs.sparkSession, "repeats") as materialize:
        while True:
            excerpts = materialize(
                _extract_candidate_excerpts(texts, anchors, bucket_windows, materialize)
            )
            part_counts = excerpts.groupBy("home").agg(
                ceil(F.sum("size") / array_bytes).alias("parts")
            )
            oversized_buckets = materialize(part_counts.filter(col("parts") > 1))
            results = materialize(
                _search_buckets(lookup(excerpts, oversized_buckets, "home"), min_bytes)
            )
            spans.append(results.filter(col("end").isNotNull()).drop("content"))
            if oversized_buckets.isEmpty():
                return stage(reduce(DataFrame.union, spans), "repeats")
            # Skew comes from windows that share an anchor but little else, so later passes anchor on the whole window.
            texts, anchors = results.filter(col("end").isNull()).drop("end"), Anchors(
                min_bytes, min_bytes
            )


def cut_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    array_bytes: int = ARRAY_BYTES,
) -> DataFrame:
    """Add ``removed_spans``, the maximal duplicate byte ranges, and ``kept_bytes``, the rest of the UTF-8 text.

    A span may start or end mid-character; ``whole_characters`` expands it to character boundaries. Null and short
    texts are unchanged, and long texts are searched in full. Identical rows count as duplicates of each other. Ids do
    not affect the result.
    """
    spans = find_duplicate_spans(docs, min_bytes, array_bytes)
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    temp_name = unique_column_name(docs, "repeats")
    temp_col = col(temp_name)
    remove_spans = make_udf(
        partial(_remove_spans, whole_characters),
        f"struct<spans: {SPANS_TYPE}, rest: binary>",
    )
    result_cols = {
        "removed_spans": temp_col["spans"],
        "kept_bytes": coalesce(temp_col["rest"], text_bytes()),
    }
    return (
        attach(
            docs,
            spans_by_doc,
            {"doc_id": col("doc_id"), "text_hash": xxhash64("text")},
            temp_name,
        )
        .withColumn(
            temp_name,
            remove_spans(when(temp_col.isNotNull(), text_bytes()), temp_col["spans"]),
        )
        .withColumns(result_cols)
        .drop(temp_name)
    )


def drop_duplicate_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate passages from ``text`` at character boundaries, and drop rows that become empty.

    Rows without duplicate passages, including those with null or empty text, are unchanged.
    """
    deduped = cut_duplicate_spans(
        pack_extra_columns(docs), min_bytes, whole_characters=True
    )
    is_unchanged = size("removed_spans") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept_bytes").cast("string"))
    return unpack_extra_columns(
        deduped.filter(is_unchanged | (length("kept_bytes") > 0)).withColumn(
            "text", text
        ),
        docs.columns,
    )


def _extract_candidate_excerpts(
    texts: DataFrame, anchors: Anchors, bucket_windows: int, materialize: Materializer
) -> DataFrame:
    """Cut out the windows whose anchor occurs more than once, with the ``home`` where they meet their like."""
    keyed = texts.filter(length("content") >= anchors.window_bytes).withColumn(
        "key", xxhash64("doc_id", "text_hash", "start", length("content"))
    )

    def find_anchors(key: int, content: bytes) -> Iterator[tuple]:
        return ((key, *arrays) for arrays in anchors.stretches(content))

    array_cols = ("anchor", "first", "stop", "occurrences")
    schema = ", ".join(["key long", *(f"{name} array<long>" for name in array_cols)])
    segment_arrays = materialize(
        map_rows(keyed.select("key", "content"), find_anchors, schema)
    )
    segments = segment_arrays.select("key", inline(arrays_zip(*array_cols)))
    bucket_id = shiftright("key", 1) + floor(col("first") / bucket_windows)
    buckets = segments.groupBy("anchor").agg(
        F.min(bucket_id).alias("home"), F.sum("occurrences").alias("total")
    )
    candidates = lookup(segments, buckets.filter(col("total") > 1), "anchor", "inner")
    candidates_by_key = materialize(
        candidates.groupBy("key").agg(
            collect_set(array("first", "stop", "home")).alias("stretches")
        )
    )
    return map_rows(
        lookup(keyed, candidates_by_key, "key", "inner").drop("key"),
        partial(_merge_adjacent_segments, anchors.window_bytes),
        f"home long, {_LOCATION_SCHEMA}, size long, content binary",
    )


def _merge_adjacent_segments(
    window_bytes: int,
    doc_id: int | None,
    text_hash: int,
    start: int,
    content: bytes,
    stretches: list[list[int]],
) -> Iterator[tuple]:
    """Merge consecutive segments that share a bucket into a single excerpt."""
    runs: list[list[int]] = []
    for first, stop, bucket in sorted(stretches):
        if (
            runs
            and runs[-1][1:] == [first, bucket]
            and stop - runs[-1][0] <= WINDOWS_PER_BATCH
        ):
            runs[-1][1] = stop
        else:
            runs.append([first, stop, bucket])
    for first, stop, bucket in runs:
        excerpt = content[first : stop + window_bytes - 1]
        if len(excerpt) >= window_bytes:
            yield bucket, doc_id, text_hash, start + first, len(excerpt), excerpt


def _search_buckets(excerpts: DataFrame, window_bytes: int) -> DataFrame:
    """Return duplicate spans (non-null ``end``) and, for split buckets, the ``content`` to search in the next pass."""
    salted = excerpts.withColumn(
        "part", pmod(xxhash64("doc_id", "text_hash", "start", "parts"), "parts")
    )
    values = ["content", "doc_id", "text_hash", "start"]
    schema = f"{_LOCATION_SCHEMA}, end long, content binary"
    return map_groups(
        salted,
        ["home", "part"],
        values,
        partial(_search_bucket, window_bytes, SubstringHashes()),
        schema,
    )


def _search_bucket(
    window_bytes: int, hashes: SubstringHashes, key: tuple, rows: Iterable[tuple]
) -> Iterator[tuple]:
    _, part = key
    locations: dict[bytes, Counter] = defaultdict(Counter)
    for content, *location in rows:
        locations[content][tuple(location)] += 1
    contents = list(locations)
    windows = SortedWindows(contents, window_bytes, hashes)
    for index, first, end in windows.repeated(
        [counts.total() for counts in locations.values()]
    ):
        for doc_id, text_hash, start in locations[contents[index]]:
            yield doc_id, text_hash, start + first, start + end, None
    if part is not None:
        for index, first, end in windows.distinct():
            doc_id, text_hash, start = next(iter(locations[contents[index]]))
            yield doc_id, text_hash, start + first, None, contents[index][first:end]


def _remove_spans(
    whole_characters: bool, text: bytes | None, spans: list[list[int]] | None
) -> tuple[list, bytes | None]:
    """Merge overlapping or adjacent spans, and return them with the remaining bytes."""
    if not spans:
        return [], None
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole_characters:
            start = _align_to_char_boundary(text, start, -1)
            end = _align_to_char_boundary(text, end, 1)
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    starts, ends = zip(*merged, strict=True)
    return merged, b"".join(
        text[first:stop]
        for first, stop in zip((0, *ends), (*starts, len(text)), strict=True)
    )


def _align_to_char_boundary(text: bytes, position: int, step: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
