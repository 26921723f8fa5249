"""Task-local hashing and duplicate detection for text windows (fixed-length substrings)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tarnhouse.llm.suffix_array import build_suffix_array

# Maximum number of windows hashed, extracted or compared per batch.
WINDOWS_PER_BATCH = 32_768
# 2 ** 64 divided by the golden ratio: an odd base for polynomial hashes.
_HASH_BASE = 0x9E3779B97F4A7C15


class SubstringHashes:
    """Polynomial rolling hash that can hash any substring after a single pass over the text."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def of(
        self, text: bytes, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``text[start:end]`` for each pair of start and end offsets."""
        if len(text) > len(self._powers):
            self._powers = np.full(2 * len(text), _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                2 * len(text), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod() * np.uint64(_HASH_BASE)
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(text, np.uint8) * self._powers[: len(text)],
            out=prefix_sums[1:],
        )
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]


class Anchors:
    """Computes each window's anchor (minimizer): its smallest ``anchor_bytes`` substring hash. Equal windows share one."""

    def __init__(self, window_bytes: int, anchor_bytes: int):
        self.window_bytes = window_bytes
        self.anchor_bytes = anchor_bytes
        self._hashes = SubstringHashes()

    def stretches(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield runs of windows sharing an anchor, as arrays of hashes, starts, stops and anchor occurrence counts."""
        for offset in range(0, len(text) - self.window_bytes + 1, WINDOWS_PER_BATCH):
            chunk = text[offset : offset + WINDOWS_PER_BATCH + self.window_bytes - 1]
            hashes = self._hashes.of(
                chunk,
                slice(len(chunk) - self.anchor_bytes + 1),
                slice(self.anchor_bytes, None),
            )
            anchors = _sliding_minimum(
                hashes, self.window_bytes - self.anchor_bytes + 1
            )
            is_new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            starts = np.flatnonzero(is_new_anchor)
            # If the hash leaving the window still equals the minimum, count another occurrence of the anchor.
            is_new_anchor[1:] |= hashes[: len(anchors) - 1] == anchors[1:]
            occurrences = np.add.reduceat(is_new_anchor, starts, dtype=np.int64)
            stops = np.append(starts[1:], len(anchors))
            yield anchors[starts].view(
                np.int64
            ), starts + offset, stops + offset, occurrences


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _sort_by_suffix_array(
    text: bytes, starts: np.ndarray, window_bytes: int, hasher: SubstringHashes
) -> np.ndarray:
    """Sort window offsets using a word-level suffix array, which is much smaller than a byte-level one.

    Words are terminated by the text's most frequent byte, so they are prefix-free and word sequences sort in byte
    order. Windows that start with the same partial word are then ordered by the suffix that follows it.
    """
    byte_values = np.frombuffer(text, np.uint8)
    delimiter = bytes([np.bincount(byte_values).argmax()])
    words = [word + delimiter for word in text.split(delimiter)]
    word_ids = {word: word_id for word_id, word in enumerate(sorted(set(words)))}
    rank = np.zeros(len(words) + 1, np.int64)
    rank[build_suffix_array([word_ids[word] for word in words])] = np.arange(
        1, len(words) + 1
    )
    word_ends = np.append(np.flatnonzero(byte_values == delimiter[0]) + 1, len(text))
    word_indices = np.searchsorted(word_ends, starts, "right")
    partial_word_hashes = hasher.of(
        text, starts, np.minimum(word_ends[word_indices], starts + window_bytes)
    )
    return starts[np.lexsort([rank[word_indices + 1], partial_word_hashes])]


class SortedWindows:
    """Windows from multiple texts, sorted by their combined suffix array so that duplicates are adjacent."""

    def __init__(
        self, texts: Sequence[bytes], window_bytes: int, hasher: SubstringHashes
    ):
        joined = b"".join(texts)
        lengths = np.array([len(text) for text in texts])
        self._window_bytes = window_bytes
        self._bounds = np.concatenate([[0], lengths.cumsum()])
        self._text_at = np.repeat(np.arange(len(texts)), lengths)
        starts = np.flatnonzero(
            np.arange(len(joined)) + window_bytes <= self._bounds[self._text_at + 1]
        )
        self._starts = _sort_by_suffix_array(joined, starts, window_bytes, hasher)
        windows = np.ndarray(
            len(joined) - window_bytes + 1, f"S{window_bytes}", joined, strides=1
        )
        boundary_masks = [np.ones(1, bool)]
        for offset in range(0, len(self._starts), WINDOWS_PER_BATCH):
            batch = windows[self._starts[offset : offset + WINDOWS_PER_BATCH + 1]]
            boundary_masks.append(batch[1:] != batch[:-1])
        self._classes = np.flatnonzero(np.concatenate(boundary_masks))

    def repeated(self, text_counts: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Return the spans of windows that occur more than once, weighting each text by ``text_counts``."""
        occurrences = np.add.reduceat(
            np.array(text_counts)[self._text_at[self._starts]], self._classes
        )
        return self._spans(
            self._starts[
                np.repeat(
                    occurrences > 1, np.diff(self._classes, append=len(self._starts))
                )
            ]
        )

    def distinct(self) -> Iterator[tuple[int, int, int]]:
        """Return spans that together contain each distinct window exactly once."""
        return self._spans(np.minimum.reduceat(self._starts, self._classes))

    def _spans(self, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Merge consecutive windows into ``(text_index, start, end)`` spans, with byte offsets relative to the text."""
        is_selected = np.zeros(len(self._text_at) + 1, bool)
        is_selected[starts + 1] = True
        span_starts, run_stops = (
            np.flatnonzero(is_selected[1:] != is_selected[:-1]).reshape(-1, 2).T
        )
        text_ids = self._text_at[span_starts]
        span_starts = span_starts - self._bounds[text_ids]
        span_ends = run_stops + self._window_bytes - 1 - self._bounds[text_ids]
        return zip(
            text_ids.tolist(), span_starts.tolist(), span_ends.tolist(), strict=True
        )
