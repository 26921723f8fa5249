"""Word shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash

from tarnhouse.llm.chances import binomial_quantile, min_trials_required

SIGNATURE_VALUE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 1024
# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads bits evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


class MinHash:
    """MinHash LSH parameters and signatures for near-duplicate detection.

    Documents are near-duplicates if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words
    per shingle) is at least ``threshold``. For a pair exactly at the threshold, ``miss_probability`` bounds the
    probability of sharing no band of ``band_rows`` values. It also bounds the posterior probability that a pair pruned
    after any batch of ``batch_rows`` values meets the threshold. The false negative rate drops quickly as similarity
    increases.
    """

    def __init__(
        self,
        threshold: float = 0.75,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
        band_rows: int = 5,
        batch_rows: int = 32,
        seed: int = 0,
    ):
        if not (
            0 < threshold <= 1
            and 0 < miss_probability < 1
            and min(shingle_words, band_rows, batch_rows) > 0
        ):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1, and sizes above 0."
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.band_rows = band_rows
        self.bands = min_trials_required(threshold**band_rows, miss_probability)
        num_hashes = self.bands * band_rows
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=(num_hashes, 1), dtype=np.uint32
            )
            | 1
        )
        self._batches = [
            slice(start, min(start + batch_rows, num_hashes))
            for start in range(0, num_hashes, batch_rows)
        ]
        # With a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1) posterior,
        # whose mass above t is the probability of at most m successes in n + 1 trials with success probability t.
        batch_miss_probability = miss_probability / len(self._batches)
        self._fewest_matches = [
            binomial_quantile(batch.stop + 1, threshold, batch_miss_probability)
            for batch in self._batches
        ]

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        """Return the lowercased word shingles. A text shorter than the shingle size forms a single shingle."""
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words)))),
            strict=False,
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the distinct shingle count, word digest and signature. The last two are None if there are no words."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        hashes = self.hashed_set(words)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(b" ".join(words)),
            self._signature(hashes),
        )

    def hashed_set(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a word sequence."""
        if not words:
            return np.empty(0, np.uint64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_size = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = _mix_bits(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def _signature(self, hashes: np.ndarray) -> bytes:
        values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), 2**32, np.uint64)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = self._multipliers * values[start : start + _SHINGLES_PER_BATCH]
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return (
            (_mix_bits(min_hashes) >> np.uint64(48)).astype(SIGNATURE_VALUE).tobytes()
        )

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare pairs of signatures batch by batch, dropping each as soon as its posterior rules it out."""
        matches = np.zeros(len(pairs), np.int64)
        for batch, min_matches in zip(self._batches, self._fewest_matches, strict=True):
            if not len(pairs):
                break
            matches += (
                signatures[pairs[:, 0], batch] == signatures[pairs[:, 1], batch]
            ).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def met_before(
        self, signatures: np.ndarray, pairs: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that already collide in a band earlier than ``band``."""
        value_matches = signatures[pairs[:, 0]] == signatures[pairs[:, 1]]
        band_matches = value_matches.reshape(
            len(pairs), self.bands, self.band_rows
        ).all(axis=2)
        return (band_matches & (np.arange(self.bands) < band[:, None])).any(axis=1)

    def is_similar(self, intersection_size: int, union_size: int) -> bool:
        """Check the Jaccard threshold using integer arithmetic to avoid rounding errors."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
