"""Unit vector similarity search by collision counting on random projections (query-aware LSH; Huang et al., 2015)."""

from __future__ import annotations

import math

import numpy as np

from tarnhouse.llm.chances import binomial_quantile, min_trials_required

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STDDEVS = 2
_MAX_CELL_BITS = 48


class CollisionSearch:
    """LSH search for pairs with a cosine similarity of at least ``threshold``.

    ``miss_probability`` bounds the false negative rate for a pair exactly at the threshold. Half of this error budget
    determines how many of the ``projections`` a pair must collide on. The other half determines the number of hash
    tables used to partition a large dataset into cells. Collisions are only counted within a cell.
    """

    def __init__(
        self,
        threshold: float = 0.98,
        miss_probability: float = 1e-5,
        projections: int = 32,
        seed: int = 0,
    ):
        if not (
            0 < threshold < 1 and 0 < miss_probability < 1 and 0 < projections < 256
        ):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1, projections below 256."
            )
        self.threshold = threshold
        self.projections = projections
        self._seed = seed
        self._miss = miss_probability / 2
        # The difference between two points' Gaussian projections is normal, with their Euclidean distance as stddev.
        self._reach = _WINDOW_STDDEVS * math.sqrt(2 - 2 * threshold)
        self.min_collisions = binomial_quantile(
            projections, math.erf(_WINDOW_STDDEVS / math.sqrt(2)), self._miss
        )
        p_same_side = 1 - math.acos(threshold) / math.pi
        self._cuts = np.array(
            [
                float(min_trials_required(p_same_side**bits, self._miss))
                for bits in range(_MAX_CELL_BITS)
            ]
        )
        self._drawn: dict[int, np.ndarray] = {}

    def _directions(self, count: int, dimensions: int) -> np.ndarray:
        if len(self._drawn.get(dimensions, ())) < count:
            self._drawn[dimensions] = np.random.default_rng(self._seed).standard_normal(
                (count, dimensions)
            )
        return self._drawn[dimensions][:count]

    def cells(self, unit_vector: np.ndarray, n_blocks: float) -> np.ndarray:
        """Return a vector's cell ID in each random-hyperplane hash table, for a dataset of ``n_blocks`` blocks.

        More hyperplanes give smaller cells but require more tables. The number of hyperplanes is chosen to minimise
        vector replication, and is zero for a small dataset.
        """
        bits = int(
            np.argmin(self._cuts * (1 + n_blocks / 2.0 ** np.arange(_MAX_CELL_BITS)))
        )
        n_tables = int(self._cuts[bits])
        hyperplanes = self._directions(
            self.projections + n_tables * bits, len(unit_vector)
        )[self.projections :]
        return (hyperplanes @ unit_vector > 0).reshape(n_tables, bits) @ (
            1 << np.arange(bits)
        )

    def candidates(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the (query, vector) pairs that collide on at least ``min_collisions`` projections.

        A vector collides with a query if it falls in the window around it. On a sorted projection, that window is the
        difference of two prefix bitsets. Counts are bit-sliced (one bitset per binary digit), so each machine word
        counts 64 pairs at once.
        """
        axes = self._directions(self.projections, queries.shape[1])
        shape = (len(queries), -(-len(vectors) // 64))
        # Offset the counters so that they overflow exactly when they reach min_collisions.
        width = self.min_collisions.bit_length()
        offset = 2**width - self.min_collisions
        *bit_slices, overflow = (
            np.full(shape, -(offset >> bit & 1), "<i8") for bit in range(width + 1)
        )
        for centres, positions in zip(axes @ queries.T, axes @ vectors.T, strict=True):
            order = np.argsort(positions)
            prefixes = np.zeros((len(order) + 1, shape[1]), "<i8")
            prefixes[np.arange(len(order)) + 1, order // 64] = 1 << order % 64
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            start, stop = np.searchsorted(
                positions[order], [centres - self._reach, centres + self._reach]
            )
            carry = prefixes[stop] ^ prefixes[start]
            for bit_slice in bit_slices:
                bit_slice ^= carry
                carry &= ~bit_slice
            overflow |= carry
        return np.unpackbits(
            overflow.view(np.uint8), axis=1, count=len(vectors), bitorder="little"
        ).view(bool)

    def verified(
        self, queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose double-precision cosine similarity meets the threshold."""
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        is_similar = np.zeros_like(candidates)
        is_similar[np.ix_(rows, columns)] = (
            queries[rows] @ vectors[columns].T >= self.threshold
        )
        return is_similar & candidates
