"""MinHash signatures, LSH banding and verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from tallyhouse.llm.shingles import ShingleSets

# Reject a pair without exact verification if its signature match count is more than this many
# standard deviations below the count expected at the threshold.
_SIGNATURE_TOLERANCE = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding texts whose word shingles have Jaccard similarity >= ``threshold``.

    Uses the largest band size, given ``n_hashes`` hash functions, for which a pair exactly at the
    threshold fails to collide with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 384
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.chance_to_miss(1) > self.miss_rate:
            raise ValueError(
                f"{self.n_hashes} hashes cannot reach a miss rate of {self.miss_rate}"
            )

    def chance_to_miss(self, band_rows: int) -> float:
        """Return the false negative probability at the threshold for the given band size."""
        return (1 - self.threshold**band_rows) ** (self.n_hashes // band_rows)

    @property
    def band_rows(self) -> int:
        """The number of MinHash values per band."""
        band_sizes = range(1, self.n_hashes + 1)
        return max(
            rows for rows in band_sizes if self.chance_to_miss(rows) <= self.miss_rate
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one signature per set, using hashes ``a * x + b`` modulo 2**32 with odd ``a``."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )
        keys = sets.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(sets.bounds))
        starts = sets.bounds[non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.zeros((self.n_hashes, len(sets.bounds) - 1), np.uint32)
        for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray(min_hashes.T)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature to a row of 64-bit bucket keys, one per band."""
        band_rows = self.band_rows
        n_bands = self.n_hashes // band_rows
        rng = np.random.default_rng([self.seed, 1])
        weights = rng.integers(2**64, size=(n_bands, band_rows), dtype=np.uint64) | 1
        banded = signatures[:, : n_bands * band_rows].reshape(-1, n_bands, band_rows)
        return mix64((banded * weights).sum(axis=2)).view(np.int64)

    def links(
        self, sets: ShingleSets, components: np.ndarray, group_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield edges between ``components`` that have similar sets in the same group of rows.

        A pair must share a band, match on enough MinHash values, and pass an exact Jaccard check.
        Sets that are already connected are not compared, so the edges form a forest and a group
        of duplicates costs one comparison per row.
        """
        signatures = self.signatures(sets)
        bands = self.bands(signatures)
        std_dev = math.sqrt(self.n_hashes * self.threshold * (1 - self.threshold))
        min_matches = self.n_hashes * self.threshold - _SIGNATURE_TOLERANCE * std_dev
        verifier = _JaccardVerifier(sets, self.threshold)
        labels = components.copy()
        for start, end in pairwise(group_offsets.tolist()):
            for row in range(start, end - 1):
                candidates = (
                    row + 1 + np.flatnonzero(labels[row + 1 : end] != labels[row])
                )
                if not len(candidates):
                    break
                candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
                n_matches = (signatures[candidates] == signatures[row]).sum(axis=1)
                similar = verifier.similar(row, candidates[n_matches >= min_matches])
                row_label = int(labels[row])
                group_labels = labels[start:end]
                for label in set(labels[similar].tolist()):
                    group_labels[group_labels == label] = row_label
                    yield row_label, label


class _JaccardVerifier:
    """Checks exact Jaccard similarity using integer arithmetic and a shingle membership table."""

    def __init__(self, sets: ShingleSets, threshold: float) -> None:
        distinct, self._numbers = np.unique(sets.hashes, return_inverse=True)
        self._marked = np.zeros(len(distinct), np.int32)
        self._starts = sets.bounds
        self._sizes = np.diff(sets.bounds)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids = self._numbers[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        self._marked[shingle_ids] = 1
        hits = self._marked[
            self._numbers[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marked[shingle_ids] = 0
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(shingle_ids) + sizes - intersection
        return candidates[
            self._threshold.denominator * intersection
            >= self._threshold.numerator * union
        ]
