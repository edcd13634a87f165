"""Hash the words and word shingles of a batch of texts directly from their Arrow buffers.

Words are runs of bytes delimited by ASCII whitespace, with A to Z lowercased.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    byte_view,
    sliding_uint64,
    mix64,
    concat_ranges,
)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def phrase_hashes(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``n_words`` words starting at each of ``start_indices``."""
        powers = np.cumprod(np.full(len(self.hashes), GOLDEN_GAMMA))
        inverses = np.cumprod(
            np.full(len(self.hashes), np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return mix64(
            (prefix_sums[start_indices + n_words] - prefix_sums[start_indices])
            * inverses[start_indices]
        )


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, flattened, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Tokenize the texts in a ``byte_view``, returning word hashes and offsets into ``data``."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # A word's hash is the sum of the hashes of its 8-byte blocks, each salted by its position.
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    n_blocks = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining_bytes = (np.repeat(ends, n_blocks) - block_starts).astype(np.uint64)
    blocks = sliding_uint64(lowercased)[block_starts] << (
        8 * (8 - np.minimum(remaining_bytes, 8))
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes * GOLDEN_GAMMA),
        lengths_to_offsets(n_blocks)[:-1],
    )
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. Shorter texts yield one, or none if blank."""
    words = split_words(*byte_view(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = words.phrase_hashes(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.repeat(np.minimum(n_words, width), n_shingles),
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])
