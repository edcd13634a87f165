"""A run-length Burrows-Wheeler transform (BWT) index over one shard of strings.

The BWT of repetitive text has few runs of equal symbols. The suffix array is sampled only at run
boundaries, which is enough to recover each suffix's longest common prefix (LCP) with its
predecessor in suffix order. See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and
Optimal Text Searching in BWT-Runs Bounded Space" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import find_run_offsets

END, SEPARATOR, FIRST_BYTE = 0, 1, 2
_STREAM_POSITIONS = 65_536
_COMPARED_SYMBOLS = 16


class RunIndex(NamedTuple):
    """Index arrays with one entry per BWT run, in suffix order."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray
    head_matches: np.ndarray
    """LCP length between each run's first suffix and the previous run's last suffix."""

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        """Build the index. ``text`` must end with ``END`` and contain it nowhere else."""
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        first = suffix_array[run_offsets[:-1]]
        last = suffix_array[run_offsets[1:] - 1]
        lcp_lengths = np.concatenate(
            [[0], _common_prefix_lengths(text, first[1:], last[:-1])]
        )
        return cls(
            bwt[run_offsets[:-1]], np.diff(run_offsets), first, last, lcp_lengths
        )

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of text positions with the position and length of their longest matches.

        Each suffix is matched against the suffixes that sort before it. Within a run, a match
        continues that of the previous position, so only run heads start a new match.
        """
        text_order = np.argsort(self.first_suffixes)
        heads = self.first_suffixes[text_order]
        size = int(self.lengths.sum())
        for start in range(0, size, _STREAM_POSITIONS):
            positions = np.arange(start, min(start + _STREAM_POSITIONS, size))
            head_index = np.searchsorted(heads, positions, side="right") - 1
            run = text_order[head_index]
            offset = positions - heads[head_index]
            yield positions, self.last_suffixes[run - 1] + offset, self.head_matches[
                run
            ] - offset


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return the starts in ``data`` of ``width``-byte windows that also occur under a smaller id.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Windows never cross string boundaries.
    """
    text = np.insert(data.astype(np.uint16) + FIRST_BYTE, offsets[1:], SEPARATOR)
    text[-1] = END
    string_indices = np.repeat(np.arange(len(doc_ids)), np.diff(offsets) + 1)
    string_ends = offsets[1:] + np.arange(len(doc_ids))

    # Equal windows are adjacent in suffix order, so full-width matches link them to the first one.
    parent = np.arange(len(text))
    for positions, match_positions, lengths in RunIndex.build(
        text
    ).matching_statistics():
        is_full_match = (
            np.minimum(lengths, string_ends[string_indices[positions]] - positions)
            >= width
        )
        parent[positions[is_full_match]] = match_positions[is_full_match]
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent

    position_doc_ids = doc_ids[string_indices]
    min_doc_ids = position_doc_ids.copy()
    np.minimum.at(min_doc_ids, parent, position_doc_ids)
    repeat_positions = np.flatnonzero(min_doc_ids[parent] < position_doc_ids)
    return repeat_positions - string_indices[repeat_positions]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by increasingly long prefixes, packing as many ranks as fit into 63-bit keys."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // bits):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        keys = keys[order]
        ranks[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 63 // bits


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes. The two positions in a pair must differ."""
    windows = sliding_window_view(
        np.pad(text, (0, _COMPARED_SYMBOLS)), _COMPARED_SYMBOLS
    )
    lengths = np.zeros(len(left), np.int64)
    pending, depth = np.arange(len(left)), 0
    while len(pending):
        mismatches = windows[left[pending] + depth] != windows[right[pending] + depth]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = depth + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        depth = depth + _COMPARED_SYMBOLS
    return lengths
