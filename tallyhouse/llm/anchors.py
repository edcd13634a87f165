"""Find candidate duplicate spans and route matching spans to the same index shard.

Each text window has an *anchor* (minimizer): the minimum hash of its shorter substrings. Identical
windows share an anchor, so a window whose anchor occurs once is unique and is never indexed.
Other windows are routed by the anchor's *home*, a shard key equal to the minimum hash label of the
text blocks containing it. The home is constant along a duplicated passage, so whole spans are
shuffled together.

The functions operate on *chunks*: tables of ``doc_id`` and ``text``, a few megabytes each.
Positions are byte offsets into a chunk's texts, concatenated in a deterministic order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64,
    mix64,
    concat_ranges,
    find_run_offsets,
    sliding_minima,
)

BLOCK_BYTES = 1_024
# Hash text in slabs that fit in the CPU cache, regardless of document length.
_SLAB_BYTES = 32 * 1024
# Sentinel values returned for an anchor in place of a home shard key.
UNIQUE, COMMON = 0, 1
# Fill value for null IDs, which sort last.
MAX_ID = 2**63 - 1

ANCHOR_REQUEST_SCHEMA = (
    "bucket int, chunk int, keys array<int>, labels array<int>, counts array<smallint>"
)
ANCHOR_RESPONSE_SCHEMA = "chunk int, bucket int, homes array<int>"
CANDIDATE_SPAN_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "home": pa.int64(),
        "content": pa.binary(),
        "doc_id": pa.int64(),
        "starts": pa.list_(pa.int64()),
    }
)


class Chunk(NamedTuple):
    """A chunk's sorted rows, with their IDs, concatenated text bytes and row offsets."""

    rows: pa.Table
    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Chunk:
        """Build a chunk whose layout is independent of the input row order."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows, rows["doc_id"].fill_null(MAX_ID).to_numpy(), *byte_view(rows["text"])
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def build_anchor_requests(rows: pa.Table, window_size: int, n_buckets: int) -> pa.Table:
    """Bucket a chunk's distinct anchors, each with its minimum label and block count."""
    chunk = Chunk.of(rows)
    starts, _, anchors = _find_anchor_runs(chunk, window_size)
    row_idx = chunk.row_at(starts)
    block_idx = ((starts - chunk.bounds[row_idx]) // BLOCK_BYTES).astype(np.uint64)
    labels = (
        mix64(chunk.ids[row_idx].view(np.uint64) * GOLDEN_GAMMA + block_idx) >> 34
    ).astype(np.int32) + 2
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    labels = labels[order]
    ids = chunk.ids[row_idx[order]]
    anchor_offsets = find_run_offsets(anchors)
    counts = np.diff(
        np.searchsorted(find_run_offsets(anchors, ids, labels), anchor_offsets)
    )
    anchors = anchors[anchor_offsets[:-1]]
    labels = np.minimum.reduceat(labels, anchor_offsets[:-1])

    # Anchors that collide on bucket and key are merged, which costs time but not correctness.
    buckets = ((anchors >> 32) * n_buckets >> 32).astype(np.int32)
    offsets = find_run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "chunk": pa.repeat(rows["chunk"][0], len(offsets) - 1),
            "keys": pa.ListArray.from_arrays(offsets, anchors.astype(np.int32)),
            "labels": pa.ListArray.from_arrays(offsets, labels),
            "counts": pa.ListArray.from_arrays(
                offsets, counts.clip(max=2**15 - 1).astype(np.int16)
            ),
        }
    )


def resolve_anchor_requests(requests: pa.Table, max_copies: int) -> pa.Table:
    """Resolve each anchor requested from a bucket to its home shard, ``UNIQUE`` or ``COMMON``.

    An anchor found in more than ``max_copies`` blocks is common and serves as its own shard key.
    This reduces skew by spreading a very frequent passage over as many shards as it has anchors.
    """
    keys, labels, counts = (
        requests[name].combine_chunks() for name in ("keys", "labels", "counts")
    )
    distinct_keys, key_idx = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    block_counts = np.bincount(key_idx, counts.flatten().to_numpy())
    min_labels = np.full(len(distinct_keys), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_labels, key_idx, labels.flatten().to_numpy())
    min_labels[block_counts > max_copies] = COMMON
    min_labels[block_counts == 1] = UNIQUE
    offsets = keys.offsets.to_numpy()
    shard_keys = pa.ListArray.from_arrays(offsets - offsets[0], min_labels[key_idx])
    return requests.select(["chunk", "bucket"]).append_column("homes", shard_keys)


def extract_candidate_spans(
    rows: pa.Table, responses: pa.Table, window_size: int
) -> pa.Table:
    """Return a chunk's distinct candidate spans with their ``starts`` and minimum ``doc_id``."""
    if not len(responses):
        return CANDIDATE_SPAN_SCHEMA.empty_table()
    chunk = Chunk.of(rows)
    starts, ends, anchors = _find_anchor_runs(chunk, window_size)
    resolved_keys = (
        responses.sort_by("bucket")["homes"].combine_chunks().flatten().to_numpy()
    )
    shard_keys = resolved_keys[np.unique(anchors, return_inverse=True)[1]]
    shard_keys = np.where(shard_keys == COMMON, anchors.view(np.int64), shard_keys)
    offsets = find_run_offsets(shard_keys, chunk.row_at(starts))
    spans = np.stack(
        [shard_keys[offsets[:-1]], starts[offsets[:-1]], ends[offsets[1:] - 1]], axis=1
    )

    data, starts_by_span = chunk.data.tobytes(), {}
    for shard_key, span_start, span_end in spans[spans[:, 0] != UNIQUE].tolist():
        for start in range(span_start, span_end, 2 * BLOCK_BYTES):
            content = data[
                start : min(start + 2 * BLOCK_BYTES, span_end) + window_size - 1
            ]
            starts_by_span.setdefault((shard_key, content), []).append(start)
    first_starts = np.array(
        [positions[0] for positions in starts_by_span.values()], np.int64
    )
    columns = [
        pa.repeat(rows["chunk"][0], len(starts_by_span)),
        [shard_key for shard_key, _ in starts_by_span],
        [content for _, content in starts_by_span],
        chunk.ids[chunk.row_at(first_starts)],
        list(starts_by_span.values()),
    ]
    return pa.table(columns, schema=CANDIDATE_SPAN_SCHEMA)


def _find_anchor_runs(
    chunk: Chunk, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(starts, ends, anchors)`` for runs of consecutive windows that share an anchor."""
    anchors = np.empty(len(chunk.data), np.uint64)
    for start in range(0, len(anchors), _SLAB_BYTES):
        slab = anchors[start : start + _SLAB_BYTES]
        slab[:] = _compute_anchors(
            chunk.data[start : start + _SLAB_BYTES + window_size], window_size
        )[: len(slab)]
    tail_lengths = np.minimum(np.diff(chunk.bounds), window_size - 1)
    anchors[concat_ranges(chunk.bounds[1:] - tail_lengths, tail_lengths)] = 0
    offsets = find_run_offsets(anchors)
    valid_runs = np.flatnonzero(anchors[offsets[:-1]])
    return (
        offsets[valid_runs],
        offsets[valid_runs + 1],
        mix64(anchors[offsets[valid_runs]]),
    )


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of the window at each position. Anchors are always nonzero."""
    hashes = sliding_uint64(data, extra=window_size) * GOLDEN_GAMMA
    hashes ^= hashes >> 29
    hashed_bytes = 8
    while 3 * hashed_bytes <= window_size:
        factor = GOLDEN_GAMMA + np.uint64(hashed_bytes)
        hashes = hashes[:-hashed_bytes] * factor + hashes[hashed_bytes:]
        hashed_bytes *= 2
    return sliding_minima(hashes, window_size - hashed_bytes + 1) | 1
