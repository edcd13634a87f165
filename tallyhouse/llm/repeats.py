"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

An index of the whole corpus would not fit in one task, so the corpus is indexed in shards:

1. Hash-partition documents into chunks and find the candidate spans that may be repeated
   (``anchors``). This shuffles only a few bytes per anchor.
2. Deduplicate identical candidate spans, leaving one row regardless of the number of copies.
3. Build one run-length index over the near-duplicate spans of an anchor group (``home``). Its
   matching statistics identify the windows that also occur under a smaller id (``run_index``).
4. Join the marked spans back to their chunks and remove them from the texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse import scratch
from tallyhouse.functions.numbers import total
from tallyhouse.llm import anchors
from tallyhouse.llm.anchors import Chunk
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    build_struct_lists,
    find_run_offsets,
    rebatch_by_key,
)
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.run_index import find_repeated_windows
from tallyhouse.operators.joins import join_lookup, join_skewed

CHUNK_BYTES = 4 * 1024**2
MAX_ANCHOR_GROUP_BYTES = 2 * 1024**2
_SHARD_BYTES = 128 * 1024
_CHUNKS_PER_BUCKET = 3
_ROW_OVERHEAD = 32
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
    max_home_bytes: int = MAX_ANCHOR_GROUP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and ``kept`` bytes per row.

    A UTF-8 byte is removed if it is in a substring of ``min_bytes`` that also occurs in a document
    with a smaller id. Matches use the original input and never cross documents. A removal may split
    a character. ``chunk_bytes`` and ``max_home_bytes`` bound task memory and do not affect results.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    (total_bytes,) = texts.agg(
        total(length("text").cast("bigint") + _ROW_OVERHEAD)
    ).first()
    n_chunks = total_bytes // chunk_bytes + 1
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks)).cast("int")
    chunks = texts.withColumn("chunk", chunk_id).repartition("chunk")

    result_dir = scratch.create_scratch_dir(docs.sparkSession, "repeats")
    with scratch.cleanup(), scratch.releasing_shuffles(docs.sparkSession):
        candidates = scratch.materialize(
            _find_candidate_spans(chunks, n_chunks, min_bytes, max_home_bytes)
        )
        repeated_spans = _mark_repeats(candidates, min_bytes, max_home_bytes)
        marked = candidates.join(
            repeated_spans.hint("shuffle_hash"), ["doc_id", "digest"], "left"
        )
        marked = scratch.materialize(
            marked.select("chunk", "length", "starts", "spans"), result_dir
        )
    return (
        chunks.groupBy("chunk")
        .cogroup(marked.groupBy("chunk"))
        .applyInArrow(
            _remove_marked_spans,
            f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
        )
    )


def _find_candidate_spans(
    chunks: DataFrame, n_chunks: int, width: int, max_home_bytes: int
) -> DataFrame:
    n_buckets = math.ceil(n_chunks / _CHUNKS_PER_BUCKET)
    max_copies = max_home_bytes // (2 * anchors.BLOCK_BYTES)
    anchor_responses = (
        chunks.groupBy("chunk")
        .applyInArrow(
            lambda rows: anchors.build_anchor_requests(rows, width, n_buckets),
            anchors.ANCHOR_REQUEST_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: anchors.resolve_anchor_requests(requests, max_copies),
            anchors.ANCHOR_RESPONSE_SCHEMA,
        )
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(anchor_responses.groupBy("chunk"))
        .applyInArrow(
            lambda rows, responses: anchors.extract_candidate_spans(
                rows, responses, width
            ),
            from_arrow_schema(anchors.CANDIDATE_SPAN_SCHEMA),
        )
        .withColumns({"digest": xxhash64("content"), "length": length("content")})
    )


def _mark_repeats(candidates: DataFrame, width: int, max_home_bytes: int) -> DataFrame:
    """Return the minimum ``doc_id``, ``digest`` and repeated ``spans`` of each distinct candidate."""
    grouped = candidates.groupBy("home", "digest", "length", "content")
    deduplicated = scratch.materialize(grouped.agg(F.min("doc_id").alias("doc_id")))
    oversized_groups = scratch.materialize(
        deduplicated.groupBy("home")
        .agg(F.sum("length").alias("size"))
        .where(col("size") > max_home_bytes)
    )

    def mark_shards(batches):
        for shard in rebatch_by_key(batches, "home", "content", _SHARD_BYTES):
            data, offsets = byte_view(shard["content"])
            starts = find_repeated_windows(
                data, offsets, shard["doc_id"].to_numpy(), width
            )
            coverage_deltas = np.zeros(len(data) + 1, np.int32)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + width] -= 1
            spans = _mask_to_spans(np.cumsum(coverage_deltas[:-1]) > 0, offsets)
            yield from shard.select(["doc_id", "digest"]).append_column(
                "spans", spans
            ).to_batches()

    repeated_spans = (
        join_lookup(deduplicated, oversized_groups, "home", "anti")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(mark_shards, f"doc_id bigint, digest bigint, spans {_SPANS_TYPE}")
    )
    if oversized_groups.isEmpty():
        return repeated_spans
    return repeated_spans.union(
        _mark_repeats_by_window(
            join_lookup(deduplicated, oversized_groups, "home", "semi"), width
        )
    )


def _mark_repeats_by_window(candidates: DataFrame, width: int) -> DataFrame:
    """Mark repeats in anchor groups too large to index, e.g. a short phrase in many contexts."""
    starts = sequence(lit(0).cast("bigint"), col("length") - width)
    windows = candidates.withColumn("start", explode(starts)).select(
        "doc_id",
        "digest",
        struct("start", (col("start") + width).alias("end")).alias("span"),
        substring("content", col("start") + 1, width).alias("window"),
    )
    first_occurrences = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    repeated_span = when(col("first") < col("doc_id"), col("span"))
    return (
        join_skewed(windows, first_occurrences, "window")
        .groupBy("doc_id", "digest")
        .agg(collect_list(repeated_span).alias("spans"))
    )


def _remove_marked_spans(rows, marked):
    """Remove a chunk's marked spans. A candidate is removed in full from all but its first document."""
    chunk = Chunk.of(rows)
    is_removed = np.zeros(len(chunk.data), bool)
    for candidate in marked.to_pylist():
        doc_ids = chunk.ids[chunk.row_at(candidate["starts"])].tolist()
        for start, doc_id in zip(candidate["starts"], doc_ids):
            if candidate["spans"] is None or doc_id > doc_ids[0]:
                is_removed[start : start + candidate["length"]] = True
                continue
            for span in candidate["spans"]:
                is_removed[start + span["start"] : start + span["end"]] = True
    kept_offsets = lengths_to_offsets(~is_removed)[chunk.bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(chunk.data[~is_removed])]
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "n_bytes": np.diff(chunk.bounds),
            "removed": _mask_to_spans(is_removed, chunk.bounds),
            "kept": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
    )


def _mask_to_spans(is_marked: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal runs of marked bytes in each string delimited by ``offsets``."""
    boundaries = np.union1d(find_run_offsets(is_marked), offsets)
    runs = np.flatnonzero(is_marked[boundaries[:-1]])
    starts = boundaries[runs]
    ends = boundaries[runs + 1]
    list_offsets = np.searchsorted(starts, offsets)
    string_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    return build_struct_lists(
        list_offsets, start=starts - string_starts, end=ends - string_starts
    )
