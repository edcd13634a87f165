"""Pack documents into fixed-capacity training sequences using best-fit bin packing with conflicts.

Only documents that exceed the capacity are split. The pieces are hash-partitioned into groups of a
few thousand, which spreads any large source or cluster evenly, and each group is packed with
best-fit decreasing. That wastes about one sequence per group. See Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import total
from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.expressions import NOT_SPACE, SPACE, let, text_or_empty, word_count
from tallyhouse.session import get_shuffle_partitions

SEPARATOR = "\n\n"
GROUP_DOCS = 4_096
# When sizing groups, a long document counts as one extra document per this many bytes.
_DOC_BYTES = 8_192
_PIECE_FIELDS = ["doc_id", "source", "first_word", "n_words", "n_chars"]
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_words bigint, pieces array<struct<doc_id: bigint, source: string, "
    "first_word: bigint, n_words: bigint, n_chars: int>>, text string"
)


@dataclass(frozen=True)
class PackingConstraints:
    """Limit each sequence to ``capacity`` words from at most ``max_sources`` sources.

    A sequence never contains two pieces from the same duplicate cluster, which would teach a model
    to copy. With ``distinct_sources``, it never contains two pieces from the same source either.
    """

    capacity: int = 2_048
    max_sources: int = 4
    distinct_sources: bool = False

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("A sequence needs room for a word and for a source")


def pack(
    docs: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str | None = None,
    group_docs: int = GROUP_DOCS,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``n_words``, ``pieces`` and joined ``text``.

    Each piece has ``doc_id``, ``source``, a 0-based ``first_word``, ``n_words`` and ``n_chars``;
    concatenating a document's pieces restores its text. ``cluster`` names a column of duplicate
    cluster ids, such as the components from ``find_near_duplicates``. Where there is no cluster id,
    identical texts form a cluster.

    Every row is packed exactly once, so duplicate rows are all packed, in separate sequences. A null
    text, or one without words, becomes a zero-word piece in no cluster. Null counts as a source, ids
    may be null, and other columns are ignored. Ties are broken by content, not by row order.
    """
    text = text_or_empty()
    (total_weight,) = docs.agg(
        total(floor(octet_length(text) / _DOC_BYTES) + 1)
    ).first()
    cluster_key = coalesce(col(cluster).cast("string"), text) if cluster else text
    pieces = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        xxhash64(cluster_key).alias("cluster"),
        _split_into_pieces(text, constraints.capacity).alias("pieces"),
    ).select("doc_id", "source", "cluster", inline_outer("pieces"))
    n_groups = total_weight // group_docs + 1
    group = pmod(xxhash64("doc_id", "first_word", "text"), lit(n_groups)).cast("int")
    return (
        pieces.withColumns({"group": group, "n_chars": length("text")})
        # Groups are few and large, so hash partitioning them would cause heavy task skew.
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(lambda table: _pack_group(table, constraints), _SEQUENCE_SCHEMA)
    )


def best_fit(
    items: Iterable[tuple[int, int, int]], constraints: PackingConstraints
) -> list[int]:
    """Return the id of the tightest feasible bin for each (size, source bit, cluster bit) item.

    Bins are sorted by residual capacity. The search starts at the first bin with enough capacity
    and skips bins whose bitmaps conflict with the item.
    """
    bins_by_residual: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []

    def is_compatible(bin_id: int, source: int, cluster: int) -> bool:
        if (
            cluster_masks[bin_id] & cluster
            or constraints.distinct_sources
            and source_masks[bin_id] & source
        ):
            return False
        return (source_masks[bin_id] | source).bit_count() <= constraints.max_sources

    assignments = []
    for size, source, cluster in items:
        for i in range(bisect_left(bins_by_residual, (size, 0)), len(bins_by_residual)):
            if is_compatible(bins_by_residual[i][1], source, cluster):
                residual, bin_id = bins_by_residual.pop(i)
                break
        else:
            residual, bin_id = constraints.capacity, len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        source_masks[bin_id] |= source
        cluster_masks[bin_id] |= cluster
        insort(bins_by_residual, (residual - size, bin_id))
        assignments.append(bin_id)
    return assignments


def _split_into_pieces(text: Column, capacity: int) -> Column:
    """Split the text after every ``capacity`` words."""

    def build_pieces(n_words: Column) -> Column:
        pattern = f"(?:{SPACE}*+{NOT_SPACE}++){{1,{capacity}}}+{SPACE}*+"
        parts = when(n_words > capacity, regexp_extract_all(text, lit(pattern), 0))
        return transform(
            parts.otherwise(array(text)),
            lambda part, i: struct(
                (i.cast("bigint") * capacity).alias("first_word"),
                least(n_words - i * capacity, lit(capacity)).alias("n_words"),
                part.alias("text"),
            ),
        )

    return let(word_count(text), build_pieces)


def _pack_group(pieces: pa.Table, constraints: PackingConstraints) -> pa.Table:
    tie_breakers = [
        (name, "ascending")
        for name in ("cluster", "doc_id", "first_word", "source", "text")
    ]
    pieces = (
        pieces.sort_by([("n_words", "descending"), *tie_breakers])
        .combine_chunks()
        .to_batches()[0]
    )
    sizes = pieces["n_words"].to_numpy()
    source_codes = pieces["source"].dictionary_encode("encode").indices.to_pylist()
    # Only the clusters with several pieces in this group need a bit.
    _, cluster_codes, counts = np.unique(
        pieces["cluster"], return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(counts > 1)[cluster_codes]
    has_bit = (counts[cluster_codes] > 1) & (sizes > 0)
    items = zip(
        sizes.tolist(),
        [1 << position for position in source_codes],
        [
            flag << position
            for flag, position in zip(has_bit.tolist(), bit_positions.tolist())
        ],
    )
    bins = np.array(best_fit(items, constraints))

    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order)
    offsets = find_run_offsets(bins[order])
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.arange(len(offsets) - 1),
            "n_words": np.add.reduceat(sizes[order], offsets[:-1]),
            "pieces": pa.ListArray.from_arrays(
                offsets, pieces.select(_PIECE_FIELDS).to_struct_array()
            ),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, pieces["text"]), SEPARATOR
            ),
        }
    )
