"""Deduplicate paragraphs across documents, keeping the first occurrence of each.

Each line is a paragraph. Candidates are found with MinHash LSH and verified by exact Jaccard
similarity, and all but the first paragraph of each connected component are removed.

A passage that was pasted into the middle of a paragraph leaves the two paragraphs dissimilar, so
no banding configuration finds it. Such passages are detected by fingerprinting instead, using the
minimum hash in each sliding window of phrases, as in Schleimer et al., "Winnowing" (2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from tallyhouse import scratch
from tallyhouse.llm.arrays import (
    byte_view,
    concat_ranges,
    sliding_minima,
    split_batches_by_size,
)
from tallyhouse.llm.expressions import NOT_SPACE, SPACE, let, replace_spans, prefix_scan
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import find_similar_components, compute_sketches
from tallyhouse.llm.shingles import split_words
from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.rows import all_not_null

# 16 bands of 4 hashes give 99.98% recall for pairs at the similarity threshold.
PARAGRAPH_MINHASH = MinHash(n_hashes=64, miss_rate=1e-3)
_BATCH_BYTES = 1024**2
# Rows that share an id are distinguished by ``edition``, a hash of the text.
_ROW_KEY = ["doc_id", "edition"]


def remove_repeated_paragraphs(
    docs: DataFrame,
    minhash: MinHash = PARAGRAPH_MINHASH,
    min_words: int = 20,
    passage_words: int | None = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and sorted, merged ``removed`` spans.

    A paragraph of at least ``min_words`` words is removed if it is transitively similar to one in a
    document with a smaller id, or earlier in the same document. Shorter paragraphs, such as
    headings, are kept. A passage of at least ``passage_words`` words that also occurs in a document
    with a smaller id is removed, except for at most 30% of ``passage_words`` at either end. Passages
    shorter than 70% of ``passage_words`` are always kept. Pass None to disable passage removal.

    Null and empty texts are returned unchanged, as are rows with a null id. Duplicate rows get the
    same result and are not deduplicated against each other. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), F.hash("text").alias("edition"), col("text")
    )
    output_dir = scratch.create_scratch_dir(docs.sparkSession, "spans")
    with scratch.cleanup(), scratch.releasing_shuffles(docs.sparkSession):
        valid_texts = texts.filter(all_not_null("doc_id", "text"))
        spans = _find_duplicate_paragraphs(valid_texts, minhash, min_words)
        if passage_words:
            spans = spans.unionByName(
                _find_duplicate_passages(valid_texts, passage_words)
            )
        spans_by_row = spans.groupBy(_ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        removals = scratch.materialize(
            spans_by_row.select(
                *_ROW_KEY, let(sort_array("spans"), _merge_spans).alias("removed")
            ),
            output_dir,
        )
    removed_spans = coalesce("removed", array())
    return texts.join(removals.hint("shuffle_hash"), _ROW_KEY, "left").select(
        "doc_id",
        replace_spans(col("text"), removed_spans, lambda span: lit("")).alias("text"),
        removed_spans.alias("removed"),
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, minhash: MinHash, min_words: int
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component."""
    output_dir = scratch.create_scratch_dir(texts.sparkSession, "spans")
    with scratch.cleanup():
        # Materialize the paragraphs so that their ids stay stable if tasks are rerun later.
        paragraphs = scratch.materialize(
            _extract_paragraphs(texts, min_words).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        sketches = scratch.materialize(compute_sketches(paragraphs, minhash))
        roots = find_similar_components(paragraphs, sketches, minhash)
        members = roots.union(roots.select("root", "root").distinct())
        occurrences = paragraphs.join(members.hint("shuffle_hash"), "id").select(
            "root", struct(*_ROW_KEY, "start", "end").alias("place")
        )
        first_occurrences = occurrences.groupBy("root").agg(
            F.min("place").alias("first")
        )
        duplicates = join_skewed(occurrences, first_occurrences, "root").filter(
            col("place") != col("first")
        )
        return scratch.materialize(duplicates.select("place.*"), output_dir)


def _extract_paragraphs(texts: DataFrame, min_words: int) -> DataFrame:
    def add_offsets(lines: Column) -> Column:
        lengths = transform(
            lines, lambda line, i: length(line) + (i < size(lines) - 1).cast("int")
        )
        return let(
            array_prepend(prefix_scan(lengths), 0),
            lambda offsets: transform(
                lines,
                lambda line, i: struct(
                    offsets[i].alias("start"),
                    offsets[i + 1].alias("end"),
                    line.alias("text"),
                ),
            ),
        )

    lines = texts.select(*_ROW_KEY, inline(let(split("text", "\n"), add_offsets)))
    return lines.filter(
        col("text").rlike(rf"\A(?:{SPACE}*+{NOT_SPACE}++){{{min_words}}}+")
    )


def _find_duplicate_passages(texts: DataFrame, passage_words: int) -> DataFrame:
    """Return the spans of fingerprinted phrases that also occur in a document with a smaller id."""

    def fingerprint_batches(batches):
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            yield _winnow_phrases(batch, passage_words)

    schema = "doc_id bigint, edition int, start int, end int, phrase bigint"
    phrases = scratch.materialize(texts.mapInArrow(fingerprint_batches, schema))
    shared_phrases = (
        phrases.groupBy("phrase")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    duplicates = join_skewed(phrases, shared_phrases, "phrase").filter(
        col("doc_id") > col("first")
    )
    return duplicates.select(*_ROW_KEY, "start", "end")


def _winnow_phrases(batch: pa.RecordBatch, passage_words: int) -> pa.RecordBatch:
    """Select the phrases with the minimum hash in each window of ``passage_words`` words."""
    window_size = 3 * passage_words // 10 + 1
    phrase_words = passage_words - window_size + 1
    data, text_offsets = byte_view(batch["text"])
    words = split_words(data, text_offsets)
    phrase_counts = np.maximum(np.diff(words.bounds) - phrase_words + 1, 0)
    phrase_starts = concat_ranges(words.bounds[:-1], phrase_counts)

    # Zeros separate the texts, so a window that crosses a text boundary selects no phrase.
    hashes = np.zeros(len(words.hashes), np.uint64)
    hashes[phrase_starts] = words.phrase_hashes(
        phrase_starts, phrase_words
    ) | np.uint64(1)
    minima = sliding_minima(np.pad(hashes, window_size - 1), window_size)
    max_of_minima = ~sliding_minima(~minima, window_size)
    selected = np.flatnonzero((hashes == max_of_minima) & (hashes > 0))

    row_indices = np.searchsorted(words.bounds, selected, side="right") - 1
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    byte_offsets = np.stack(
        [
            text_offsets[row_indices],
            words.starts[selected],
            words.ends[selected + phrase_words - 1],
        ]
    )
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "edition": batch["edition"].take(row_indices),
            "start": start - text_start,
            "end": end - text_start,
            "phrase": hashes[selected].view(np.int64),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge(running_max_ends: Column) -> Column:
        starts = F.filter(
            spans["start"],
            lambda start, i: (i == 0) | (start > get(running_max_ends, i - 1)),
        )
        ends = F.filter(
            running_max_ends,
            lambda end, i: coalesce(get(spans, i + 1).start > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(prefix_scan(spans["end"], greatest), merge)
