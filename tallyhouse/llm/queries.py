"""Queries that run each corpus operator with production settings on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm import (
    language,
    mixing,
    neighbours,
    packing,
    paragraphs,
    pii,
    quality,
    repeats,
)
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on a 75% training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals, failed rules and whether it is kept after host filtering."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return quality.assess_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(f"signals.{name}" for name in signal_names),
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def tree_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the mandatory kinds."""
    kinds = [detector.kind for detector in pii.DETECTORS]
    mandatory_kinds = [
        detector.kind for detector in pii.DETECTORS if detector.mandatory
    ]
    scanned_docs = pii.find_pii(DOCUMENTS.read(spark, data_dir))
    return _build_span_report(
        scanned_docs, _sort_spans("pii", kinds, by=("rank", "start")), mandatory_kinds
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for ``SECRET_PATTERNS``."""
    scanned_docs = find_secrets(DOCUMENTS.read(spark, data_dir))
    spans = _sort_spans("secrets", [*SECRET_PATTERNS, "literal"], by=("start", "rank"))
    return _build_span_report(scanned_docs, spans, list(SECRET_PATTERNS))


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and report per-document results."""
    return repeats.remove_repeats(DOCUMENTS.read(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first occurrence."""
    return paragraphs.remove_repeated_paragraphs(
        DOCUMENTS.read(spark, data_dir)
    ).select(
        "doc_id",
        size("removed").cast("bigint").alias("n_spans"),
        _total_span_length("removed").alias("n_removed"),
        "removed",
        "text",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), MinHash(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``production_mix`` samples from each document, and into which shards."""
    return production_mix(DOCUMENTS.read(spark, data_dir)).account()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 2,048 words, keeping duplicates separate."""
    sequences = packing.pack(DOCUMENTS.read(spark, data_dir))
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


def production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Mix sources with cycling weights 5, 2, 1, a budget of 150% of all words and at most 2 epochs."""
    return mixing.mix_sources(
        docs, mixing.repeating_weights(5, 2, 1), volume=1.5, max_epochs=2
    )


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(spans_col, zero, lambda acc, span: acc + span.end - span.start)


def _sort_spans(spans_col: str, kinds: list[str], by: Sequence[str]) -> Column:
    """Sort spans by the keys in ``by``: 'start' and 'rank' (the kind's position in ``kinds``)."""

    def add_sort_keys(span: Column) -> Column:
        keys = {"start": span.start, "rank": array_position(lit(kinds), span.kind)}
        return struct(*(keys[name].alias(name) for name in by), span.alias("span"))

    return sort_array(transform(spans_col, add_sort_keys))["span"]


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: list[str]
) -> DataFrame:
    """Return a count per base kind, a digest of their spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
