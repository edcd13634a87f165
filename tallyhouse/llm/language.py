"""Word-level language identification, including code-switching within a document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    size,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    build_struct_lists,
    find_run_offsets,
    split_batches_by_size,
)
from tallyhouse.llm.crf import LanguageModel
from tallyhouse.llm.expressions import let, text_or_empty, words
from tallyhouse.operators.rows import all_not_null

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Limit on text bytes per batch times the number of languages, which determines task memory usage.
_BATCH_CELLS = 8 * 1024**2
_RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 600,
    words_per_row: int = 100,
    chars_per_row: int = 2_000,
) -> LanguageModel:
    """Train a model on a bounded sample of the rows with non-null ``text`` and ``lang``.

    Samples up to ``rows_per_language`` distinct texts per language and takes an excerpt of up to
    ``words_per_row`` words and ``chars_per_row`` characters from each. Both are selected by hashing
    the text, so the model is independent of ids and row order. Raises ValueError if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled_df.select("text", "lang").filter(all_not_null("text", "lang"))
    counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    def extract_excerpt(tokens: Column) -> Column:
        n_starts = greatest(size(tokens) - words_per_row + 1, lit(1))
        excerpt = F.slice(tokens, pmod(F.hash("text"), n_starts) + 1, words_per_row)
        return substring(concat_ws(" ", excerpt), 1, chars_per_row)

    # Downsample first so the window ranks only a few times the sample size for any language.
    rates = [4 * rows_per_language / count for count in counts.values()]
    rate_by_lang = map_from_arrays(lit(list(counts)), lit(rates)).cast(
        "map<string, double>"
    )
    sort_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    sample_key = pmod(xxhash64("text", lit(1)), lit(2**52)) / 2**52
    sample = (
        valid_df.filter(sample_key < rate_by_lang[col("lang")])
        .select(
            "lang",
            sort_key.alias("lot"),
            let(words(col("text")), extract_excerpt).alias("text"),
        )
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("rank") <= rows_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    languages = sample["lang"].combine_chunks().dictionary_encode()
    tokens, lengths = _tokenize(sample["text"].combine_chunks())
    labels = np.repeat(languages.indices.to_numpy(), lengths)
    names = tuple(languages.dictionary.to_pylist()) or (UNDETERMINED,)
    return LanguageModel.fit(names, tokens, labels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``segments`` for each row's full ``text``.

    ``lang_pred`` is the language with the highest expected word count, with ties going to the first
    by name. ``score`` is its fraction of the words that contain a letter. ``segments`` lists runs
    of words with the same most likely ``lang``, as a zero-based ``first_word`` and ``n_words``.

    Text that is null or has no letters is labelled 'und', with score 0 and no segments, as is all
    text if the model had no training data. Rows are processed independently regardless of id, and
    other columns are ignored.
    """

    def predict_batches(batches):
        for batch in split_batches_by_size(
            batches, "text", _BATCH_CELLS // max(len(model.languages), 4)
        ):
            yield _predict_batch(batch, model)

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("bigint"), text).mapInArrow(
        predict_batches, _RESULT_SCHEMA
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercase words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return tokens.filter(is_word), np.diff(offsets)


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    tokens, lengths = _tokenize(batch["text"])
    probs, has_letter = model.marginals(tokens, lengths)
    row_idx = np.repeat(np.arange(len(batch)), lengths)
    counts = np.stack(
        [np.bincount(row_idx, p * has_letter, len(batch)) for p in probs.T], axis=1
    )
    is_known = (counts.sum(axis=1) > 0) & (model.languages != (UNDETERMINED,))
    names = pa.array([*model.languages, UNDETERMINED])

    labels = probs.argmax(axis=1)
    run_offsets = find_run_offsets(row_idx, labels)
    known_runs = np.flatnonzero(is_known[row_idx[run_offsets[:-1]]])
    segment_starts = run_offsets[known_runs]
    row_offsets = lengths_to_offsets(lengths)
    segments = build_struct_lists(
        np.searchsorted(segment_starts, row_offsets),
        lang=names.take(labels[segment_starts]),
        first_word=segment_starts - row_offsets[row_idx[segment_starts]],
        n_words=np.diff(run_offsets)[known_runs],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": names.take(
                np.where(is_known, counts.argmax(axis=1), len(names) - 1)
            ),
            "score": is_known
            * counts.max(axis=1)
            / np.where(is_known, counts.sum(axis=1), 1.0),
            "segments": segments,
        }
    )
