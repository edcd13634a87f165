import itertools
import random
import zlib

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.crf import forward_backward
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpora import collect_by_doc_id, documents, collect_records

# Synthetic languages that all share the word "ok".
SYLLABLES = {
    "north": ["sk", "ol", "vik", "rn", "ø", "hav"],
    "south": ["ma", "ri", "ña", "lo", "que", "te"],
    "east": ["ко", "да", "мир", "ст", "но", "ли"],
}


def make_language_text(language, seed, n_words):
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)]
    return " ".join("ok" if i % 7 == 3 else word for i, word in enumerate(words))


def make_labelled_rows():
    return [
        (n, make_language_text(lang, n, 80), "web", lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, None, "north"),
        (90, "unlabelled", None, None),
        (91, "", "web", "south"),
    ]
    edge_cases.append((92, "ma" * 500_000, "web", "south"))
    return fit_language_model(documents(spark, make_labelled_rows() + edge_cases))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 4])
    potentials = rng.random((13, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for end, length in zip(np.cumsum(lengths), lengths):
        positions = np.arange(end - length, end)
        paths = [
            np.array(path, int) for path in itertools.product(range(3), repeat=length)
        ]
        weights = [
            potentials[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, prob in zip(paths, np.array(weights) / sum(weights)):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual_marginals, actual_counts = forward_backward(
        potentials, lengths, transitions, True
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_counts, transition_counts
    )


def test_segments_code_switched_text_and_labels_shared_words_by_context(spark, model):
    text = " ".join(
        [
            make_language_text("south", 100, 12),
            make_language_text("east", 101, 30),
            make_language_text("north", 102, 8),
        ]
    )
    (row,) = collect_records(identify_languages(documents(spark, [(1, text)]), model))
    segments = [tuple(segment.values()) for segment in row["segments"]]
    assert segments == [("south", 0, 12), ("east", 12, 30), ("north", 42, 8)]
    assert (row["lang_pred"], row["score"]) == ("east", pytest.approx(0.6, abs=0.02))


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        make_language_text("north", 1, 20_000)
        + "\n"
        + make_language_text("south", 2, 30_000)
        + " "
        + "ma" * 50_000
    )
    (row,) = collect_records(identify_languages(documents(spark, [(1, text)]), model))
    assert (row["lang_pred"], row["score"]) == ("south", pytest.approx(0.6, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "12 + 3 😀 ́"), (1, None)]
    result = collect_records(identify_languages(documents(spark, rows), model))
    assert [(r["lang_pred"], r["score"], r["segments"]) for r in result] == [
        ("und", 0, [])
    ] * 5


def test_model_is_independent_of_doc_ids_and_row_order(spark):
    renumbered = [
        (1_000 - n, text, "other", lang)
        for n, text, _, lang in make_labelled_rows()[::-1]
    ]
    original_model, renumbered_model = (
        fit_language_model(documents(spark, rows), rows_per_language=3)
        for rows in (make_labelled_rows(), renumbered)
    )
    assert np.array_equal(original_model.weights, renumbered_model.weights)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained = fit_language_model(documents(spark, []))
    (row,) = collect_records(
        identify_languages(documents(spark, [(1, "some words")]), untrained)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = collect_by_doc_id(DOCUMENTS.read(spark, sample_dir))
    result = collect_by_doc_id(queries.language_id(spark, sample_dir))
    held_out = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert result.keys() == ground_truth.keys()
    assert {doc_id for doc_id in result if result[doc_id]["held_out"]} == held_out
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == ground_truth[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in result.values())
