import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.run_index import RunIndex, find_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_random_text,
    collect_records,
    read_texts,
)

ID_TEXT_PAIRS = st.tuples(st.integers(0, 3), st.text("a\0", max_size=40))


def brute_force_remove_repeats(rows, width):
    """Return each row's expected doc_id, size in bytes, removed spans and remaining bytes."""
    first_rank, results = {}, []
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if first_rank.setdefault(data[offset : offset + width], rank) < rank:
                mask[offset : offset + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (doc_id, len(data), spans, bytes(b for b, m in zip(data, mask) if not m))
        )
    return results


def assert_matches_brute_force(spark, rows, width=50, **size_limits):
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            [tuple(span.values()) for span in r["removed"]],
            r["kept"],
        )
        for r in collect_records(
            remove_repeats(documents(spark, rows), width, **size_limits)
        )
    ]
    assert sorted(map(repr, actual)) == sorted(
        map(repr, brute_force_remove_repeats(rows, width))
    )


def test_bwt_of_repetitive_text_has_few_runs_and_is_invertible():
    text = np.array([*(make_random_text(1, 40) * 30).encode(), 0], np.uint16)
    index = RunIndex.build(text)
    assert len(index.symbols) < len(text) / 20
    bwt = np.repeat(index.symbols, index.lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = 0
    restored = []
    for _ in text:
        row = next_row[row]
        restored.append(bwt[next_row[row]])
    assert restored == text.tolist()


@settings(deadline=None, max_examples=300)
@given(st.lists(ID_TEXT_PAIRS, min_size=1), st.integers(1, 20))
def test_index_finds_windows_present_in_documents_with_lower_ids(docs, width):
    bounds = lengths_to_offsets([len(text) for _, text in docs])
    expected = [
        start + offset
        for start, (doc_id, text) in zip(bounds, docs)
        for offset in range(len(text) - width + 1)
        if any(
            text[offset : offset + width] in other_text
            for other_id, other_text in docs
            if other_id < doc_id
        )
    ]
    data = np.frombuffer("".join(text for _, text in docs).encode(), np.uint8)
    doc_ids = np.array([doc_id for doc_id, _ in docs])
    assert find_repeated_windows(data, bounds, doc_ids, width).tolist() == expected


def make_overlapping_rows():
    base = make_random_text(1, 400)
    passage = make_random_text(2, 30)
    texts = (
        [base] * 30
        + [replace_random_words(base, n, n % 9) for n in range(30)]
        + EDGE_CASE_TEXTS
    )
    texts += [
        f"{make_random_text(n, n % 7)} {passage} {make_random_text(-n - 0.5, 5)}"
        for n in range(100, 160)
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "z" * 30,
        "z" * 30,
        make_random_text(3, 20) * 40,
    ]
    texts += ["é" * 40, "è" + "é" * 25 + "ê", "a" * 30_000, "a" * 9_000 + "b"]
    rows = [(37 * n % 211 - 100, text) for n, text in enumerate(texts)]
    duplicate_rows = [(500, make_random_text(4, 50))] * 2 + [
        (500, make_random_text(4, 70)),
        (2**62, make_random_text(4, 60)),
    ]
    return (
        rows
        + duplicate_rows
        + [
            (None, base),
            (None, make_random_text(5, 40)),
            (None, make_random_text(5, 40)),
        ]
    )


@pytest.mark.parametrize("width", [50, 13])
def test_handles_duplicates_shared_passages_and_edge_case_rows(spark, width):
    assert_matches_brute_force(spark, make_overlapping_rows(), width)


@pytest.mark.parametrize("max_home_bytes", [20_000, 300])
def test_small_chunks_frequent_anchors_and_skew_do_not_affect_results(
    spark, max_home_bytes
):
    assert_matches_brute_force(
        spark,
        make_overlapping_rows(),
        chunk_bytes=10_000,
        max_home_bytes=max_home_bytes,
    )


def test_handles_very_long_texts(spark):
    assert_matches_brute_force(
        spark,
        [
            (2, make_random_text(1, 40_000)),
            (1, replace_random_words(make_random_text(1, 40_000), 1, 500)),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, make_random_text(1, 30)), (2, "")]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_exact_repeats_on_sample_documents(spark, sample_dir):
    result = collect_by_doc_id(queries.exact_repeats(spark, sample_dir))
    for doc_id, size, spans, remaining in brute_force_remove_repeats(
        read_texts(spark, sample_dir).items(), 50
    ):
        expected = [
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ]
        assert list(result[doc_id].values()) == expected
