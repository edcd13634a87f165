import random
import re
from collections import Counter

from tallyhouse.llm import queries
from tallyhouse.llm.quality import assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    make_random_text,
    collect_records,
    read_texts,
)


def compute_reference_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_for_edge_case_and_very_long_texts(spark):
    phrase = make_random_text(1, 8)
    texts = EDGE_CASE_TEXTS + [
        "a " * 8,
        "a " * 9,
        f"{phrase} # {phrase}",
        "a\n \na\na\r\n \n",
    ]
    texts += [
        make_random_text(2, 30_000) + "\n" + make_random_text(2, 10_000),
        "x" * 200_000,
    ]
    result = collect_by_doc_id(assess_quality(documents(spark, list(enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        assert (
            compute_reference_counts(text).items() <= result[doc_id]["signals"].items()
        )


def test_ngrams_sharing_only_prefix_and_suffix_are_not_repeats(spark):
    rng = random.Random(0)
    texts = ["a b c d e f g h a b w x y z g h"]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(120)]
    result = collect_by_doc_id(assess_quality(documents(spark, list(enumerate(texts)))))
    repeat_counts = [
        result[doc_id]["signals"]["n_repeat_words"] for doc_id in range(len(texts))
    ]
    assert repeat_counts == [
        compute_reference_counts(text)["n_repeat_words"] for text in texts
    ]
    assert repeat_counts[0] == 0 and any(repeat_counts)


def test_reports_each_failed_rule_by_name(spark):
    words = make_random_text(1, 60).split()
    texts_by_rule = {
        "too_short": make_random_text(2, 19),
        "repetitive": " ".join(words + words[:20]),
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join(
            f"menu\nhome\n{make_random_text(n, 10)}" for n in range(6)
        ),
        "stuttering": " ".join(f"{word} {word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
    }
    result = collect_by_doc_id(
        assess_quality(
            documents(
                spark,
                list(enumerate([*texts_by_rule.values(), make_random_text(3, 20)])),
            )
        )
    )
    assert [result[n]["failed_rules"] for n in range(7)] == [
        [name] for name in texts_by_rule
    ] + [[]]
    assert [result[n]["kept"] for n in range(7)] == [False] * 6 + [True]


def test_smoothed_failure_rate_rejects_spam_host_but_not_small_host(spark):
    page_counts = {f"site{n}.example": (n, 30) for n in range(12)}
    page_counts |= {"https://WWW.Spam.example/a": (60, 2), "spam.example": (30, 1)}
    page_counts |= {"small.example": (3, 1), None: (50, 1)}
    pages = [
        (text, source)
        for source, (n_failing, n_passing) in page_counts.items()
        for text in ["short"] * n_failing + [make_random_text(1, 30)] * n_passing
    ]
    result = collect_records(
        assess_quality(documents(spark, [(n, *page) for n, page in enumerate(pages)]))
    )
    passing_rows = [row for row in result if not row["failed_rules"]]
    assert [row["host"] for row in passing_rows if not row["kept"]] == [
        "spam.example"
    ] * 3
    failure_rates = {row["host"]: row["host_failure_rate"] for row in passing_rows}
    assert (
        0.25 < failure_rates["small.example"] < 0.6
        and 0.9 < failure_rates["spam.example"] < 90 / 93
    )
    assert failure_rates["site0.example"] > 0 and failure_rates[None] is None


def test_preserves_duplicate_rows_null_ids_and_requested_columns(spark):
    rows = [(1, make_random_text(1, 30))] * 2 + [
        (None, make_random_text(2, 30), None),
        (None, None, None),
    ]
    result = collect_records(
        assess_quality(documents(spark, rows), keep=["doc_id", "row", "kept"])
    )
    row_counts = Counter((row["doc_id"], row["row"], row["kept"]) for row in result)
    assert row_counts == {
        (1, "clash", True): 2,
        (None, "clash", True): 1,
        (None, "clash", False): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_host_quality_on_sample_documents(spark, sample_dir):
    result = collect_by_doc_id(queries.host_quality(spark, sample_dir))
    for doc_id, text in read_texts(spark, sample_dir).items():
        row = result[doc_id]
        assert compute_reference_counts(text).items() <= row.items()
        failed = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labels = collect_records(spark.read.parquet(f"{sample_dir}/labels.parquet"))
    labelled_rows = [(result[label["doc_id"]], label["quality"]) for label in labels]
    label_matches = [
        row["kept"] == expected
        for row, expected in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
