"""All addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.pii import find_pii, redact_pii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    collect_records,
    read_texts,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    result = collect_by_doc_id(find_pii(documents(spark, list(enumerate(texts)))))
    return [result[doc_id]["pii"] for doc_id in range(len(texts))]


def test_mandatory_spans_match_reference_detectors_on_random_text(spark):
    rng = random.Random(1)
    fragments = "a@b.c _d@e.f @ . - + ( ) 1 00 255 256 1.2.3.4 4111111111111111 +49 😀 é order".split()
    texts = ["".join(rng.choices([*fragments, " ", "\n"], k=25)) for _ in range(1_500)]
    texts += EDGE_CASE_TEXTS + ["0000000000001.2.3.4 and 99999999999999999999.1.1.1"]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["mandatory"]
        ]
        assert sorted(actual) == sorted(find_reference_spans(text)), text


def test_redaction_depends_on_checksums_and_context(spark):
    redactions = {
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "4111 1111 1111 1111, ann@example.com": "[CARD], [EMAIL]",
        "call (212) 555-0147": "call [NATIONAL_PHONE]",
        "call +1 (212) 555-0147": "call [PHONE]",
        "SSN 123-45-6789": "SSN [US_SSN]",
        "routing number 123456780": "routing number [US_ROUTING]",
        "😀 10.0.0.1@example.org!": "😀 [EMAIL]!",
    }
    unchanged = [
        "pay to DE88 3704 0044 0532 0130 00 today",
        "4111 1111 1111 1112",
        "it was 212-555-0147",
        "invoice 123-45-6789",
        "SSN 666-45-6789",
        "routing number 123456781",
        "there were 123456780",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_doc_id(
        redact_pii(documents(spark, list(enumerate([*redactions, *unchanged]))))
    )
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == [
        *redactions.values(),
        *unchanged,
    ]


def test_context_adjusts_score_without_dropping_mandatory_spans(spark):
    spans_per_doc = collect_pii_spans(
        spark, ["version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is the server"]
    )
    assert [span["score"] for (span,) in spans_per_doc] == pytest.approx(
        [0.3, 0.6, 0.9]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    texts.append("é ann@example.com " * 20_000)
    result = collect_by_doc_id(redact_pii(documents(spark, list(enumerate(texts)))))
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert all(result[doc_id]["text"] == text for doc_id, text in enumerate(expected))


def test_preserves_duplicate_rows_null_ids_and_other_columns(spark):
    docs_df = documents(spark, [(None, "ann@example.com", None)] * 2)
    result_df = find_pii(docs_df)
    assert result_df.columns == docs_df.columns
    assert [len(row["pii"]) for row in collect_records(result_df)] == [1, 1]
    assert find_pii(documents(spark, [])).isEmpty()


def test_pii_detection_on_sample_documents(spark, sample_dir):
    result = collect_by_doc_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in read_texts(spark, sample_dir).items():
        spans, row = find_reference_spans(text), result[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )
