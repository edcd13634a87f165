"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_sort,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.expressions import (
    kind_tag,
    let,
    find_matches,
    replace_spans,
    prefix_scan,
    text_or_empty,
)

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
# Words before a number which suggest that it identifies a thing rather than a person.
NON_PII_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|isbn|sku|tracking|part|model"
)


@dataclass(frozen=True)
class Detector:
    """Detection rule for one ``kind`` of PII.

    ``score`` is the base score of a valid match, and ``context`` is a regex of the context words
    that raise it. A ``mandatory`` kind is reported regardless of its score. ``hint`` is a cheap
    prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str
    mandatory: bool = False
    hint: str = "[0-9]"


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return when((position % 2 == 0) & (digit < 9), digit * 2 % 9).otherwise(digit)

    return _digit_sum(value, luhn_term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether an IBAN has a plausible length and passes the mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return size(characters).between(15, 34) & (
        aggregate(characters, lit(0), update_remainder) == 1
    )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(value: Column, term: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term(digit, position)`` over all digits, with 1-based positions from the right."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    terms = transform(digits, lambda digit, i: term(digit.cast("int"), i + 1))
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _is_card(value: Column) -> Column:
    return length(_digits(value)).between(13, 19) & passes_luhn(value)


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_routing_number(value: Column) -> Column:
    weights = array(lit(3), lit(1), lit(7))
    return (
        _digit_sum(value, lambda digit, position: digit * weights[position % 3]) % 10
        == 0
    )


_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax"

# Lookbehinds and possessive quantifiers do not change the matches. They keep long runs of letters
# or digits from taking quadratic time or overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        score=0.9,
        context="e-?mail|mailto|contact",
        mandatory=True,
        hint="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        score=0.6,
        context="ip|address|host|client|server",
        mandatory=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.7,
        context="card|credit|debit|visa|mastercard|amex",
        mandatory=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(9, 15),
        score=0.6,
        context=_PHONE_WORDS,
        mandatory=True,
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        passes_mod97,
        score=0.8,
        context="iban|account|bank|transfer",
    ),
    Detector(
        "national_phone",
        r"[(0-9](?<![\w+.-].)[0-9]{2,3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: length(_digits(value)).between(10, 11),
        score=0.4,
        context=_PHONE_WORDS,
    ),
    Detector(
        "us_ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        score=0.5,
        context="ssn|social security|taxpayer",
    ),
    Detector(
        "us_routing",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        score=0.3,
        context="routing|aba|bank",
    ),
)


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Set the column ``pii`` to the ``pii_spans`` of each row's ``text``.

    Rows are processed independently, so duplicate rows, null ids and all other columns pass
    through. A null or empty text has no spans.
    """
    return docs.withColumn("pii", pii_spans(text_or_empty(), detectors, min_score))


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the PII in ``text`` with tags such as ``[EMAIL]``. Nulls are preserved."""
    spans = pii_spans(text_or_empty(), detectors, min_score)
    return docs.withColumn("text", replace_spans(col("text"), spans, kind_tag))


def pii_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans with ``kind``, ``score`` and ``mandatory``, sorted by start offset.

    Each kind uses leftmost, non-overlapping matching; a match that fails validation is dropped,
    not retried. A non-mandatory span must score at least ``min_score`` and must not be nested
    within another span.
    """

    def run_detectors(bound_text: Column, hint: str) -> Column:
        span_arrays = [
            _detect(bound_text, detector, min_score)
            for detector in detectors
            if detector.hint == hint
        ]
        return when(bound_text.rlike(hint), concat(*span_arrays)).otherwise(array())

    hints = dict.fromkeys(detector.hint for detector in detectors)
    spans = let(
        text,
        lambda bound_text: concat(*(run_detectors(bound_text, hint) for hint in hints)),
    )
    return let(array_sort(spans, _compare_spans), _drop_nested_spans)


def _detect(text: Column, detector: Detector, min_score: float) -> Column:
    def contains_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    def score_match(match: Column) -> Column:
        boost = contains_keyword(
            concat_ws(" ", match.before, match.after), detector.context
        )
        penalty = contains_keyword(match.before, NON_PII_CONTEXT_WORDS)
        score = F.round(detector.score + CONTEXT_WEIGHT * (boost - penalty), 6)
        return struct(
            lit(detector.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            greatest(least(score, lit(1.0)), lit(0.0)).alias("score"),
            lit(detector.mandatory).alias("mandatory"),
        )

    valid_matches = F.filter(
        find_matches(text, detector.pattern),
        lambda match: detector.is_valid(match.value),
    )
    spans = transform(valid_matches, score_match)
    return (
        spans
        if detector.mandatory
        else F.filter(spans, lambda span: span.score >= min_score)
    )


def _compare_spans(one: Column, other: Column) -> Column:
    return when(one.start == other.start, other.end - one.end).otherwise(
        one.start - other.start
    )


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        array_prepend(prefix_scan(spans["end"], greatest), 0),
        lambda running_max_ends: F.filter(
            spans, lambda span, i: span.mandatory | (span.end > running_max_ends[i])
        ),
    )
