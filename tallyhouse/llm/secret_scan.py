"""Find and redact credentials in documents that contain source code or configuration.

Secrets with a known format are matched by regex in Spark. Texts that mention a sensitive name
are also lexed, and each literal assigned to such a name is scored by the name's sensitivity and
by how closely the value resembles a real credential.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.assignments import find_sensitive_literals
from tallyhouse.llm.expressions import (
    kind_tag,
    let,
    find_matches,
    replace_spans,
    text_or_empty,
)

MIN_SCORE = 0.5
MIN_SECRET_CHARS = 6

# Patterns that are always reported: keyword assignments, cloud access keys and long hex strings.
ASSIGNMENT_PATTERN = """(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}

# Keywords in a name, weighted by how strongly they indicate a credential.
SENSITIVE_WORDS = {
    "password|passwd|passphrase|pwd|secret|credential": 1.0,
    "(?:api|access|private|signing|encryption|license|master|auth)[_.-]?key": 1.0,
    "token|bearer|authorization": 0.9,
    "pass|auth|salt|dsn": 0.7,
    "key": 0.55,
}
# Name suffixes that indicate metadata about a credential rather than the credential itself.
METADATA_WORDS = "name|id|file|path|dir|url|uri|type|length|size|count|field|label|prompt|header|env|policy|ttl"
# Placeholder values that are not real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)^(?:\$\w+|\$?\{.*\}|<.*>|%.*%|%\(\w+\)s|none|null|true|false|undefined|required)$"
    r"|change.?me|your[_ -]|placeholder|redacted|dummy|x{5}|\*{3}"
)

_LITERALS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "quoted": pa.bool_(),
            "target": pa.string(),
            "sensitivity": pa.float64(),
            "value_length": pa.int32(),
            "value": pa.string(),
        }
    )
)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Set the ``secrets`` column to the credential spans found in each row's ``text``.

    Each span has a ``kind``, a ``score`` and, for the kind 'literal', the ``target`` name it is
    assigned to. ``SECRET_PATTERNS`` matches are leftmost, non-overlapping per kind, and score 1.
    Spans are sorted by start offset, and spans of different kinds may overlap.

    Rows are processed independently, so duplicate rows, null ids and all other columns pass
    through. Null or empty text has no spans.
    """
    return docs.withColumn("secrets", _secret_spans(text_or_empty(), min_score))


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace the credentials in ``text`` with tags such as ``[HEX]``. Nulls are preserved."""
    spans = _secret_spans(text_or_empty(), min_score)
    return docs.withColumn("text", replace_spans(col("text"), spans, kind_tag))


def sensitivity_of(name: str) -> float:
    """Score from 0 to 1 how likely a variable or key with this name is to hold a credential."""
    normalized = re.sub(r"(?<=[a-z])(?=[A-Z])|[\W\d_]+", "_", name).lower().strip("_")
    if re.search(rf"(?:^|_)(?:{METADATA_WORDS})$|public", normalized):
        return 0.0
    weights = (
        weight
        for pattern, weight in SENSITIVE_WORDS.items()
        if re.search(rf"(?:^|_)(?:{pattern})s?(?:_|$)", normalized)
    )
    return max(weights, default=0.0)


def _secret_spans(text: Column, min_score: float) -> Column:
    pattern_spans = let(
        text,
        lambda source: concat(
            *(_pattern_spans(source, kind) for kind in SECRET_PATTERNS)
        ),
    )
    literal_spans = transform(
        _extract_literals(text),
        lambda literal: _build_span(
            literal, "literal", _score_literal(literal), literal.target
        ),
    )
    return sort_array(
        concat(
            pattern_spans, F.filter(literal_spans, lambda span: span.score >= min_score)
        )
    )


def _build_span(match: Column, kind: str, score: Column, target: Column) -> Column:
    return struct(
        match.start.alias("start"),
        match.end.alias("end"),
        lit(kind).alias("kind"),
        score.alias("score"),
        target.cast("string").alias("target"),
    )


def _pattern_spans(text: Column, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
            >= MIN_SECRET_CHARS
        )

    if kind == "assign":
        candidate_text = when(text.rlike("[:=]"), text).otherwise("")
        matches = F.filter(
            find_matches(candidate_text, ASSIGNMENT_PATTERN), meets_min_length
        )
    else:
        matches = find_matches(text, SECRET_PATTERNS[kind])
    return transform(
        matches, lambda match: _build_span(match, kind, lit(1.0), lit(None))
    )


def _extract_literals(text: Column) -> Column:
    """Run ``find_sensitive_literals`` and add each ``value``. Only candidate texts go to the UDF."""

    def parse_literals(source: str) -> list[tuple]:
        literals = find_sensitive_literals(source, sensitivity_of)
        return [(*literal, source[literal.start : literal.end]) for literal in literals]

    @arrow_udf(from_arrow_type(_LITERALS_TYPE))
    def lex(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_literals(source.as_py() or "") for source in texts], _LITERALS_TYPE
        )

    is_candidate = text.rlike("[:=<(#]") & text.rlike(
        f"(?i){'|'.join(SENSITIVE_WORDS)}"
    )
    return lex(when(is_candidate, make_valid_utf8(text)))


def _score_literal(literal: Column) -> Column:
    """Return the target's sensitivity multiplied by the value's plausibility as a credential."""
    value = literal.value
    n_char_classes = sum(
        value.rlike(pattern).cast("int")
        for pattern in ("[a-z]", ".[A-Z]", "[0-9]", r"[\W_]")
    )
    plausibility = (
        when(
            (literal.value_length < MIN_SECRET_CHARS)
            | value.rlike(PLACEHOLDER_PATTERN),
            0.0,
        )
        # Sentences and unquoted words are more likely to be prose or variable names.
        .when(value.rlike(r"^\p{Lu}\p{Ll}+ \p{L}+[ :.?!]"), 0.3)
        .when(~literal.quoted & value.rlike(r"^[\p{L}_.:!-]+$"), 0.3)
        .otherwise(
            least(0.4 + 0.1 * n_char_classes + literal.value_length / 80, lit(1.0))
        )
    )
    return F.round(literal.sensitivity * plausibility, 6)
