"""Column expressions for tokenizing text, locating regex matches and replacing spans.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
None of these expressions shuffle, and none are quadratic in text length or number of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
CONTEXT_CHARS = 40
_PAGE_CHARS = 1_024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative function (default: sum).

    The stride doubles on each pass. Appending to an accumulator instead would copy it once per
    element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(levels, initial, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches of ``pattern``, which must not match an empty string.

    Each match is a span with its ``value`` and up to ``CONTEXT_CHARS`` characters of context
    ``before`` and ``after`` it. The context is truncated at adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``.

    Spans may be unsorted. Overlapping spans are merged and use the first span's replacement.
    """

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        # Code point indexing scans from the start of a string, so scan only the relevant pages.
        first = (start / _PAGE_CHARS).cast("int")
        last = (end / _PAGE_CHARS).cast("int")
        page_text = array_join(F.slice(pages, first + 1, last - first + 1), "")
        return substring(page_text, start % _PAGE_CHARS + 1, end - start)

    def rebuild_text(edits: Column, offsets: Column, pages: Column) -> Column:
        segments = transform(
            edits,
            lambda edit, i: when(
                edit.start >= offsets[i],
                concat(slice_text(pages, offsets[i], edit.start), edit.new),
            ),
        )
        suffix = substring(text, element_at(offsets, -1) + 1, length(text))
        return concat(array_join(segments, ""), suffix)

    def apply_edits(edits: Column) -> Column:
        offsets = array_prepend(prefix_scan(edits["end"], greatest), 0)
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        return let(
            offsets,
            lambda ends: let(pages, lambda paged: rebuild_text(edits, ends, paged)),
        )

    def to_edit(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("longest_first"),
            span.end.alias("end"),
            replacement(span).alias("new"),
        )

    return let(
        sort_array(transform(spans, to_edit)),
        lambda edits: when(size(edits) > 0, apply_edits(edits)).otherwise(text),
    )


def kind_tag(span: Column) -> Column:
    """Return the placeholder for a redacted span, such as ``[EMAIL]``."""
    return concat(lit("["), upper(span.kind), lit("]"))
