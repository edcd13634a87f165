"""Split standard CSV files of any size into records, preserving the original text.

A record is well formed if each field either has no double quotes or is fully quoted, in which case
it may contain line breaks. It ends at the first LF or CRLF outside quotes. A line that does not
start a well-formed record becomes its own record, so an unclosed quote cannot corrupt others.

Files are read as lines in parallel splits. Each line is classified independently for both starting
states (inside or outside quotes), and running totals over the file determine which state applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.running import (
    previous,
    running_sum,
    next_non_null,
    with_window_measures,
)
from tallyhouse.sources.text_lines import read_lines

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
# Lines of a multiline record: the first ends inside quotes, a continuation starts and ends inside
# quotes, and the last starts inside quotes and completes the record.
_MULTILINE_START_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}\z"
_MULTILINE_CONTINUATION_PATTERN = rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_QUOTE_PATTERN})?\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return ``(file_id, record_no, csv_text)`` for each record, without its line terminator."""
    line = col("line")
    is_boundary = ~line.rlike(_MULTILINE_CONTINUATION_PATTERN)
    can_start_multiline = line.rlike(_MULTILINE_START_PATTERN) & col(
        "will_close"
    ).eqNullSafe(True)
    # Closing a record takes precedence over opening one, so only every other candidate opens one.
    consecutive_starts = when(is_boundary & ~can_start_multiline, 0).otherwise(
        col("links") - zero_if_null("earlier")
    )
    record_continues = consecutive_starts % 2
    annotated_lines = with_window_measures(
        read_lines(spark, path, line_ending="\n"),
        ["file_id"],
        ["line_no"],
        {
            "will_close": next_non_null(
                when(is_boundary, line.rlike(_MULTILINE_END_PATTERN))
            )
        },
        {"links": running_sum(can_start_multiline.cast("int"))},
        {"earlier": previous(when(is_boundary & ~can_start_multiline, col("links")))},
        {"ended": running_sum(1 - record_continues)},
    )
    record_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return annotated_lines.groupBy(
        "file_id", (col("ended") + record_continues).alias("record_no")
    ).agg(regexp_replace(array_join(record_lines, "\n"), r"\r\z", "").alias("csv_text"))
