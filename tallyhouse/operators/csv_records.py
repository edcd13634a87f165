"""Parse CSV records into typed columns, with a rejection reason for each invalid record.

Spark's ``from_csv`` repairs stray quotes, cannot distinguish ``""`` from a missing value and
reports only that a record is corrupt. A bulk load must reject malformed quoting, preserve empty
strings and report why a record failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyhouse.operators.rows import with_column_once

# Matches a field and its trailing comma, anchored at the end of the previous match. A field is
# either fully double-quoted, with inner quotes doubled, or contains no quotes. The possessive
# quantifiers keep matching linear and prevent a stack overflow on long fields.
_NEXT_FIELD = r'\G((?:"[^"]*+")++|[^",]*+),'

# The only formats accepted for these types. A cast alone would also accept " 7" or "2024-1-1".
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    IntegralType: "-?[0-9]+",
    DateType: _DATE,
    TimestampNTZType: _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def parse_records(
    records: DataFrame, schema: StructType, text_col: str = "csv_text"
) -> DataFrame:
    """Parse fields by position into the columns of ``schema`` and add a rejection ``reason``.

    Empty records are dropped. The reason is null for a valid record; otherwise it is 'quoting',
    'field_count' or the name of the first column whose value is invalid for its type. Values are
    not trimmed. An unquoted empty field is null, and a quoted one is an empty string.
    """
    fields = regexp_extract_all(concat(text_col, lit(",")), lit(_NEXT_FIELD))
    tokenized = with_column_once(records.filter(col(text_col) != ""), "_fields", fields)
    raw_values = array(
        *(_unquote_field(get("_fields", index)) for index in range(len(schema)))
    )
    unquoted = with_column_once(tokenized, "_texts", raw_values)

    # Matching stops at the first badly quoted field, so the rejoined fields differ from the input.
    reason = when(array_join("_fields", ",") != col(text_col), "quoting").when(
        size("_fields") != len(schema), "field_count"
    )
    typed_values = {}
    for index, field in enumerate(schema):
        raw_value = col("_texts")[index]
        typed_values[field.name] = _try_cast_field(raw_value, field.dataType)
        reason = reason.when(
            raw_value.isNotNull() & typed_values[field.name].isNull(), field.name
        )
    return unquoted.withColumns({**typed_values, "reason": reason}).drop(
        "_fields", "_texts"
    )


def _unquote_field(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def _try_cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return raw_value
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(
                raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type)
            )
    return raw_value.try_cast(data_type)
