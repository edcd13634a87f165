"""Text helpers."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, split


def split_on_commas(line: Column | str) -> Column:
    """Split a line on every comma, without quote handling or trimming."""
    return split(line, ",")


def without_byte_order_mark(line: Column | str) -> Column:
    """Strip the leading byte order mark (BOM) that some editors add to a file."""
    return regexp_replace(line, "\\A\ufeff", "")


def canonical_label(label: Column | str) -> Column:
    """Trim spaces, lowercase and NFC-normalize a label. Return null if the result is empty.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct labels.
    """

    # Nested so that it is pickled by value and executors do not need the library installed.
    @arrow_udf("string")
    def normalize_labels(labels: pa.Array) -> pa.Array:
        texts = labels.fill_null("").to_pylist()
        normalized = [
            unicodedata.normalize("NFC", text.strip(" ").lower()) or None
            for text in texts
        ]
        return pa.array(normalized, labels.type)

    return normalize_labels(label)
