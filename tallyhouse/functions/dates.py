"""Date and time helpers for ``timestamp_ntz`` columns.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` first convert these to the session
time zone, which shifts times that fall in a DST gap. These helpers avoid that shift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_format,
    expr,
    hour,
    lit,
    month,
    timestamp_add,
    to_date,
    trunc,
    year,
)

MICROS_PER_SECOND = 1_000_000


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted month."""
    return trunc(to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def month_label(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def day_label(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd``."""
    return to_date(timestamp).cast("string")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert the timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - _epoch(), expr("INTERVAL '0.000001' SECOND")
    )


def epoch_to_date(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in ``time_zone``."""
    timestamp = timestamp_add("SECOND", seconds, _epoch())
    if time_zone != "UTC":
        timestamp = convert_timezone(lit("UTC"), lit(time_zone), timestamp)
    return to_date(timestamp)


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))
