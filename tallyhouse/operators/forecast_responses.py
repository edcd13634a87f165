"""Validate and flatten the saved JSON responses of the weather service.

A response is *valid* if it is a single JSON object whose ``daily`` array has at least seven
entries, and every entry, even after the seventh, has a timestamp and three finite temperatures.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    raise_error,
    size,
    transform,
    when,
)

from tallyhouse.functions.dates import epoch_to_date
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.rows import with_column_once

FORECAST_DAYS = 7
VALID_STATUS = "sound"
TEMPERATURE_COLUMNS = ("day_temp", "min_temp", "max_temp")

_DAILY_SCHEMA = "daily: array<struct<dt: bigint, temp: struct<day: double, min: double, max: double>>>"
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized so that it cannot collide with a key in a response.
_SENTINEL = f"fence_{uuid.uuid4().hex}"


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Validate each ``body``, adding its ``status``, ``entries`` count and, if valid, ``daily``.

    The status is 'sound' for a valid body, otherwise the first match among 'no_body', 'not_json',
    'no_daily', 'too_short' and 'bad_entry'. Valid bodies are parsed once; only invalid ones are
    parsed again to classify the failure.
    """
    body = col("body")
    daily = col("daily")
    entries = col("entries")
    parsed = with_column_once(
        responses, "_daily", _parse_single_json_object(body, _DAILY_SCHEMA)["daily"]
    )
    is_valid = (size("_daily") >= FORECAST_DAYS) & forall("_daily", _is_valid_entry)
    validated = with_column_once(parsed, "daily", when(is_valid, col("_daily")))

    # These expressions short-circuit for a valid body, so it is not parsed again.
    is_object = daily.isNotNull() | _parse_single_json_object(body).isNotNull()
    raw_entries = from_json(body, "daily array<string>", _STRICT_JSON_OPTIONS)["daily"]
    count = coalesce(
        array_size(daily), when(col("_is_object"), array_size(raw_entries))
    )
    status = (
        when(daily.isNotNull(), VALID_STATUS)
        .when(body.isNull() | (body == ""), "no_body")
        .when(~col("_is_object"), "not_json")
        .when(entries.isNull(), "no_daily")
        .when(entries < FORECAST_DAYS, "too_short")
        .otherwise("bad_entry")
    )
    return (
        validated.withColumn("_is_object", is_object)
        .withColumn("entries", count)
        .withColumn("status", status)
        .drop("_daily", "_is_object")
    )


def filter_valid_responses(inspected: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the valid rows from ``inspect_responses``. If ``strict``, invalid rows fail the job."""
    is_valid = col("daily").isNotNull()
    if strict:
        message = format_string("Fetch %s is unsound: %s", "fetch_id", "status")
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return inspected.filter(is_valid)


def explode_days(
    valid_responses: DataFrame, days: int | None = FORECAST_DAYS, zone: str = "UTC"
) -> DataFrame:
    """Explode each response's first ``days`` entries into rows, or all entries if it is None.

    Adds the zero-based ``entry_no``, ``dt``, its ``forecast_date`` in time zone ``zone``, and the
    three temperature columns.
    """
    entries = col("daily") if days is None else F.slice("daily", 1, days)
    return (
        valid_responses.select("*", posexplode(entries).alias("entry_no", "_entry"))
        .withColumns(
            {
                "dt": col("_entry.dt"),
                "forecast_date": epoch_to_date(col("_entry.dt"), zone),
                "day_temp": col("_entry.temp.day"),
                "min_temp": col("_entry.temp.min"),
                "max_temp": col("_entry.temp.max"),
            }
        )
        .drop("daily", "_entry")
    )


def utc_offset(body: Column | str) -> Column:
    """Extract the location's UTC offset in seconds; null unless an integer within +/-18 hours."""
    offset = from_json(body, "timezone_offset bigint", _STRICT_JSON_OPTIONS)[
        "timezone_offset"
    ]
    return when(offset.between(-18 * 3600, 18 * 3600), offset)


def _parse_single_json_object(text: Column, *fields: str) -> Column:
    """Parse ``text`` as a struct of ``fields``; null unless it is exactly one matching object.

    ``from_json`` stops reading after the first value. To detect trailing content, the text is
    wrapped as the first element of an array, ``{SENTINEL: [TEXT, {SENTINEL: true}]}``. That parses
    with the sentinel as the second element only if the text is a single JSON value.
    """
    element_schema = ", ".join([f"{_SENTINEL}: boolean", *fields])
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{element_schema}>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        return when(
            parsed["corrupt"].isNull() & get(values, 1)[_SENTINEL], get(values, 0)
        )

    # Bind the result to a lambda variable so that its three references share one parse.
    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def _is_valid_entry(entry: Column) -> Column:
    temp = entry["temp"]
    return (
        entry["dt"].between(*_EPOCH_SECONDS_RANGE)
        & is_finite(temp["day"])
        & is_finite(temp["min"])
        & is_finite(temp["max"])
    )
