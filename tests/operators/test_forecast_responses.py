"""Tests for forecast response parsing and validation. The malformed bodies are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.forecast_responses import (
    explode_days,
    inspect_responses,
    filter_valid_responses,
)
from tallyhouse.sources.tables import RESPONSES
from tests.support.awkward import make_forecast_body
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df

FIRST_DAY = date(2024, 3, 1)
BODY = make_forecast_body(FIRST_DAY, [10, 11, 12, 13, 14, 15, 16, 77])


def inspect_bodies(spark, bodies):
    rows = [
        (fetch_id, 1, datetime(2024, 3, 1), body)
        for fetch_id, body in enumerate(bodies)
    ]
    return inspect_responses(create_df(spark, RESPONSES, rows))


def test_assigns_first_matching_status_to_each_body(spark):
    expected = {
        BODY: ("sound", 8),
        f"\n {BODY}\t": ("sound", 8),
        make_forecast_body(FIRST_DAY, [1.5] * 7, corrupt="a key like any other"): (
            "sound",
            7,
        ),
        None: ("no_body", None),
        "": ("no_body", None),
        " ": ("not_json", None),
        "null": ("not_json", None),
        "<html></html>": ("not_json", None),
        BODY[:-1]: ("not_json", None),
        BODY + BODY: ("not_json", None),
        f"{BODY},{BODY}": ("not_json", None),
        BODY + "]}": ("not_json", None),
        f"[{BODY}]": ("not_json", None),
        BODY.replace('"', "'"): ("not_json", None),
        BODY.replace(": 77", ": NaN"): ("not_json", None),
        '{"cod": 429}': ("no_daily", None),
        '{"daily": {}}': ("no_daily", None),
        BODY.replace("daily", "Daily"): ("no_daily", None),
        '{"daily": []}': ("too_short", 0),
        '{"daily": [1, null, "x"]}': ("too_short", 3),
        '{"daily": [1, 2, 3, 4, 5, 6, 7]}': ("bad_entry", 7),
        BODY.replace(": 77", ': "77"'): ("bad_entry", 8),
        BODY.replace(": 77", ": null"): ("bad_entry", 8),
        BODY.replace(": 77", ": true"): ("bad_entry", 8),
        BODY.replace(": 77", ": [77]"): ("bad_entry", 8),
        BODY.replace(": 77", ": 1e999"): ("bad_entry", 8),
        BODY.replace("1709294400", "1709294400.0"): ("bad_entry", 8),
        BODY.replace("1709294400", "1709294400000"): ("bad_entry", 8),
        BODY.replace("1709294400", str(2**70)): ("bad_entry", 8),
    }
    result = inspect_bodies(spark, expected).select("body", "status", "entries")
    assert_rows_equal(result, [(body, *values) for body, values in expected.items()])


@pytest.mark.parametrize(("days", "last_temp"), [(7, 16.0), (None, 77.0)])
def test_explode_days_selects_entries_by_position(spark, days, last_temp):
    entries = explode_days(
        filter_valid_responses(inspect_bodies(spark, [BODY, "{}"])), days
    )
    last = entries.orderBy("entry_no").tail(1)[0]
    assert last.day_temp == last.min_temp + 5 == last.max_temp - 5 == last_temp
    assert (last.forecast_date - FIRST_DAY).days == last.entry_no == entries.count() - 1


def test_strict_mode_raises_on_any_invalid_body(spark):
    with pytest.raises(SparkRuntimeException, match="Fetch 1 is unsound: no_daily"):
        explode_days(
            filter_valid_responses(inspect_bodies(spark, [BODY, "{}"]), strict=True)
        ).count()
