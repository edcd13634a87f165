"""Tests for CSV record parsing. The malformed records are synthetic."""

from datetime import datetime

from pyspark.sql.types import StructType

from tallyhouse.operators.csv_records import parse_records
from tallyhouse.sources.tables import ANSWERS
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df


def parse(spark, texts):
    records = create_df(spark, "csv_text string", [(text,) for text in texts])
    return parse_records(records, StructType.fromDDL(ANSWERS.schema))


def test_parses_valid_records_into_typed_values(spark):
    long_text = 'a,"b"\n' * 20_000
    expected = {
        "1,2022-01-02 03:04:05.5,9,7,ok": (
            1,
            datetime(2022, 1, 2, 3, 4, 5, 500_000),
            9,
            7,
            "ok",
        ),
        ",,,,": (None, None, None, None, None),
        '"-1",,"099",,""': (-1, None, 99, None, ""),
        '2,,,,"a, ""b""\r\nc"': (2, None, None, None, 'a, "b"\r\nc'),
        "3,,,, \\N ": (3, None, None, None, " \\N "),
        '4,,,,"' + long_text.replace('"', '""') + '"': (4, None, None, None, long_text),
    }
    assert_rows_equal(
        parse(spark, expected), [(text, *row, None) for text, row in expected.items()]
    )


def test_malformed_record_reports_first_error(spark):
    expected = {
        'x,,,,"open': "quoting",
        '1,,,,a"b': "quoting",
        '1,,,,"a"b': "quoting",
        "x,,,": "field_count",
        "1,,,,,": "field_count",
        " ": "field_count",
        "+1,x,,,": "id",
        '"",,,,': "id",
        f"{2**63},,,,": "id",
        "1,2023-02-29 00:00:00,x,,": "created_at",
        "1,2023-01-01 24:00:00,,,": "created_at",
        "1,2023-01-01T00:00:00,,,": "created_at",
        "1,2023-01-01 00:00:00.1234567,,,": "created_at",
        f"1,,{2**31},x,": "score",
        "1,,7.0,,": "score",
        "1,,, 7,": "userid",
    }
    assert_rows_equal(
        parse(spark, expected).select("csv_text", "reason"), list(expected.items())
    )


def test_empty_records_are_dropped(spark):
    assert parse(spark, [""]).isEmpty()
