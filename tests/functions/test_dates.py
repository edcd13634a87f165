from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import dates
from tests.support.compare import collect_rows


def evaluate(spark, *columns):
    return collect_rows(spark.range(1).select(*columns))[0]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    timestamp = dates.timestamp_literal(datetime(2023, 3, 12, 0, 30))
    columns = (
        dates.month_label(timestamp),
        dates.day_label(timestamp),
        dates.hour_start(timestamp),
    )
    assert evaluate(spark, *columns) == ("2023-03", "2023-03-12", datetime(2023, 3, 12))


def test_month_start_handles_last_microsecond_of_month(spark):
    timestamp = dates.timestamp_literal(datetime(2023, 12, 31, 23, 59, 59, 999_999))
    assert evaluate(spark, dates.month_start(timestamp)) == (date(2023, 12, 1),)


def test_epoch_microseconds_are_exact_before_1970(spark):
    timestamp = dates.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999))
    assert evaluate(spark, dates.epoch_micros(timestamp)) == (-1,)


@pytest.mark.parametrize(
    ("seconds", "zone", "expected"),
    [
        (1_646_838_000, "UTC", date(2022, 3, 9)),
        (1_646_838_000, "Asia/Seoul", date(2022, 3, 10)),
        (1_646_837_999, "Asia/Seoul", date(2022, 3, 9)),
        (-1, "UTC", date(1969, 12, 31)),
        (-62_135_596_800, "UTC", date(1, 1, 1)),
        (253_402_300_799, "UTC", date(9999, 12, 31)),
    ],
)
def test_epoch_to_date_uses_given_timezone(spark, seconds, zone, expected):
    assert evaluate(spark, dates.epoch_to_date(lit(seconds), zone)) == (expected,)
