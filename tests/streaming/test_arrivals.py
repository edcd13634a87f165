"""Verify target table contents between micro-batches of a few rows each."""

import os
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.sources.tables import (
    ANSWER_RECORDS,
    PAYMENTS,
    RESPONSES,
    SESSIONS,
    SESSION_TIMES,
)
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.streaming.traffic import hourly_traffic
from tests.support.awkward import make_forecast_body
from tests.support.compare import assert_rows_equal
from tests.support.tables import add_input_file, write_tables

MIDNIGHT = datetime(2024, 2, 1)
STATIC_SESSIONS = [(1, sessionid, "search") for sessionid in "abc"]


def at(**offset):
    return MIDNIGHT + timedelta(**offset)


@pytest.fixture
def target(warehouse):
    return warehouse.table("target")


@pytest.fixture
def deliver(tmp_path, target):
    """Provide a function that adds an input file, runs the job and returns the target's rows."""
    data_dir = write_tables(tmp_path, {SESSIONS: STATIC_SESSIONS})

    def ingest_batch(job_name, table, *rows, **options):
        job = STREAM_JOBS[job_name]
        for input_table in job.inputs:
            (tmp_path / input_table.name).mkdir(exist_ok=True)
        add_input_file(tmp_path / table.name, table, rows)
        job.run(data_dir, target, f"{data_dir}/checkpoint", data_dir, **options)
        return target.read()

    return ingest_batch


def test_late_row_merges_two_visits_across_month_boundary(deliver):
    first_ts = at(minutes=-30)
    last_ts = at(minutes=30)
    visits_df = deliver("user_visits", SESSION_TIMES, ("a", first_ts), ("a", last_ts))
    assert_rows_equal(
        visits_df.drop("month"), [(1, first_ts, first_ts, 1), (1, last_ts, last_ts, 1)]
    )
    assert_rows_equal(
        deliver("user_visits", SESSION_TIMES, ("b", MIDNIGHT)).drop("month"),
        [(1, first_ts, last_ts, 2)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1024**2])
def test_late_row_merges_into_middle_of_multi_day_visit(
    monkeypatch, deliver, broadcast_bytes
):
    monkeypatch.setattr(
        "tallyhouse.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    overnight_rows = [("a", at(minutes=-10)), ("b", at(minutes=10))]
    multi_day_rows = [
        ("a", at(days=2, minutes=30 * step)) for step in range(4 * 48 + 1)
    ]
    deliver(
        "user_visits",
        SESSION_TIMES,
        *overnight_rows,
        *multi_day_rows,
        ("c", at(days=8, minutes=-5)),
    )
    late_rows = [
        ("c", at(days=-40)),
        ("b", at(days=4, hours=12)),
        ("c", at(days=8, minutes=25)),
    ]
    expected = [
        (1, at(days=-40), at(days=-40), 1),
        (1, at(minutes=-10), at(minutes=10), 2),
        (1, at(days=2), at(days=6), 2),
        (1, at(days=8, minutes=-5), at(days=8, minutes=25), 1),
    ]
    assert_rows_equal(
        deliver("user_visits", SESSION_TIMES, *late_rows).drop("month"), expected
    )


def test_payment_is_buffered_until_session_and_timestamp_arrive(deliver):
    job_name = "channel_monthly_summary"
    assert_rows_equal(deliver(job_name, PAYMENTS, ("a", False, 10)), [])
    assert_rows_equal(deliver(job_name, SESSIONS, (1, "a", "search")), [])
    assert_rows_equal(
        deliver(job_name, SESSION_TIMES, ("a", MIDNIGHT)),
        [("2024-02", "search", 1, 1, 1.0, 10, 10)],
    )


def test_hourly_window_is_finalized_one_day_after_it_ends_and_never_updated(
    deliver, target
):
    job_name = "hourly_traffic"
    finalized = [(MIDNIGHT, "search", 2)]
    before_cutoff = at(hours=25, microseconds=-1)
    assert_rows_equal(
        deliver(job_name, SESSION_TIMES, ("a", MIDNIGHT), ("unknown", before_cutoff)),
        [],
    )
    assert_rows_equal(
        deliver(
            job_name, SESSION_TIMES, ("b", at(minutes=59)), ("unknown", at(hours=25))
        ),
        finalized,
    )
    assert_rows_equal(
        deliver(job_name, SESSION_TIMES, ("c", at(minutes=5)), ("c", at(hours=1))),
        finalized,
    )
    assert_rows_equal(
        target.companion("late").read(), [(MIDNIGHT, "search", 1, "c", at(minutes=5))]
    )
    assert_rows_equal(
        hourly_traffic(target),
        [(MIDNIGHT, "search", 3, 1), (at(hours=1), "search", 1, 0)],
    )


def test_late_or_malformed_response_does_not_replace_forecast(deliver):
    job_name = "forecast_full_refresh"
    body = make_forecast_body(date(2024, 2, 1), range(7))
    deliver(job_name, RESPONSES, (1, 5, MIDNIGHT, body))
    forecast_df = deliver(
        job_name, RESPONSES, (2, 5, at(days=-1), body), (3, 5, at(days=1), body[:-1])
    )
    assert_rows_equal(
        forecast_df.select("fetch_id", "entry_no"),
        [(1, entry_no) for entry_no in range(7)],
    )


def test_backlog_is_fully_processed_regardless_of_file_age(deliver, tmp_path):
    deliver("staged_csv_load", ANSWER_RECORDS, (1, 1, "1,,,,"))
    backlog_dir = tmp_path / ANSWER_RECORDS.name / "found later"
    add_input_file(backlog_dir, ANSWER_RECORDS, [(2, 1, "2,,,,")])
    os.utime(next(backlog_dir.iterdir()), (86_400, 86_400))
    loaded_df = deliver(
        "staged_csv_load", ANSWER_RECORDS, (3, 1, "3,,,,"), files_per_batch=1
    )
    assert_rows_equal(loaded_df.select("id"), [(1,), (2,), (3,)])
