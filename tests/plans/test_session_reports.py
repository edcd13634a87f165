"""Test the core session reports against hand-calculated results for nine sessions."""

from datetime import datetime

import pytest

from tallyhouse.plans import activity, channels, journeys, quality, revenue
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.sessions import Session, create_session_dfs, make_session_rows

LOG = [
    Session(1, datetime(2019, 5, 1, 10), "s1", "search", [(False, 100)]),
    Session(1, datetime(2019, 5, 31, 23, 59, 59), "s2", "social"),
    Session(1, datetime(2019, 6, 1), "s3", "search", [(True, 40)]),
    Session(2, datetime(2019, 5, 2, 9), "s4", "search", [(None, 70)]),
    Session(2, datetime(2019, 5, 2, 9), "s5", "social"),
    Session(3, datetime(2019, 5, 3, 12), "s6", "search"),
    Session(3, datetime(2019, 6, 5, 8), "s7", "social", [(False, None)]),
    Session(4, None, "s8", "search", [(False, 500)]),
    Session(5, datetime(2019, 6, 7, 8), "s9", None, [(False, 10)]),
]
SUMMARY = [
    ("2019-05", "search", 3, 2, 2 / 3, 100, 100),
    ("2019-06", "search", 1, 1, 1.0, 40, 0),
    ("2019-06", "social", 1, 1, 1.0, 0, 0),
]


@pytest.fixture(scope="module")
def log(spark):
    return create_session_dfs(spark, make_session_rows(LOG))


def test_monthly_active_users_are_sorted_by_month_nulls_last(spark, log):
    sessions, times, _ = log
    times = times.union(spark.sql("SELECT 's8', CAST(NULL AS timestamp_ntz)"))
    expected = [("2019-05", 3), ("2019-06", 3), (None, 1)]
    assert collect_rows(activity.monthly_active_users(sessions, times)) == expected


def test_first_last_channel_breaks_ties_by_session_id(log):
    expected = [
        (1, "search", "search"),
        (2, "search", "social"),
        (3, "search", "social"),
    ]
    assert_rows_equal(
        journeys.first_last_channel(*log[:2]), [*expected, (5, None, None)]
    )
    assert collect_rows(journeys.first_last_channel(*log[:2], limit=2)) == expected[:2]


def test_top_users_are_sorted_and_include_sessions_without_timestamps(log):
    sessions, _, payments = log
    ranking = [(4, 500), (1, 140), (5, 10), (2, 0), (3, 0)]
    assert (
        collect_rows(revenue.top_users_by_gross_revenue(sessions, payments)) == ranking
    )
    assert (
        collect_rows(revenue.top_users_by_gross_revenue(sessions, payments, k=4))
        == ranking[:4]
    )


def test_summary_excludes_unpaid_groups_by_default(log):
    assert_rows_equal(channels.channel_monthly_summary(*log), SUMMARY)
    unpaid = ("2019-05", "social", 2, 0, 0.0, 0, 0)
    assert_rows_equal(
        channels.channel_monthly_summary(*log, keep_unpaid=True), [*SUMMARY, unpaid]
    )


def test_anonymous_payer_counts_toward_revenue_but_not_users(spark):
    anonymous = Session(None, datetime(2019, 6, 8), "s10", "email", [(False, 5)])
    summary = channels.channel_monthly_summary(
        *create_session_dfs(spark, make_session_rows([anonymous]))
    )
    assert_rows_equal(summary, [("2019-06", "email", 0, 0, None, 5, 5)])


def test_duplicate_sessions_multiply_revenue_without_join_explosion(spark):
    # A naive row-level join would fan out to 27 billion rows.
    log = create_session_dfs(spark, make_session_rows(LOG[:1] * 3_000))
    gross = 100 * 3_000**3
    summary = channels.channel_monthly_summary(*log)
    assert_rows_equal(summary, [("2019-05", "search", 1, 1, 1.0, gross, gross)])
    assert_rows_equal(
        quality.revenue_reconciliation(*log), [("multiplied", 3_000, 300_000, gross)]
    )


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (2, [(1, 3, 650, 10), (2, 2, 0, 0)]),
        (
            10,
            [
                (1, 1, 500, 500),
                (3, 1, 140, 140),
                (5, 1, 10, 10),
                (7, 1, 0, 0),
                (9, 1, 0, 0),
            ],
        ),
    ],
)
def test_tied_users_are_split_across_revenue_bands(log, bands, expected):
    sessions, _, payments = log
    result = revenue.revenue_concentration(sessions, payments, bands)
    assert_rows_equal(result.drop("cumulative_share"), expected)
