"""Hand-computed test cases that verify each report's tie and null handling without reference SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.registry import discover_queries
from tallyhouse.sources import tables
from tests.support.awkward import make_forecast_body
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables

JAN = datetime(2024, 1, 31)
FEB = datetime(2024, 2, 6)
MAR = datetime(2024, 3, 1)
LATER = JAN + timedelta(minutes=30)
DAY = [date(2024, 3, 1) + timedelta(days=offset) for offset in range(30)]
NOON = 1_709_294_400

# User 1's sessions a and b share a timestamp. Session d maps to users 2 and 3, e has no user,
# f no channel and g no timestamp. Only b and c have net revenue attributed to a known user.
SESSION_ROWS = {
    tables.SESSIONS: [
        *[
            (1, "a", "web"),
            (1, "b", "ads"),
            (1, "c", "web"),
            (1, "g", " Web"),
            (1, "h", "ads"),
        ],
        *[
            (2, "d", "web"),
            (3, "d", "ads"),
            (None, "e", "ads"),
            (4, "f", None),
            (5, None, " "),
        ],
    ],
    tables.SESSION_TIMES: [
        *[("a", JAN), ("b", JAN), ("h", LATER), ("c", MAR), ("g", None)],
        *[("d", FEB), ("d", FEB), ("e", MAR), ("f", FEB), ("x", JAN)],
    ],
    tables.PAYMENTS: [
        *[
            ("b", False, 10),
            ("b", None, 99),
            ("c", False, 20),
            ("d", True, 7),
            ("e", False, 5),
        ],
    ],
    tables.PAYMENTS_COPY: [
        *[
            ("b", False, 10),
            ("c", False, 20),
            ("d", False, 7),
            ("e", False, 5),
            (None, False, 1),
        ],
    ],
}
ANSWER_ROWS = {
    tables.ANSWERS: [
        *[(1, JAN, 10, 1, None), (2, JAN, 6, 1, None), (3, FEB, None, 1, None)],
        *[(4, None, 0, 1, None), (5, JAN, 99, 2, None), (6, FEB, 9, 2, None)],
        *[(7, MAR, 3, 2, None), (8, FEB, 7, None, None)],
    ],
    tables.ANSWER_RECORDS: [
        (1, 1, "1,2024-01-31 00:00:00,10,1,"),
        (1, 2, '1,2024-01-31 00:00:00,10,1,""'),
        (1, 3, "9,2024-02-30 00:00:00,10,1,"),
    ],
    tables.ANSWER_ENTRIES: [
        *[(1, FEB), (1, LATER), (1, None)],
        *[(2, FEB), (3, JAN), (4, JAN), (6, FEB)],
    ],
}
# Location 1 is fetched on two days, with two fetches at the same timestamp on the second day.
# Location 2's only fetch is invalid, and is the latest overall by exactly one day.
FORECAST_ROWS = {
    tables.RESPONSES: [
        (
            1,
            1,
            MAR,
            make_forecast_body(
                DAY[0], [10, 13, 12, 12, 12, 12, 12], timezone_offset=43_200
            ),
        ),
        (
            2,
            1,
            datetime(2024, 3, 2),
            make_forecast_body(DAY[1], [20] + [12] * 6, timezone_offset=10**6),
        ),
        (3, 1, datetime(2024, 3, 2), make_forecast_body(DAY[1], [15] + [12] * 6)),
        *[(4, 2, datetime(2024, 3, 3), None)] * 2,
    ],
    tables.FORECASTS: [
        (3, DAY[0], 9.0, 9.0, 9.0, MAR),
        (3, DAY[0], 1.0, 0.0, 4.0, None),
        (3, DAY[0], None, 8.0, 8.0, None),
        (3, DAY[2], 3.0, math.nan, math.inf, MAR),
        (3, DAY[6], None, None, None, MAR),
    ],
}
# The second and last files contain malformed lines.
DELIVERED_FILES = [
    (DAY[0], ["header", "Ada,F", "", "Kim,"]),
    (DAY[7], ["header", "Ada,F", " ", '"a,b",F']),
    (DAY[7], ["header"]),
    (DAY[14], ["", "Kim,"]),
    (DAY[21], ["Bo,M", "Ada,F", "Ada,F", "Kim,"]),
    (DAY[28], ["header", "no comma"]),
]
NAME_TABLE_ROWS = {
    tables.NAMES: [("Ada", "F"), ("Kim", None), ("Kim", "")],
    tables.NAME_LINES: [
        (file_id, line_no, day, line)
        for file_id, (day, lines) in enumerate(DELIVERED_FILES)
        for line_no, line in enumerate(lines, 1)
    ],
}

EXPECTED_ROWS = {
    "rolling_active_users": [
        (JAN.date(), 1, 1, 1, 1.0),
        (FEB.date(), 3, 4, 4, 0.75),
        (MAR.date(), 1, 1, 4, 0.25),
    ],
    "monthly_user_growth": [
        ("2024-01", 1, 1, 0, 0, 0),
        ("2024-02", 3, 3, 0, 0, 1),
        ("2024-03", 1, 0, 0, 1, 3),
    ],
    "cohort_retention": [
        ("2024-01", 0, 1, 1, 1.0),
        ("2024-01", 2, 1, 1, 1.0),
        ("2024-02", 0, 3, 3, 1.0),
    ],
    "cohort_lifetime_value": [
        ("web", "2024-01", 0, 1, 10, 10.0),
        ("web", "2024-01", 2, 1, 20, 30.0),
        ("ads", "2024-02", 0, 1, 0, 0.0),
    ],
    "channel_monthly_users": [
        ("2024-01", "web", 1, 0, 0.0),
        ("2024-01", "ads", 1, 1, 1.0),
        ("2024-02", "web", 1, 1, 1.0),
        ("2024-02", "ads", 1, 1, 1.0),
        ("2024-02", None, 1, 0, 0.0),
        ("2024-03", "web", 1, 1, 1.0),
        ("2024-03", "ads", 0, 0, None),
        (None, " Web", 1, 0, 0.0),
    ],
    "channel_monthly_revenue": [
        ("2024-01", "web", 0, 0, None),
        ("2024-01", "ads", 10, 10, 0.0),
        ("2024-02", "web", 14, 0, 1.0),
        ("2024-02", "ads", 14, 0, 1.0),
        ("2024-02", None, 0, 0, None),
        ("2024-03", "web", 20, 20, 0.0),
        ("2024-03", "ads", 5, 5, 0.0),
        (None, " Web", 0, 0, None),
    ],
    "channel_summary_totals": [
        ("month_channel", "2024-01", "web", 1, 0, 0, 0),
        ("month_channel", "2024-01", "ads", 1, 1, 10, 10),
        ("month_channel", "2024-02", "web", 1, 1, 14, 0),
        ("month_channel", "2024-02", "ads", 1, 1, 14, 0),
        ("month_channel", "2024-03", "web", 1, 1, 20, 20),
        ("month_channel", "2024-03", "ads", 0, 0, 5, 5),
        ("month", "2024-01", None, 1, 1, 10, 10),
        ("month", "2024-02", None, 2, 2, 28, 0),
        ("month", "2024-03", None, 1, 1, 25, 25),
        ("channel", None, "web", 2, 2, 34, 20),
        ("channel", None, "ads", 2, 2, 29, 15),
        ("all", None, None, 3, 3, 63, 35),
    ],
    "channel_month_over_month": [
        ("web", "2024-01", 1, 0, 1, 0, 0, 0),
        ("web", "2024-03", 1, 20, 1, 20, 20, 20),
        ("ads", "2024-01", 1, 10, 1, 10, 10, 10),
        ("ads", "2024-02", 1, 0, 0, -10, 0, 10),
    ],
    "channel_label_variants": [
        ("web", 2, "web", 4, 2),
        ("ads", 1, "ads", 4, 2),
        (None, 1, " ", 2, 2),
    ],
    "channel_transitions": [
        ("web", "ads", 1, 1, 1.0),
        ("ads", "ads", 1, 0, 0.5),
        ("ads", "web", 1, 1, 0.5),
    ],
    "top_users_per_channel_month": [
        ("2024-01", "ads", 1, 1, 10),
        ("2024-02", "web", 1, 2, 14),
        ("2024-02", "ads", 1, 3, 14),
        ("2024-03", "web", 1, 1, 20),
    ],
    "session_sequence": [
        (1, 1, 5, "a", "web", JAN),
        (1, 2, 4, "b", "ads", JAN),
        (1, 3, 3, "h", "ads", LATER),
        (1, 4, 2, "c", "web", MAR),
        (1, 5, 1, "g", " Web", None),
        *[(2, 1, 2, "d", "web", FEB), (2, 2, 1, "d", "web", FEB)],
        *[(3, 1, 2, "d", "ads", FEB), (3, 2, 1, "d", "ads", FEB)],
        *[(4, 1, 1, "f", None, FEB), (None, 1, 1, "e", "ads", MAR)],
    ],
    "acquisition_funnel": [("web", 1, 1, 1, 0.0), ("ads", 1, 1, 0, 0.0)],
    "revenue_attribution": [("web", 30, 20, 15.0), ("ads", 0, 10, 15.0)],
    "user_visits": [
        *[(1, 1, JAN, LATER, 3), (1, 2, MAR, MAR, 1)],
        *[(user, 1, FEB, FEB, 1) for user in (2, 3, 4)],
    ],
    "user_profile_table": [
        (1, 4, 2, JAN, MAR, 30, "ads", 6),
        (2, 1, 1, FEB, FEB, 0, "ads", 3),
    ],
    "monthly_active_people": [("2024-01", 1, 1), ("2024-02", 3, 2), ("2024-03", 1, 1)],
    "session_integrity_audit": [
        ("user_session_channel", 10, 1, 2, 0, 1, 0),
        ("session_timestamp", 10, 0, 1, 1, 0, 1),
        ("session_transaction", 5, 0, 1, 0, 1, 0),
    ],
    "session_fact_stale_months": [("2024-01", 1, 0, 0), ("2024-02", 1, 0, -28)],
    "nps_history_monthly": [
        ("2024-01", 4, 0.25),
        ("2024-02", 2, 0.5),
        ("2024-03", 1, -1.0),
    ],
    "nps_group_moves": [("promoter", "detractor", 2, 2, -5.0)],
    "nps_entry_delays": [(-6, 1, 0.25), (0, 2, 0.75), (6, 1, 1.0), (None, 4, None)],
    "forecast_local_dates": [
        *[(1, n, NOON + 86_400 * n, DAY[n], DAY[n], DAY[n + 1]) for n in range(7)],
        *[(2, n - 1, NOON + 86_400 * n, DAY[n], DAY[n], None) for n in range(1, 8)],
        *[(3, n - 1, NOON + 86_400 * n, DAY[n], DAY[n], None) for n in range(1, 8)],
    ],
    "forecast_error_by_lead": [(1, 1, -2.0, 2.0, 2.0)],
    "forecast_feed_health": [
        (1, 3, 3, datetime(2024, 3, 2), False),
        (2, 1, 0, None, True),
        (3, 0, 0, None, True),
    ],
    "forecast_gaps": [(3, DAY[1], DAY[1], 1), (3, DAY[3], DAY[5], 3)],
    "forecast_weekly_summary": [
        (3, date(2024, 2, 26), 2, 2.0, 0.0, 4.0),
        (3, DAY[3], 1, None, None, None),
    ],
    "forecast_revision_history": [
        (1, DAY[0], MAR, None, 10.0, 5.0, 15.0),
        (1, DAY[1], MAR, datetime(2024, 3, 2), 13.0, 8.0, 18.0),
        (1, DAY[1], datetime(2024, 3, 2), None, 20.0, 15.0, 25.0),
        *[(1, DAY[n], MAR, None, 12.0, 7.0, 17.0) for n in range(2, 7)],
        (1, DAY[7], datetime(2024, 3, 2), None, 12.0, 7.0, 17.0),
    ],
    "csv_file_validation": [
        (DAY[0], 0, 1, 2, 0, None, True),
        (DAY[7], 1, 0, 1, 2, 3, False),
        (DAY[7], 2, 0, 0, 0, None, False),
        (DAY[14], 3, 0, 1, 0, None, True),
        (DAY[21], 4, 0, 3, 0, None, True),
        (DAY[28], 5, 0, 0, 1, 2, False),
    ],
    "name_list_changes": [("Ada", "F", 1, 2), ("Kim", None, 1, 0)],
    "name_list_history": [
        ("Ada", "F", DAY[0], DAY[14]),
        ("Ada", "F", DAY[21], None),
        ("Kim", "", DAY[0], None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = SESSION_ROWS | ANSWER_ROWS | FORECAST_ROWS | NAME_TABLE_ROWS
    return write_tables(tmp_path_factory.mktemp("worked"), rows)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert_rows_equal(discover_queries()[name](spark, data_dir), EXPECTED_ROWS[name])


def test_breaks_ties_between_users_and_between_label_variants(spark, tmp_path):
    # Twelve users arrive via "Ads", then pay the same amount via "ads". User n pays after n seconds.
    users = range(12)
    rows = {
        tables.SESSIONS: [
            (n, f"{label}{n}", label) for n in users for label in ("ads", "Ads")
        ],
        tables.SESSION_TIMES: [(f"Ads{n}", JAN) for n in users]
        + [(f"ads{n}", JAN + timedelta(seconds=n)) for n in users],
        tables.PAYMENTS: [(f"ads{n}", True, 5) for n in users],
    }
    expected = {
        "top_users_per_channel_month": [
            ("2024-01", "ads", n + 1, n, 5) for n in range(10)
        ],
        "channel_label_variants": [("ads", 2, "Ads", 24, 12)],
        "acquisition_funnel": [("Ads", 12, 12, 0, 5.5)],
    }
    for name, expected_rows in expected.items():
        assert_rows_equal(
            discover_queries()[name](spark, write_tables(tmp_path, rows)), expected_rows
        )
