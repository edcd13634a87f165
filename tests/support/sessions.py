"""Session log builders and a pure-Python reference implementation of session resolution."""

from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

from tallyhouse.plans.sessions import resolve_sessions
from tallyhouse.sources.tables import PAYMENTS, SESSION_LOG, SESSIONS, SESSION_TIMES
from tests.support.tables import create_df


class Session(NamedTuple):
    userid: int | None
    ts: datetime | None
    sessionid: str
    channel: str | None
    payments: tuple = ()
    """``(refunded, amount)`` pairs."""


def make_session_rows(sessions):
    """Build rows for the three log tables. ``SESSION_TIMES`` omits sessions without a timestamp."""
    return {
        SESSIONS: [
            (session.userid, session.sessionid, session.channel) for session in sessions
        ],
        SESSION_TIMES: [
            (session.sessionid, session.ts) for session in sessions if session.ts
        ],
        PAYMENTS: [
            (session.sessionid, *payment)
            for session in sessions
            for payment in session.payments
        ],
    }


def create_session_dfs(spark, *row_sets):
    """Create the ``(sessions, times, payments)`` DataFrames from all ``row_sets`` combined."""
    return [
        create_df(spark, table, [row for rows in row_sets for row in rows[table]])
        for table in SESSION_LOG
    ]


def create_resolved_sessions_df(spark, sessions):
    """Create a DataFrame of resolved sessions from hand-written ``Session`` records."""
    return resolve_sessions(*create_session_dfs(spark, make_session_rows(sessions)))


def compute_expected_sessions(rows):
    """Return sorted sessions that have a user, channel and timestamp, taking the minimum of each."""
    values_by_session = defaultdict(lambda: defaultdict(list))
    for userid, sessionid, channel in rows[SESSIONS]:
        values_by_session[sessionid]["userid"].append(userid)
        values_by_session[sessionid]["channel"].append(channel)
    for sessionid, ts in rows[SESSION_TIMES]:
        values_by_session[sessionid]["ts"].append(ts)
    complete_sessions = []
    for sessionid, values in values_by_session.items():
        min_values = {
            column: min(
                (value for value in values[column] if value is not None), default=None
            )
            for column in ("userid", "channel", "ts")
        }
        if sessionid is not None and None not in min_values.values():
            payments = tuple(row[1:] for row in rows[PAYMENTS] if row[0] == sessionid)
            complete_sessions.append(
                Session(sessionid=sessionid, payments=payments, **min_values)
            )
    return sorted(complete_sessions)
