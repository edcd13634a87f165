"""Compare sketch estimates with exact counts on inputs large enough to trigger estimation mode."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tallyhouse.loads.marts import add_user_sketches
from tallyhouse.plans import sketches
from tallyhouse.sources.tables import (
    PAYMENTS,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    read_tables,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_rows
from tests.support.sessions import Session, make_session_rows
from tests.support.tables import create_df, write_tables


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def make_session(index):
        userid = rng.choice(
            [int(rng.paretovariate(0.7)), *rng.sample(range(90_000), 2)]
        )
        ts = datetime(2024, 1, 1) + timedelta(days=rng.randrange(60))
        amount = 2**60 + rng.randrange(-(10**6), 10**6)
        return Session(
            userid, ts, f"n{index}", rng.choice(["a", "a", "b"]), [(None, amount)]
        )

    regular = make_session_rows([*map(make_session, range(150_000))])
    edge_cases = generate_edge_case_tables(seed=4)
    return {table: regular[table] + edge_cases[table] for table in SESSION_LOG}


@pytest.fixture(scope="module")
def log(spark, rows, tmp_path_factory):
    return read_tables(
        spark, write_tables(tmp_path_factory.mktemp("log"), rows), *SESSION_LOG
    )


@pytest.fixture(scope="module")
def activity(rows):
    """Return ``(month, channel, userid)`` for each joined row with a non-null user ID and timestamp."""
    months = defaultdict(set)
    for sessionid, ts in rows[SESSION_TIMES]:
        if sessionid is not None and ts:
            months[sessionid].add(f"{ts:%Y-%m}")
    user_sessions = (row for row in rows[SESSIONS] if row[0] is not None)
    return [
        (month, channel, user)
        for user, sessionid, channel in user_sessions
        for month in months[sessionid]
    ]


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_estimates_active_users_at_every_grain_from_overlapping_loads(
    warehouse, log, activity
):
    exact = defaultdict(set)
    for month, channel, user in activity:
        if channel is not None:
            exact["month_channel", month, channel].add(user)
            exact["month", month, None].add(user)
            exact["channel", None, channel].add(user)
            exact["all", None, None].add(user)
    sessions, times, _ = log
    sketch_table = warehouse.table("sketches")
    add_user_sketches(sessions, times.filter("ts < '2024-02-10'"), sketch_table)
    add_user_sketches(sessions, times.filter("ts > '2024-01-20'"), sketch_table)
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(sketches.estimate_active_users(sketch_table.read()))
    }
    assert estimates.keys() == exact.keys()
    for group, users in exact.items():
        assert estimates[group] >= 1 and is_within_tolerance(
            estimates[group], len(users), len(users)
        )


def test_month_overlap_is_within_tolerance(log, activity):
    users = defaultdict(set)
    for month, _, user in activity:
        users[month].add(user)
    result = collect_rows(
        sketches.estimate_month_overlap(sketches.build_monthly_user_sketches(*log[:2]))
    )
    assert sorted(row[:2] for row in result) == list(combinations(sorted(users), 2))
    for month_a, month_b, approx_union, approx_overlap in result:
        exact_union = len(users[month_a] | users[month_b])
        assert 0 <= approx_overlap <= approx_union and is_within_tolerance(
            approx_union, exact_union, exact_union
        )
        assert is_within_tolerance(
            approx_overlap, len(users[month_a] & users[month_b]), exact_union
        )


def test_quantiles_are_observed_amounts_within_rank_error(rows, log):
    channels = defaultdict(set)
    amounts = defaultdict(list)
    for _, sessionid, channel in rows[SESSIONS]:
        if sessionid is not None and channel is not None:
            channels[sessionid].add(channel)
    for sessionid, _, amount in rows[PAYMENTS]:
        for channel in channels[sessionid] if amount is not None else []:
            amounts[channel].append(amount)
    result = collect_rows(sketches.approx_amount_quantiles(log[0], log[2]))
    assert {row[0]: row[1] for row in result} == {
        key: len(values) for key, values in amounts.items()
    }
    for channel, count, *estimates in result:
        sorted_amounts = sorted(amounts[channel])
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(sorted_amounts, estimate) + 1,
                bisect_right(sorted_amounts, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("heavy_last", [False, True])
def test_finds_heavy_hitters_regardless_of_input_order(spark, rows, heavy_last):
    counts = Counter(row[0] for row in rows[SESSIONS] if row[0] is not None)
    sorted_rows = sorted(
        rows[SESSIONS], key=lambda row: counts[row[0]], reverse=not heavy_last
    )
    result = collect_rows(
        sketches.approx_heavy_users(create_df(spark, SESSIONS, sorted_rows))
    )
    total = counts.total()
    heavy_hitters = {user for user, count in counts.items() if count >= 0.001 * total}
    assert heavy_hitters and heavy_hitters <= {row[0] for row in result}
    for user, estimate, reported_total in result:
        assert reported_total == total and counts[user] >= 0.0005 * total
        assert abs(estimate - counts[user]) <= 0.0005 * total


def test_empty_input_returns_no_estimates(spark, empty_dir):
    sessions, times, payments = read_tables(spark, empty_dir, *SESSION_LOG)
    results = [
        sketches.estimate_active_users(
            sketches.build_daily_user_sketches(sessions, times)
        ),
        sketches.estimate_month_overlap(
            sketches.build_monthly_user_sketches(sessions, times)
        ),
        sketches.approx_amount_quantiles(sessions, payments),
        sketches.approx_heavy_users(sessions),
    ]
    assert [collect_rows(result) for result in results] == [[]] * 4
