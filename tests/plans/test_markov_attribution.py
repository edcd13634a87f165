"""Check removal effects against re-solving the Markov chain with each channel removed."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from tallyhouse.plans.attribution import markov_attribution
from tallyhouse.plans.sessions import resolve_sessions
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.sessions import (
    Session,
    compute_expected_sessions,
    create_resolved_sessions_df,
    create_session_dfs,
)
from tests.support.work import measured_work

START, BOUGHT, LOST = range(3)


def brute_force_attribution(sessions):
    channel_states = {
        name: n for n, name in enumerate({session.channel for session in sessions}, 3)
    }
    transitions = np.zeros((len(channel_states) + 3,) * 2)
    for _, user_sessions in groupby(sessions, key=lambda session: session.userid):
        path = [START]
        for session in user_sessions:
            path += [
                channel_states[session.channel],
                *([BOUGHT, START] if session.payments else []),
            ]
        for source, target in pairwise([*path, LOST]):
            if source != BOUGHT and (source, target) != (START, LOST):
                transitions[source, target] += 1
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)

    def compute_conversion_prob(removed_state):
        probs = transitions.copy()
        probs[removed_state] = 0
        return float(np.linalg.inv(np.eye(len(transitions)) - probs)[START, BOUGHT])

    baseline = compute_conversion_prob(LOST)
    removal_probs = {
        name: compute_conversion_prob(state) for name, state in channel_states.items()
    }
    return [
        (name, baseline, prob, baseline and 1 - prob / baseline)
        for name, prob in removal_probs.items()
    ]


def make_journey(*touchpoints):
    return [
        Session(1, datetime(2024, 1, day), str(day), channel, [(None, None)] * paid)
        for day, (channel, paid) in enumerate(touchpoints, 1)
    ]


@pytest.mark.parametrize("per_task", [1_000, 2], ids=["one task", "several tasks"])
def test_edge_case_sessions(spark, per_task):
    rows = generate_edge_case_tables(seed=3)
    result = markov_attribution(
        resolve_sessions(*create_session_dfs(spark, rows)), per_task
    )
    assert_rows_equal(result, brute_force_attribution(compute_expected_sessions(rows)))


@pytest.mark.parametrize(
    "sessions",
    [
        [],
        make_journey(("a", False), ("b", False)),
        make_journey(("bought", False), ("", True), ("x", False)),
    ],
    ids=["no sessions", "no purchases", "channels named like states"],
)
def test_degenerate_chains(spark, sessions):
    result = markov_attribution(create_resolved_sessions_df(spark, sessions))
    assert_rows_equal(result, brute_force_attribution(sessions))


def test_bot_cycling_through_many_channels_before_conversion(spark):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    visits = [(0, f"ring {n % 70}", n == 19_999) for n in range(20_000)]
    visits += [(1 + n // 9, f"ad {rng.randrange(60)}", n % 13 == 0) for n in range(900)]
    sessions = [
        Session(
            user, start + timedelta(seconds=n), str(n), channel, [(None, None)] * paid
        )
        for n, (user, channel, paid) in enumerate(visits)
    ]
    assert_rows_equal(
        markov_attribution(create_resolved_sessions_df(spark, sessions)),
        brute_force_attribution(sessions),
    )


def test_shuffle_volume_stays_bounded_with_thousands_of_channels(spark):
    sessions = spark.range(60_000).selectExpr(
        "string(id) AS sessionid",
        "id DIV 12 AS userid",
        "string(pmod(xxhash64(id), 3000)) AS channel",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS ts",
        "pmod(hash(id), 12) = 0 AS paid",
    )
    with measured_work(spark) as metrics:
        effects = [effect for *_, effect in collect_rows(markov_attribution(sessions))]
    assert len(effects) == 3_000 and 0 < min(effects) <= max(effects) < 0.01
    assert metrics.rows_shuffled < 15 * 60_000
