"""Synthetic user data with learnable behaviour patterns, mixed with edge-case rows."""

import random
from datetime import datetime, timedelta

from tallyhouse.sources.tables import ANSWERS, SESSION_LOG
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import Session, make_session_rows

END = datetime(2024, 3, 28)


def generate_population(other_endings=False):
    """Generate session and survey answer rows, keyed by table.

    Each user has a mean session interval, a purchase probability and a mean survey score.
    The first 100 users get a final session and answer at ``END``. With ``other_endings``, their
    purchase outcomes and scores are flipped, and all remaining users get one extra session.
    """
    rng = random.Random(0)
    sessions, answers = [], []
    for userid in range(700):
        mean_interval_days = rng.choice([4, 20, 150])
        purchase_prob = rng.choice([0.02, 0.3])
        mean_score = rng.choice([5, 9])
        session_time = datetime(2023, 8, 1)
        while (
            session_time := session_time
            + timedelta(rng.expovariate(1 / mean_interval_days))
        ) < END:
            channel = rng.choice(["search", "social", "display"])
            is_paid = channel != "display" and rng.random() < purchase_prob
            payments = [(False, rng.randint(5, 300))] * is_paid
            sessions.append(
                Session(userid, session_time, f"p{len(sessions)}", channel, payments)
            )
            if rng.random() < 0.2:
                score = min(10, max(0, round(rng.gauss(mean_score, 2))))
                answers.append((len(answers), session_time, score, userid, None))
    for userid in range(100):
        sessions.append(
            Session(userid, END, f"end{userid}", "new", [(True, 1)] * other_endings)
        )
        answers.append((len(answers), END, 0 if other_endings else 10, userid, None))
    if other_endings:
        sessions += [
            Session(userid, END, f"more{userid}", "new") for userid in range(100, 700)
        ]
    base_rows = make_session_rows(sessions) | {ANSWERS: answers}
    edge_case_rows = generate_edge_case_tables(seed=5)
    return {
        table: base_rows[table] + edge_case_rows[table]
        for table in (*SESSION_LOG, ANSWERS)
    }
