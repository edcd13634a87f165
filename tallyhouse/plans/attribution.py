"""Attribution of conversions and revenue to marketing channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tallyhouse import scratch
from tallyhouse.functions.numbers import EPSILON, total
from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.markov import MIN_STATES_PER_TASK, solve_markov_chain
from tallyhouse.operators.rows import all_not_null
from tallyhouse.operators.running import (
    group_sum,
    previous,
    remaining_sum,
    running_sum,
    with_window_measures,
)
from tallyhouse.plans.sessions import RESOLVED_ORDER


def channel_transitions(resolved_sessions: DataFrame) -> DataFrame:
    """Count channel transitions between each user's consecutive sessions.

    Returns, per ``from_channel`` and ``to_channel``: the transition count (``moves``), those ending
    in a paid session (``paid_moves``), and the pair's ``share`` of all transitions out of
    ``from_channel``.
    """
    transitions = scratch.materialize(
        _count_transitions(resolved_sessions)
        .filter(all_not_null("from_channel"))
        .groupBy("from_channel", "to_channel")
        .agg(F.sum("moves").alias("moves"), F.sum("paid_moves").alias("paid_moves"))
    )
    outgoing_totals = transitions.groupBy("from_channel").agg(
        F.sum("moves").alias("departures")
    )
    return (
        join_skewed(transitions, outgoing_totals, "from_channel")
        .withColumn("share", col("moves") / col("departures"))
        .drop("departures")
    )


def revenue_attribution(resolved_sessions: DataFrame) -> DataFrame:
    """Attribute net revenue to each ``channel`` under three models that sum to the same total.

    ``first_touch`` credits a session's revenue to the user's acquisition channel and ``last_touch``
    to the session's own channel. ``linear_touch`` splits the k-th session's revenue evenly across
    the user's first k sessions. A session's credit is therefore a reverse cumulative sum, which
    avoids joining each purchase to its full history.
    """
    revenue = col("net_revenue")
    attributed = with_window_measures(
        resolved_sessions.drop("paid"),
        ["userid"],
        RESOLVED_ORDER,
        {"number": running_sum(lit(1)), "user_revenue": group_sum(revenue)},
        {"shares": remaining_sum(revenue / col("number"))},
    )
    return attributed.groupBy("channel").agg(
        total(when(col("number") == 1, col("user_revenue"))).alias("first_touch"),
        F.sum(revenue).alias("last_touch"),
        F.sum("shares").alias("linear_touch"),
    )


def markov_attribution(
    resolved_sessions: DataFrame, min_channels_per_task: int = MIN_STATES_PER_TASK
) -> DataFrame:
    """Compute the drop in conversion probability when journeys entering a channel are lost.

    A journey ends with a paid session or the user's last session, and a first-order Markov chain
    is fitted to all journeys. Returns, per ``channel``: the overall conversion probability
    (``buy_chance``), the probability with the channel removed (``chance_without``), and the
    relative drop (``removal_effect``).

    The number of journeys that reach a channel is its session count divided by the expected visits
    once reached. Removing the channel loses all their conversions from that point on, so the chain
    only needs to be solved once for all channels.
    """
    transitions = scratch.materialize(_count_transitions(resolved_sessions))
    journey_starts = when(~_continues_journey(), col("moves"))
    journey_count, purchase_count = transitions.agg(
        total(journey_starts), total("paid_moves")
    ).first()
    states = scratch.materialize(
        transitions.groupBy(col("to_channel").alias("state")).agg(
            F.sum("moves").alias("departures"), F.sum("paid_moves").alias("goals")
        )
    )
    edges = transitions.filter(_continues_journey()).select(
        "from_channel", "to_channel", "moves"
    )
    solution = solve_markov_chain(
        edges.toDF("source", "target", "count"), states, min_channels_per_task
    )

    lost_purchases = col("departures") / col("visits") * col("goal_chance")
    share_lost = try_divide(lost_purchases, lit(purchase_count))
    effect = when(share_lost > 1 - EPSILON, 1.0).when(share_lost >= EPSILON, share_lost)
    conversion_probability = try_divide(lit(purchase_count), lit(journey_count))
    return solution.withColumn("removal_effect", effect.otherwise(0.0)).select(
        col("state").alias("channel"),
        conversion_probability.alias("buy_chance"),
        (conversion_probability * (1 - col("removal_effect"))).alias("chance_without"),
        "removal_effect",
    )


def _continues_journey() -> Column:
    """Check whether the previous session exists and was unpaid."""
    return col("after_purchase").eqNullSafe(False)


def _count_transitions(resolved_sessions: DataFrame) -> DataFrame:
    """Count sessions by channel and by the previous session's channel and paid status."""
    windowed = with_window_measures(
        resolved_sessions.drop("net_revenue"),
        ["userid"],
        RESOLVED_ORDER,
        {
            "from_channel": previous(col("channel")),
            "after_purchase": previous(col("paid")),
        },
    )
    return windowed.groupBy(
        "from_channel", "after_purchase", col("channel").alias("to_channel")
    ).agg(count("*").alias("moves"), count_if("paid").alias("paid_moves"))
