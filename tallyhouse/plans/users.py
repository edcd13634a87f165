"""User profiles and identity resolution across linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    struct,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null
from tallyhouse.plans.activity import get_active_months


def user_profiles(resolved: DataFrame, answers: DataFrame) -> DataFrame:
    """Build one profile row for each user with a resolved session.

    Includes ``sessions``, ``paid_sessions``, ``first_ts``, ``last_ts`` and ``net_revenue``,
    the most frequent channel as ``main_channel``, and the user's ``latest_score``, if any.
    """
    channel_stats = resolved.groupBy("userid", "channel").agg(
        count("*").alias("sessions"),
        count_if("paid").alias("paid_sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    profiles = channel_stats.groupBy("userid").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("paid_sessions").alias("paid_sessions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("net_revenue").alias("net_revenue"),
        min_by("channel", struct(-col("sessions"), "channel")).alias("main_channel"),
    )
    latest_scores = (
        answers.filter(all_not_null("created_at", "score"))
        .groupBy("userid")
        .agg(max_by("score", struct("created_at", "id")).alias("latest_score"))
    )
    return profiles.join(latest_scores, "userid", "left")


def linked_accounts(sessions: DataFrame) -> DataFrame:
    """Return ``(userid, group_id, group_size)`` for every account.

    A group is a connected component of accounts linked by shared sessions, directly or
    transitively. Its ``group_id`` is its minimum user id.
    """
    account_groups = _link_accounts(sessions)
    group_sizes = account_groups.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    accounts = _with_group_id(
        sessions.filter(all_not_null("userid")).select("userid").distinct(),
        account_groups,
    )
    joined = join_salted(
        accounts,
        group_sizes,
        "group_id",
        "left",
        find_hot_keys(account_groups, "group_id"),
    )
    return joined.select("userid", "group_id", "group_size").fillna({"group_size": 1})


def monthly_active_people(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Count monthly active accounts and people, treating linked accounts as one person."""
    return (
        _with_group_id(get_active_months(sessions, times), _link_accounts(sessions))
        .groupBy("month")
        .agg(
            count("*").alias("active_users"), count_distinct("group_id").alias("people")
        )
        .select(month_label("month"), "active_users", "people")
        .toDF("year_month", "active_users", "active_people")
    )


def _link_accounts(sessions: DataFrame) -> DataFrame:
    """Return ``(userid, group_id)`` for each account linked to one with a smaller id.

    Accounts in a shared session are connected to its minimum user id rather than pairwise, so
    there is at most one edge per input row.
    """
    shared_sessions = (
        sessions.groupBy("sessionid")
        .agg(F.min("userid").alias("least"), F.max("userid").alias("greatest"))
        .filter(col("least") < col("greatest"))
    )
    edges = join_salted(sessions, shared_sessions, "sessionid").select(
        "userid", "least"
    )
    return connected_components(edges).toDF("userid", "group_id")


def _with_group_id(df: DataFrame, account_groups: DataFrame) -> DataFrame:
    joined = df.join(account_groups, "userid", "left")
    return joined.withColumn("group_id", coalesce("group_id", "userid"))
