"""Group each user's sessions into visits separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from tallyhouse import scratch
from tallyhouse.operators.intervals import sessionize_intervals, time_bucket
from tallyhouse.operators.joins import join_salted, join_skewed
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.plans.sessions import partition_by_session, hot_sessions

VISIT_GAP = timedelta(minutes=30)


def user_visits(
    sessions: DataFrame, times: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return ``(userid, visit_no, started_at, ended_at, sessions)`` for each visit.

    Inactivity longer than ``gap`` starts a new visit, and ``sessions`` counts distinct ids.

    Sessionization runs on just one row per user and time bucket. A session spanning several
    buckets is counted in each and tracks its previous bucket. If that bucket is in the same visit,
    the duplicate count is subtracted, so only multi-bucket sessions are joined back to the visits.
    """
    hot = hot_sessions(sessions, times)
    previous_bucket = lag("cell").over(Window.partitionBy("sessionid").orderBy("cell"))
    session_buckets = (
        partition_by_session(times.filter(all_not_null("ts")), hot)
        .groupBy("sessionid", time_bucket("ts", gap).alias("cell"))
        .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
        .withColumn("seen_before", previous_bucket)
    )
    user_sessions = sessions.filter(all_not_null("userid")).select(
        "userid", "sessionid"
    )
    distinct_user_sessions = partition_by_session(user_sessions, hot).distinct()
    interval_aggs = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    session_counts = scratch.materialize(
        join_salted(distinct_user_sessions, session_buckets, "sessionid", hot_left=hot)
        .groupBy("userid", "cell", "seen_before")
        .agg(*interval_aggs, count("*").alias("sessions"))
    )
    visit_aggs = *interval_aggs, F.sum("sessions").alias("sessions")
    user_buckets = session_counts.groupBy("userid", "cell").agg(*visit_aggs)
    sessionized = scratch.materialize(sessionize_intervals(user_buckets, "userid", gap))
    duplicate_counts = join_skewed(
        session_counts.filter(all_not_null("seen_before")),
        sessionized.select("userid", "cell", "chain_no", "chain_start"),
        ["userid", "cell"],
        condition=col("seen_before") >= time_bucket("chain_start", gap),
    )
    return (
        union_by_name(
            sessionized, duplicate_counts.withColumn("sessions", -col("sessions"))
        )
        .groupBy("userid", col("chain_no").alias("visit_no"))
        .agg(*visit_aggs)
    )
