"""Incrementally update user visits, extending and merging them as late events arrive.

Spark's session windows require a watermark and drop late data, but this job must accept events
however late they are. Instead, new events are sessionized with the adjacent stored visits, and
sessions are recounted only for changed visits that contain more than one event.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from tallyhouse import scratch
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.intervals import sessionize_intervals, time_bucket
from tallyhouse.operators.joins import can_broadcast, join_skewed
from tallyhouse.operators.rows import null_safe_isin, all_not_null, union_by_name
from tallyhouse.operators.sieve import (
    build_bloom_filter,
    apply_bloom_filter,
    with_bloom_match,
)
from tallyhouse.plans.sessions import get_user_activity
from tallyhouse.plans.visits import VISIT_GAP
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.streaming.lookups import StaticTable
from tallyhouse.warehouse import Batch, Table
from tallyhouse.warehouse.merge import collect_partition_values

VISIT_SCHEMA = "userid bigint, started_at timestamp_ntz, ended_at timestamp_ntz, sessions bigint, month date"
_EVENT_SCHEMA = "userid bigint, sessionid string, ts timestamp_ntz, month date"


def keep_user_visits(
    sessions: DataFrame,
    times: DataFrame,
    target: Table,
    checkpoint: str,
    gap: timedelta = VISIT_GAP,
) -> None:
    """Maintain one row per visit from the ``times`` stream and ``sessions`` table.

    The target is partitioned by the ``month`` in which a visit starts. The events used to count
    each visit's distinct sessions are stored in ``TARGET_events``.
    """
    user_lookup = StaticTable(sessions.select("userid", "sessionid"))
    events = target.companion("events").declare(_EVENT_SCHEMA, "month")
    target.declare(VISIT_SCHEMA, "month")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        session_users, hot_keys = user_lookup.join_side(batch_df)
        new_events = scratch.materialize(
            get_user_activity(session_users, batch_df, col("ts"), hot_keys).distinct()
        )
        events.once(batch).append(new_events.withColumn("month", month_start("ts")))
        affected, unaffected = _split_affected_visits(target.read(), new_events, gap)
        sessionized = scratch.materialize(_sessionize_visits(affected, new_events, gap))
        changed_days = _explode_by_day(sessionized.filter("changed"))
        months = collect_partition_values(
            changed_days.withColumn("month", month_start("day")), "month"
        )
        in_months = null_safe_isin("month", months)
        uncounted = _explode_by_day(sessionized.filter(~all_not_null("sessions")))
        recounted = _count_sessions(events.read().filter(in_months), uncounted)
        counted = sessionized.filter(all_not_null("sessions")).drop("changed")
        visits = union_by_name(counted, recounted).withColumn(
            "month", month_start("started_at")
        )
        target.replace_partitions(
            visits.filter(in_months), months, unaffected.filter(in_months)
        )

    process_available_batches(times, checkpoint, process_batch)


def _split_affected_visits(
    visits: DataFrame, new_events: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split visits into those possibly within ``gap`` of their user's new events, and the rest.

    Neither result is shuffled. Visits are checked against a Bloom filter by user and day, using a
    null day for visits that span midnight. False positives pass through sessionization unchanged.
    """
    start = col("ts") - lit(gap)
    end = col("ts") + lit(gap)
    # Collect the timestamps as strings to avoid time zone conversion in the Python round trip.
    bounds = new_events.agg(
        F.min(start).cast("string"), F.max(end).cast("string")
    ).first()
    lower_bound, upper_bound = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    in_range = (
        (col("ended_at") >= lower_bound)
        & (col("started_at") <= upper_bound)
        & (col("month") <= to_date(upper_bound))
    )
    days = array_append(sequence(to_date(start), to_date(end)), lit(None).cast("date"))
    user_days = new_events.select(
        col("userid").cast("bigint"), explode(days).alias("day")
    )
    bloom_filter = scratch.materialize(build_bloom_filter(user_days, "userid", "day"))
    visit_day = when(
        to_date("started_at") == to_date("ended_at"), to_date("started_at")
    )
    flagged = with_bloom_match(visits, bloom_filter, "userid", visit_day)
    is_affected = in_range & col("passes")
    return flagged.filter(is_affected).drop("passes"), flagged.filter(
        ~is_affected
    ).drop("passes")


def _sessionize_visits(
    visits: DataFrame, new_events: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize stored visits with new events, flagging whether each visit has ``changed``.

    ``sessions`` is set for an unmerged stored visit or a single new event, and is null otherwise.
    """
    is_single_row = count("*") == 1
    bucket_intervals = new_events.groupBy(
        "userid", time_bucket("ts", gap).alias("cell")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        when(is_single_row, 1).alias("sessions"),
        lit(True).alias("changed"),
    )
    return (
        sessionize_intervals(
            union_by_name(visits.withColumn("changed", lit(False)), bucket_intervals),
            "userid",
            gap,
        )
        .groupBy("userid", col("chain_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            when(is_single_row, F.max("sessions")).alias("sessions"),
            (bool_or("changed") | ~is_single_row).alias("changed"),
        )
    )


def _explode_by_day(visits: DataFrame) -> DataFrame:
    """Explode each visit's user and time range into one row per ``day`` that it spans."""
    days = sequence(to_date("started_at"), to_date("ended_at"))
    return visits.select("userid", "started_at", "ended_at", explode(days).alias("day"))


def _count_sessions(events: DataFrame, visit_days: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per visit. Users have few visits a day, limiting join fan-out."""
    join_keys = ["userid", "day"]
    dated_events = events.withColumn("day", to_date("ts"))
    if can_broadcast(visit_days):
        visit_days = broadcast(visit_days)
    else:
        dated_events = apply_bloom_filter(dated_events, visit_days, *join_keys)
    in_visit = col("ts").between(col("started_at"), col("ended_at"))
    return (
        join_skewed(dated_events, visit_days, join_keys, "inner", in_visit)
        .groupBy("userid", "started_at", "ended_at")
        .agg(count_distinct("sessionid").alias("sessions"))
    )
