"""Joins and aggregations of the three session tables that the reports build on.

Throughout this package ``sessions`` has ``(userid, sessionid, channel)``, ``times`` has
``(sessionid, ts)`` and ``payments`` has ``(sessionid, refunded, amount)``. None of them has a
unique key, and there are two ways to combine them:

* *raw*: join without deduplicating, so a duplicate ``sessionid`` multiplies revenue;
* *resolved*: first deduplicate to one user, channel and timestamp per session. Reports on
  resolved sessions expect the output of ``resolve_sessions`` or ``resolve_clean_sessions``.

In both cases the tables are aggregated before they are joined, so duplicate rows multiply the
work only where they also multiply the output.

A report's ``hot`` parameter expects the ``hot_sessions`` of its input tables. If it is omitted,
the report detects the hot keys itself, which costs an extra scan of the session ids.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tallyhouse import folders, scratch
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.operators.hot_keys import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
)
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.sources.tables import SESSION_LOG, InputTable, read_tables

# Sort order for a user's resolved sessions.
RESOLVED_ORDER = ("ts", "sessionid")


def gross_revenue() -> Column:
    """Sum all payments with a non-null refund flag, whether refunded or not."""
    return total(when(col("refunded").isNotNull(), col("amount"))).alias(
        "gross_revenue"
    )


def net_revenue() -> Column:
    """Sum payments whose refund flag is false. Refunds are excluded, not subtracted."""
    return total(when(~col("refunded"), col("amount"))).alias("net_revenue")


def raw_session_order() -> list[Column]:
    """Return the sort keys for a user's raw rows: timestamp (nulls last), session id, channel."""
    return [
        col("ts").isNull().alias("untimed"),
        *map(col, ["ts", "sessionid", "channel"]),
    ]


def hot_sessions(*tables: DataFrame) -> HotKeys:
    """Find session ids with too many rows across these tables for a single task."""
    session_ids = union_by_name(*(table.select("sessionid") for table in tables))
    return find_hot_keys(session_ids.filter(all_not_null("sessionid")), "sessionid")


def read_hot_sessions(
    spark: SparkSession, data_dir: str, *tables: InputTable
) -> HotKeys:
    """Return the input tables' ``hot_sessions``, cached per Spark session until a table changes."""
    hot = NO_HOT_KEYS
    for table in tables:
        version = folders.get_modification_time(
            spark, table.path(data_dir)
        ), get_hot_key_threshold(spark)
        hot |= _get_cached_hot_sessions(spark, data_dir, table, version)
    return hot


@lru_cache(maxsize=16)
@scratch.lasting()
def _get_cached_hot_sessions(
    spark: SparkSession, data_dir: str, table: InputTable, version: tuple
) -> HotKeys:
    return hot_sessions(table.read(spark, data_dir))


def partition_by_session(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Drop null session ids and, unless there are hot keys, repartition by session id.

    Ids are nearly unique, so map-side aggregation only helps when some are ``hot``.
    Otherwise, a single shuffle by id serves both the aggregation and the join that follow.
    """
    df = df.filter(all_not_null("sessionid"))
    return df if hot else df.repartition("sessionid")


def with_periods(
    sessions: DataFrame, times: DataFrame, period: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Join each ``sessions`` row to every distinct ``period`` (e.g. month) of its timestamps."""
    hot = hot_sessions(sessions, times) if hot is None else hot
    periods = partition_by_session(times.select("sessionid", period), hot).distinct()
    return join_salted(sessions, periods, "sessionid", hot_left=hot)


def get_user_activity(
    sessions: DataFrame, times: DataFrame, period: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Apply ``with_periods`` to rows with a non-null user and timestamp."""
    return with_periods(
        sessions.filter(all_not_null("userid")),
        times.filter(all_not_null("ts")),
        period,
        hot,
    )


def monthly_sessions(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each ``sessions`` row once per ``month`` of its timestamps, with its raw revenue.

    ``paid`` flags sessions with any payment, and ``billed`` those with a payment whose refund flag
    is non-null. A session with two timestamps in a month counts its payments twice in that month.
    """
    hot = hot_sessions(sessions, times) if hot is None else hot
    session_months = partition_by_session(
        times.select("sessionid", month_start("ts").alias("month")), hot
    )
    monthly_counts = session_months.groupBy("sessionid", "month").count()
    payment_totals = payments.groupBy("sessionid").agg(
        count("refunded").alias("flagged"), gross_revenue(), net_revenue()
    )
    facts = monthly_counts.join(payment_totals, "sessionid", "left").select(
        "sessionid",
        "month",
        col("flagged").isNotNull().alias("paid"),
        (col("flagged") > 0).alias("billed"),
        (col("count") * zero_if_null("gross_revenue")).alias("gross_revenue"),
        (col("count") * zero_if_null("net_revenue")).alias("net_revenue"),
    )
    return join_salted(sessions, facts, "sessionid", hot_left=hot)


def session_facts(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join the three tables without deduplicating, adding ``year_month`` and a ``paid`` flag.

    Each ``sessions`` row appears once per combination of its session's timestamps and payments,
    or once per timestamp if the session has no payment.
    """
    hot_in_sessions, hot_in_times, hot_in_payments = map(
        hot_sessions, (sessions, times, payments)
    )
    if hot_in_sessions or hot_in_times:
        # Duplicates differ only by input partition id. Keep it so the second join can salt them too.
        sessions = sessions.withColumn("_listed_in", spark_partition_id())
        times = times.withColumn("_timed_in", spark_partition_id())
    session_times = join_salted(
        sessions, times, "sessionid", "inner", hot_in_sessions, hot_in_times
    )
    payments_with_flag = payments.withColumn("paid", lit(True))
    facts = join_salted(
        session_times,
        payments_with_flag,
        "sessionid",
        "left",
        hot_in_sessions | hot_in_times,
        hot_in_payments,
    )
    return facts.select(
        "sessionid",
        "userid",
        "channel",
        "ts",
        month_label("ts").alias("year_month"),
        col("paid").isNotNull().alias("paid"),
        "refunded",
        "amount",
    )


def clean_sessions(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per session id in any table, with its minimum user, channel and timestamp.

    ``conflicting`` flags sessions with more than one distinct value for any of these. Each
    payment is counted exactly once in ``transactions``, ``gross_revenue`` and ``net_revenue``.
    """

    def has_conflict(column: str) -> Column:
        return ~F.min(column).eqNullSafe(F.max(column))

    conflicting = has_conflict("userid") | has_conflict("channel") | has_conflict("ts")
    return _aggregate_by_session(
        [sessions, times, payments.withColumn("paid", lit(True))],
        conflicting.alias("conflicting"),
        count("paid").alias("transactions"),
        gross_revenue(),
        net_revenue(),
    )


def resolve_sessions(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate sessions to their minimum user, channel and timestamp, requiring all three.

    If ``payments`` is given, adds ``paid`` (has any payment) and ``net_revenue``. This never runs
    hot key detection, but it avoids a sort if ``hot`` is given and empty.
    """
    if payments is None:
        resolved = _aggregate_by_session([sessions, times], hot=hot)
    else:
        resolved = _aggregate_by_session(
            [sessions, times, payments.withColumn("paid", lit(True))],
            (count("paid") > 0).alias("paid"),
            net_revenue(),
            hot=hot,
        )
    return resolved.filter(all_not_null("userid", "channel", "ts"))


def read_resolved_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session tables, including payments, from ``data_dir`` and resolve them."""
    hot = read_hot_sessions(spark, data_dir, *SESSION_LOG)
    return resolve_sessions(*read_tables(spark, data_dir, *SESSION_LOG), hot)


def resolve_clean_sessions(clean_df: DataFrame) -> DataFrame:
    """Derive the ``resolve_sessions`` output from stored ``clean_sessions``, without a shuffle.

    Resolving is the most expensive step of most reports, so use this to share it between them.
    """
    is_paid = (col("transactions") > 0).alias("paid")
    complete_df = clean_df.filter(all_not_null("userid", "channel", "ts"))
    return complete_df.select(
        "sessionid", "userid", "channel", "ts", is_paid, "net_revenue"
    )


def _aggregate_by_session(
    tables: list[DataFrame], *aggregates: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Compute min user, channel and timestamp plus ``aggregates`` per session in one shuffle."""
    min_exprs = (F.min(column).alias(column) for column in ("userid", "channel", "ts"))
    df = union_by_name(*tables).filter(all_not_null("sessionid"))
    if hot is not None:
        # min() on strings uses a sort aggregate, which would sort on both sides of the shuffle.
        df = partition_by_session(df, hot)
    return df.groupBy("sessionid").agg(*min_exprs, *aggregates)
