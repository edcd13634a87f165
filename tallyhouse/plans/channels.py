"""Users, conversion and revenue per marketing channel.

Rows are aggregated per user first, then per group. This gives exact counts of unique and paying
users in one pass, whereas two distinct counts would make Spark duplicate every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from tallyhouse import scratch
from tallyhouse.functions.dates import month_label, month_number, month_start
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import canonical_label
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.operators.joins import join_lookup, join_skewed
from tallyhouse.operators.overlap import count_shared_members
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.plans.sessions import monthly_sessions

_USER_COLUMNS = ("unique_users", "paid_users", "conversion_rate")
_REVENUE_COLUMNS = ("gross_revenue", "net_revenue")


def channel_monthly_summary(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    keep_unpaid: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Summarize users, conversion and revenue as logged, per non-null month and channel.

    Returns ``year_month``, ``channel``, ``unique_users``, ``paid_users``, ``conversion_rate``,
    ``gross_revenue`` and ``net_revenue``. A user with any payment counts as paying, even if it was
    refunded or has no amount. Groups with no payments are excluded unless ``keep_unpaid`` is set.
    """
    rows = monthly_sessions(sessions, times, payments, hot)
    return summarize_user_totals(user_totals(rows), keep_unpaid)


def user_totals(rows: DataFrame) -> DataFrame:
    """Aggregate paid status and revenue per month, channel and user. Safe to re-aggregate."""
    return rows.groupBy("month", "channel", "userid").agg(*_user_aggregates())


def summarize_user_totals(totals: DataFrame, keep_unpaid: bool = False) -> DataFrame:
    """Build the channel summary from the output of ``user_totals``."""
    summary = _aggregate_by_month_and_channel(
        totals.filter(all_not_null("month", "channel"))
    )
    if not keep_unpaid:
        summary = summary.filter("paid")
    return summary.select("year_month", "channel", *_USER_COLUMNS, *_REVENUE_COLUMNS)


def channel_monthly_users(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute ``unique_users``, ``paid_users`` and ``conversion_rate`` per month and channel.

    Unlike the summary, this keeps groups with no payments and groups with a null key.
    """
    totals = user_totals(monthly_sessions(sessions, times, payments))
    return _aggregate_by_month_and_channel(totals).select(
        "year_month", "channel", *_USER_COLUMNS
    )


def channel_monthly_revenue(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute gross and net revenue as logged, and ``refund_share``, per month and channel.

    Groups with sessions but no sales have zero revenue. Null keys form their own groups.
    """
    gross, net = map(col, _REVENUE_COLUMNS)
    return (
        monthly_sessions(sessions, times, payments)
        .groupBy("month", "channel")
        .agg(*_revenue_sums())
        .select(month_label("month").alias("year_month"), "channel", gross, net)
        .withColumn("refund_share", try_divide(gross - net, gross))
    )


def channel_summary_totals(
    sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate users and revenue by month and channel, by month, by channel and overall.

    The ``grain`` column identifies the level. Distinct user counts are not additive, so each user
    is aggregated at all four grains first.
    """
    totals = user_totals(monthly_sessions(sessions, times, payments))
    grains = [["month", "channel"], ["month"], ["channel"], []]
    return (
        totals.filter(all_not_null("month", "channel"))
        .groupingSets(
            [[*keys, "userid"] for keys in grains], "month", "channel", "userid"
        )
        .agg(*_user_aggregates())
        .transform(_aggregate_by_month_and_channel)
        .select(
            grain_label(),
            "year_month",
            "channel",
            "unique_users",
            "paid_users",
            *_REVENUE_COLUMNS,
        )
    )


def grain_label() -> Column:
    """Label a subtotal's grain, treating a null ``month`` or ``channel`` as rolled up."""
    label = concat_ws(
        "_", *(when(all_not_null(key), key) for key in ("month", "channel"))
    )
    return when(label == "", "all").otherwise(label).alias("grain")


def channel_month_over_month(resolved_sessions: DataFrame) -> DataFrame:
    """Compute period-over-period changes in each channel's users and net revenue.

    ``users_change`` and ``revenue_change`` are month over month, ``revenue_change_year`` is year
    over year, and ``revenue_to_date`` is calendar year to date. A month with no sessions counts as
    zero rather than being skipped.
    """
    month_window = Window.partitionBy("channel").orderBy(month_number("month"))
    ytd_window = Window.partitionBy("channel", year("month")).orderBy("month")

    def compute_change(column: str, months: int) -> Column:
        return col(column) - zero_if_null(
            F.sum(column).over(month_window.rangeBetween(-months, -months))
        )

    return (
        resolved_sessions.groupBy("channel", month_start("ts").alias("month"))
        .agg(
            count_distinct("userid").alias("unique_users"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .select(
            "channel",
            month_label("month").alias("year_month"),
            "unique_users",
            "net_revenue",
            compute_change("unique_users", 1).alias("users_change"),
            compute_change("net_revenue", 1).alias("revenue_change"),
            compute_change("net_revenue", 12).alias("revenue_change_year"),
            F.sum("net_revenue").over(ytd_window).alias("revenue_to_date"),
        )
    )


def channel_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard index for each pair of overlapping channels.

    Each pair appears once, with ``channel_a`` sorting before ``channel_b``.
    """
    overlap = count_shared_members(sessions, "userid", "channel")
    pairs = scratch.materialize(overlap.toDF("channel_a", "channel_b", "shared_users"))
    user_counts = pairs.filter(col("channel_a") == col("channel_b")).drop("channel_b")
    pairs = pairs.filter(col("channel_a") < col("channel_b"))
    pairs = join_skewed(pairs, user_counts.toDF("channel_a", "users_a"), "channel_a")
    pairs = join_skewed(pairs, user_counts.toDF("channel_b", "users_b"), "channel_b")
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return pairs.select(
        "channel_a",
        "channel_b",
        "users_a",
        "users_b",
        "shared_users",
        (col("shared_users") / union_size).alias("jaccard"),
    )


def channel_label_variants(sessions: DataFrame) -> DataFrame:
    """Group channel labels that differ only in case, leading or trailing spaces, or encoding.

    Returns, per ``clean_channel``: the number of variants (``spellings``), the most frequent one
    (``main_spelling``), and ``session_rows`` and ``unique_users`` across all variants.
    """
    labels = scratch.materialize(
        sessions.groupBy("channel")
        .agg(count("*").alias("rows"))
        .withColumn("clean_channel", canonical_label("channel"))
    )
    user_counts = (
        join_lookup(sessions, labels, "channel", "left")
        .select("clean_channel", "userid")
        .distinct()
        .groupBy("clean_channel")
        .agg(count("userid").alias("users"))
    )
    frequency_rank = when(all_not_null("channel"), struct(-col("rows"), "channel"))
    return (
        union_by_name(labels, user_counts)
        .groupBy("clean_channel")
        .agg(
            count("channel").alias("spellings"),
            min_by("channel", frequency_rank).alias("main_spelling"),
            F.sum("rows").alias("session_rows"),
            F.sum("users").alias("unique_users"),
        )
    )


def _revenue_sums() -> list[Column]:
    return [F.sum(column).alias(column) for column in _REVENUE_COLUMNS]


def _user_aggregates() -> list[Column]:
    return [bool_or("paid").alias("paid"), *_revenue_sums()]


def _aggregate_by_month_and_channel(totals: DataFrame) -> DataFrame:
    """Aggregate per-user totals. Rows with a null user count toward revenue but not user counts."""
    return (
        totals.groupBy("month", "channel")
        .agg(
            count("userid").alias("unique_users"),
            count(when(col("paid"), col("userid"))).alias("paid_users"),
            *_user_aggregates(),
        )
        .withColumn("year_month", month_label("month"))
        .withColumn("conversion_rate", try_divide("paid_users", "unique_users"))
    )
