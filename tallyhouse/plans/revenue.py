"""User revenue reports: top users, revenue concentration and lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
)

from tallyhouse.functions.dates import month_label, month_number, month_start
from tallyhouse.functions.numbers import integer_divide, total
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null
from tallyhouse.operators.running import group_sum, running_sum, with_window_measures
from tallyhouse.plans.sessions import RESOLVED_ORDER, gross_revenue, monthly_sessions


def gross_revenue_per_user(
    sessions: DataFrame, payments: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return raw gross revenue per user, including zeros. Null user ids form a single group."""
    session_revenue = payments.groupBy("sessionid").agg(gross_revenue())
    return (
        join_salted(sessions, session_revenue, "sessionid", "left", hot_keys)
        .groupBy("userid")
        .agg(total("gross_revenue").alias("gross_revenue"))
    )


def top_users_by_gross_revenue(
    sessions: DataFrame,
    payments: DataFrame,
    k: int = 10,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return ``(userid, sum_amount)`` for the top ``k`` users by gross revenue, highest first.

    Ties are broken by ascending ``userid``.
    """
    return (
        gross_revenue_per_user(sessions, payments, hot_keys)
        .withColumnRenamed("gross_revenue", "sum_amount")
        .orderBy(desc("sum_amount"), asc_nulls_last("userid"))
        .limit(k)
    )


def top_users_per_channel_month(
    sessions: DataFrame, times: DataFrame, payments: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` billed users by gross revenue for each month and channel.

    ``user_rank`` starts at 1, and ties are broken by ascending ``userid``.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``k``
    rows per month and channel, even for a large channel.
    """
    rank_window = Window.partitionBy("month", "channel").orderBy(
        desc("gross_revenue"), "userid"
    )
    return (
        monthly_sessions(sessions, times, payments)
        .filter(col("billed") & all_not_null("month", "channel", "userid"))
        .groupBy("month", "channel", "userid")
        .agg(F.sum("gross_revenue").alias("gross_revenue"))
        .withColumn("user_rank", row_number().over(rank_window))
        .filter(col("user_rank") <= k)
        .withColumn("year_month", month_label("month"))
        .select("year_month", "channel", "user_rank", "userid", "gross_revenue")
    )


def revenue_concentration(
    sessions: DataFrame, payments: DataFrame, num_bands: int = 100
) -> DataFrame:
    """Split non-null users into ``num_bands`` quantile bands by gross revenue, band 1 highest.

    For each ``band``, returns the number of ``users``, their ``gross_revenue``, the minimum per
    user (``least_revenue``), and the ``cumulative_share`` of total revenue through this band.

    Only distinct amounts are ranked. Users tied at an amount, such as all non-paying users,
    occupy a range of ranks, which is then split across the bands it overlaps.
    """
    user_revenue = gross_revenue_per_user(
        sessions.filter(all_not_null("userid")), payments
    )
    tie_count = col("tied")
    total_users = col("all_users")
    ranked_amounts = with_window_measures(
        user_revenue.groupBy("gross_revenue").agg(count("*").alias("tied")),
        [],
        # The bitwise complement reverses the order of integers and cannot overflow.
        [bitwise_not("gross_revenue")],
        {"end_rank": running_sum(tie_count), "all_users": group_sum(tie_count)},
    )
    # Rank ranges are zero-based and half-open: [start_rank, end_rank).
    start_rank = col("end_rank") - tie_count
    end_rank = col("end_rank")

    def get_band(rank: Column) -> Column:
        return integer_divide(rank * num_bands, total_users).cast("int") + 1

    def get_band_end(band: Column) -> Column:
        return integer_divide(band * total_users + num_bands - 1, num_bands)

    overlapping_bands = sequence(get_band(start_rank), get_band(end_rank - 1))
    band = col("band")
    users_in_band = least(end_rank, get_band_end(band)) - greatest(
        start_rank, get_band_end(band - 1)
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    cumulative_revenue = F.sum("gross_revenue").over(Window.orderBy("band"))
    total_revenue = F.sum("gross_revenue").over(Window.partitionBy())
    return (
        ranked_amounts.withColumn("band", explode(overlapping_bands))
        .filter(users_in_band > 0)
        .groupBy("band")
        .agg(
            F.sum(users_in_band).alias("users"),
            F.sum(users_in_band * col("gross_revenue")).alias("gross_revenue"),
            F.min("gross_revenue").alias("least_revenue"),
        )
        .withColumn("cumulative_share", try_divide(cumulative_revenue, total_revenue))
    )


def cohort_lifetime_value(resolved: DataFrame) -> DataFrame:
    """Return cumulative net revenue per user by cohort (channel and month of first session).

    There is one row per cohort and ``months_since`` with at least one session. It holds that
    month's ``net_revenue`` and ``value_per_user``, the running total divided by ``cohort_users``.
    """
    user_months = resolved.groupBy("userid", month_start("ts").alias("month")).agg(
        min_by("channel", struct(*RESOLVED_ORDER)).alias("channel"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    # Partitions stay small in both windows, with only one row per month.
    user_window = Window.partitionBy("userid").orderBy("month")
    cohort_window = Window.partitionBy("first_channel", "cohort").orderBy("month")
    return (
        user_months.withColumn("first_channel", first("channel").over(user_window))
        .withColumn("cohort", first("month").over(user_window))
        .groupBy("first_channel", "cohort", "month")
        .agg(count("*").alias("users"), F.sum("net_revenue").alias("net_revenue"))
        .withColumn("cohort_users", first("users").over(cohort_window))
        .select(
            "first_channel",
            month_label("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "cohort_users",
            "net_revenue",
            (F.sum("net_revenue").over(cohort_window) / col("cohort_users")).alias(
                "value_per_user"
            ),
        )
    )
