"""Active user counts, growth, churn and retention.

Windows here run on data already reduced to one row per day or month, either per user or overall,
so window partition size is bounded by the number of calendar periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.dates import month_label, month_number, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.plans.sessions import get_user_activity, with_periods

ROLLING_DAYS = (1, 7, 30)


def monthly_active_users(
    sessions: DataFrame, times: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Count distinct users per calendar month as ``(year_month, active_users)``, oldest first.

    Sessions with a null timestamp are grouped into a final row with a null month.
    """
    counts = count_users_by_month(get_monthly_membership(sessions, times, hot))
    return counts.orderBy(asc_nulls_last("year_month"))


def get_monthly_membership(
    sessions: DataFrame, times: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the distinct ``(month, userid)`` pairs that have a session, including nulls."""
    activity = with_periods(sessions, times, month_start("ts").alias("month"), hot)
    return activity.select("month", "userid").distinct()


def count_users_by_month(members: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_monthly_membership`` to ``(year_month, active_users)``."""
    return (
        members.groupBy("month")
        .agg(count("userid").alias("active_users"))
        .select(month_label("month").alias("year_month"), "active_users")
    )


def get_active_days(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return the distinct ``(userid, day)`` pairs that have a session."""
    activity = get_user_activity(sessions, times, to_date("ts").alias("day"))
    return activity.select("userid", "day").distinct()


def get_active_months(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Return the distinct ``(userid, month)`` pairs that have a session."""
    activity = get_user_activity(sessions, times, month_start("ts").alias("month"))
    return activity.select("userid", "month").distinct()


def rolling_active_users(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows for each active day.

    Returns ``activity_date``, ``users_1d``, ``users_7d``, ``users_30d`` and ``stickiness``, the
    ratio of daily to 30-day active users.

    Each active day counts its user until the window expires or the user's next active day,
    whichever comes first. A running total of these entry and exit deltas gives the counts without
    exploding each row into every window that contains it.
    """
    next_day = lead("day").over(Window.partitionBy("userid").orderBy("day"))
    # Gaps longer than the largest window are equivalent, so cap them to keep cardinality low.
    gap_days = least(datediff(next_day, "day"), lit(max(ROLLING_DAYS)))
    intervals = (
        get_active_days(sessions, times)
        .withColumn("pause", gap_days)
        .groupBy("day", "pause")
        .count()
    )

    def make_delta(window_days: int, day: Column, users: Column) -> Column:
        return struct(
            lit(window_days).alias("width"), day.alias("day"), users.alias("users")
        )

    # For each window size, add an interval's users at its start and subtract them at its end.
    deltas = []
    for window_days in ROLLING_DAYS:
        exit_day = date_add("day", least("pause", lit(window_days)))
        deltas.append(make_delta(window_days, col("day"), col("count")))
        deltas.append(make_delta(window_days, exit_day, -col("count")))

    def count_users(window_days: int) -> Column:
        net_change = total(when(col("width") == window_days, col("users")))
        return (
            F.sum(net_change).over(Window.orderBy("day")).alias(f"users_{window_days}d")
        )

    return (
        intervals.select(inline(array(*deltas)))
        .groupBy("day")
        .agg(*map(count_users, ROLLING_DAYS))
        .filter(col("users_1d") > 0)
        .withColumnRenamed("day", "activity_date")
        .withColumn("stickiness", col("users_1d") / col("users_30d"))
    )


def monthly_user_growth(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and lapsed users per month.

    New users were never active before, retained users were active in the previous month, and
    returned users only before that. Lapsed users were active in the previous month but not this
    one. An inactive month directly after an active one also gets a row, unless the data ends there.
    """
    previous_month = lag("month").over(Window.partitionBy("userid").orderBy("month"))
    counts = (
        get_active_months(sessions, times)
        .withColumn("away", month_number("month") - month_number(previous_month))
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            count_if(col("away").isNull()).alias("new"),
            count_if(col("away") == 1).alias("retained"),
            count_if(col("away") > 1).alias("returned"),
        )
    )
    # Emit each month's counts for both that month and the next.
    shifted_counts = (
        counts.withColumn("last_month", F.max("month").over(Window.partitionBy()))
        .withColumn("shift", explode(lit([0, 1])))
        .withColumn("month", add_months("month", "shift"))
        .filter(col("month") <= col("last_month"))
    )

    def sum_users(status: str, shift: int = 0) -> Column:
        return total(when(col("shift") == shift, col(status)))

    return shifted_counts.groupBy(month_label("month").alias("year_month")).agg(
        sum_users("active").alias("active_users"),
        sum_users("new").alias("new_users"),
        sum_users("retained").alias("retained_users"),
        sum_users("returned").alias("returned_users"),
        (sum_users("active", shift=1) - sum_users("retained")).alias("lapsed_users"),
    )


def cohort_retention(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month.

    Returns one row per ``cohort_month`` and ``months_since`` that has an active user, with
    ``cohort_users``, ``active_users`` and their ratio, ``retention``.
    """
    # The whole cohort is active in its first month.
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return (
        get_active_months(sessions, times)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "cohort_users",
            "active_users",
            (col("active_users") / col("cohort_users")).alias("retention"),
        )
    )
