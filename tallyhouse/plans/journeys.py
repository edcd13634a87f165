"""User journey reports: first and last channel, session sequence and time to first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, when

from tallyhouse.functions.dates import MICROS_PER_SECOND, epoch_micros
from tallyhouse.functions.numbers import integer_divide
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null
from tallyhouse.operators.running import group_sum, running_sum, with_window_measures
from tallyhouse.plans.sessions import RESOLVED_ORDER, hot_sessions, raw_session_order


def first_last_channel(
    sessions: DataFrame,
    times: DataFrame,
    limit: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``(userid, first_channel, last_channel)`` from each user's first and last session.

    Null timestamps sort last, and ties are broken by session id and then by channel. If
    ``limit`` is set, only that many users are returned, in ascending ``userid`` order.
    """
    endpoints = aggregate_journey_endpoints(
        get_endpoint_candidates(sessions, times, hot)
    )
    endpoints = endpoints.select("userid", "first_channel", "last_channel")
    return endpoints if limit is None else endpoints.orderBy("userid").limit(limit)


def get_endpoint_candidates(
    sessions: DataFrame, times: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Convert each session row to a single-session journey for ``aggregate_journey_endpoints``.

    Rows with a null ``userid`` are dropped. Only a session's earliest and latest timestamps can
    affect the result, so ``times`` is aggregated to those before the join.
    """
    has_null_ts = count("ts") < count("*")
    session_bounds = times.groupBy("sessionid").agg(
        F.min("ts").alias("first_ts"), when(~has_null_ts, F.max("ts")).alias("last_ts")
    )
    joined = join_salted(
        sessions.filter(all_not_null("userid")),
        session_bounds,
        "sessionid",
        hot_left=hot,
    )
    endpoint_columns = {
        f"{prefix}_{column}": col(column)
        for prefix in ("first", "last")
        for column in ("sessionid", "channel")
    }
    return joined.withColumns(endpoint_columns).drop("sessionid", "channel")


def aggregate_journey_endpoints(journeys: DataFrame) -> DataFrame:
    """Aggregate each user's rows to the earliest ``first_*`` and the latest ``last_*`` columns.

    The output has the same columns as the input, so it can be merged with new rows incrementally.
    """

    def build_endpoint_struct(prefix: str) -> Column:
        ts = col(f"{prefix}_ts")
        is_null_ts = ts.isNull().alias("untimed")
        return struct(is_null_ts, ts, f"{prefix}_sessionid", f"{prefix}_channel")

    return (
        journeys.groupBy("userid")
        .agg(
            F.min(build_endpoint_struct("first")).alias("first"),
            F.max(build_endpoint_struct("last")).alias("last"),
        )
        .select("userid", "first.*", "last.*")
        .drop("untimed")
    )


def session_sequence(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Number each user's raw sessions in ascending and descending time order.

    ``seq_asc`` and ``seq_desc`` start at 1 and have no gaps. Duplicate rows get consecutive
    numbers, and rows with a null ``userid`` are numbered as a single group.
    """
    numbered = with_window_measures(
        join_salted(sessions, times, "sessionid", hot_right=hot_sessions(times)),
        ["userid"],
        raw_session_order(),
        {"seq_asc": running_sum(lit(1)), "rows": group_sum(lit(1))},
    )
    seq_desc = (col("rows") + 1 - col("seq_asc")).alias("seq_desc")
    return numbered.select("userid", "seq_asc", seq_desc, "sessionid", "channel", "ts")


def acquisition_funnel(resolved: DataFrame) -> DataFrame:
    """Return users, buyers, repeat buyers and median time to purchase per ``first_channel``.

    Time to purchase is measured from a buyer's first session to their first paid session.
    ``median_wait_seconds`` is exact. It is computed from a cumulative count of buyers ordered by
    wait time, because Spark's ``median`` would collect all of a channel's values in one task.
    """
    first_purchase_ts = F.min(when(col("paid"), col("ts")))
    wait_histogram = (
        resolved.groupBy("userid")
        .agg(
            min_by("channel", struct(*RESOLVED_ORDER)).alias("first_channel"),
            (epoch_micros(first_purchase_ts) - epoch_micros(F.min("ts"))).alias("wait"),
            count_if("paid").alias("purchases"),
        )
        .groupBy("first_channel", "wait")
        .agg(
            count("*").alias("users"),
            count("wait").alias("buyers"),
            count_if(col("purchases") > 1).alias("repeat_buyers"),
        )
    )
    buyers = col("buyers")
    rank = col("rank")
    total_buyers = col("all_buyers")
    ranked = with_window_measures(
        wait_histogram,
        ["first_channel"],
        ["wait"],
        {"rank": running_sum(buyers), "all_buyers": group_sum(buyers)},
    )

    def get_wait_at(position: Column) -> Column:
        """Return the wait time at ``position``. Tied buyers share a row holding their last rank."""
        return F.max(when(position.between(rank - buyers + 1, rank), col("wait")))

    middle_pair_sum = get_wait_at(integer_divide(total_buyers + 1, 2)) + get_wait_at(
        integer_divide(total_buyers, 2) + 1
    )
    return ranked.groupBy("first_channel").agg(
        *(
            F.sum(column).alias(column)
            for column in ("users", "buyers", "repeat_buyers")
        ),
        (middle_pair_sum / (2 * MICROS_PER_SECOND)).alias("median_wait_seconds"),
    )
