"""Approximate aggregations using sketches, whose size is independent of the input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
)

from tallyhouse import scratch
from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null
from tallyhouse.plans.channels import grain_label
from tallyhouse.plans.sessions import (
    partition_by_session,
    hot_sessions,
    get_user_activity,
)

# With 2^14 registers or retained hashes, a distinct count has a standard error of 0.8%.
DISTINCT_SKETCH_LG_K = 14
# A quantile sketch of this size has a normalized rank error of about 0.03%.
QUANTILE_SKETCH_K = 8_192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def build_daily_user_sketches(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per day and channel that can be stored and merged."""
    return (
        get_user_activity(
            sessions.filter(all_not_null("channel")), times, to_date("ts").alias("day")
        )
        .groupBy("day", "channel")
        .agg(hll_sketch_agg("userid", DISTINCT_SKETCH_LG_K).alias("users"))
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over a cube of month and channel from daily sketches."""
    return (
        daily_sketches.withColumn("month", month_start("day"))
        .cube("month", "channel")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"))
        .select(
            grain_label(),
            month_label("month").alias("year_month"),
            "channel",
            "users_estimate",
        )
    )


def build_monthly_user_sketches(sessions: DataFrame, times: DataFrame) -> DataFrame:
    """Build a theta sketch of users per month. Unlike HyperLogLog, these can be intersected."""
    return (
        get_user_activity(sessions, times, month_start("ts").alias("month"))
        .groupBy("month")
        .agg(theta_sketch_agg("userid", DISTINCT_SKETCH_LG_K).alias("users"))
    )


def estimate_month_overlap(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection of active users for each pair of months."""
    sketches = scratch.materialize(monthly_sketches.select("month", "users"))
    # Month pairs are generated in a single task, so join the sketches only after repartitioning.
    later_months_window = Window.orderBy(desc("month_a")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    union_estimate = theta_sketch_estimate(
        theta_union("users_a", "users_b", DISTINCT_SKETCH_LG_K)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("users_a", "users_b")
    )
    return (
        sketches.select(col("month").alias("month_a"))
        .withColumn("later_months", collect_list("month_a").over(later_months_window))
        .select("month_a", explode("later_months").alias("month_b"))
        .repartition(sketches.sparkSession.sparkContext.defaultParallelism)
        .join(sketches.toDF("month_a", "users_a"), "month_a")
        .join(sketches.toDF("month_b", "users_b"), "month_b")
        .withColumn("either_estimate", union_estimate)
        .select(
            month_label("month_a").alias("month_a"),
            month_label("month_b").alias("month_b"),
            "either_estimate",
            least(intersection_estimate, "either_estimate").alias("both_estimate"),
        )
    )


def approx_amount_quantiles(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per channel.

    The sketch stores 64-bit integers, so each estimate is an actual payment amount.
    """
    session_channels = sessions.filter(all_not_null("channel")).select(
        "sessionid", "channel"
    )
    amounts = payments.filter(all_not_null("amount"))
    hot_in_sessions = hot_sessions(session_channels)
    hot_in_payments = hot_sessions(amounts)
    distinct_channels = partition_by_session(
        session_channels, hot_in_sessions
    ).distinct()
    estimates = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("amount", QUANTILE_SKETCH_K),
        lit(list(QUANTILES.values())),
    )
    quantile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        join_salted(
            distinct_channels,
            amounts,
            "sessionid",
            "inner",
            hot_in_sessions,
            hot_in_payments,
        )
        .groupBy("channel")
        .agg(count("*").alias("payments"), estimates.alias("estimates"))
        .select("channel", "payments", *quantile_columns)
    )


def approx_heavy_users(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter accounts in a single scan, without shuffling user rows.

    Every account with at least ``min_share`` of the rows is reported, and none with under half
    of that. For any input order, the frequent-items sketch guarantees an error below
    ``3.5 / max_items_tracked`` of all rows, well within the margin between those two thresholds.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("userid"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )
    return (
        sessions.filter(all_not_null("userid"))
        .withColumn("group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(lit("all"))
        .agg(candidates.alias("candidates"), F.sum("rows").alias("total_rows"))
        .select(inline("candidates").alias("userid", "rows_estimate"), "total_rows")
        .filter(col("rows_estimate") >= 0.75 * min_share * col("total_rows"))
    )
