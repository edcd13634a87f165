"""Per-group closed-form least-squares regressions, computed with plain aggregations."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.numbers import zero_if_null, total, snap_to_zero
from tallyhouse.operators.forecast_responses import (
    inspect_responses,
    filter_valid_responses,
)
from tallyhouse.operators.rows import all_not_null
from tallyhouse.plans.forecasts import forecast_errors, get_latest_outlook
from tallyhouse.plans.sessions import get_user_activity

_DAYS_PER_WEEK = 7
# Predictions below this threshold, including negative ones, are reported as zero users.
_USER_COUNT_EPSILON = 1e-6


def channel_traffic_forecast(
    sessions: DataFrame,
    times: DataFrame,
    start_date: date,
    end_date: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily users per channel after ``end_date`` from a trend and weekly seasonality.

    The training period is ``start_date`` through ``end_date``. Days without users count as 0. They
    add nothing to any sum, so they need no rows and only affect the precomputed calendar constants.
    """
    day_count = (end_date - start_date).days + 1
    if day_count <= _DAYS_PER_WEEK:
        raise ValueError(
            "A trend beside the weekly rhythm needs more than one week of history"
        )
    # With weekday fixed effects, the least-squares slope comes from regressing on the day index
    # centred within its weekday, and each level is that weekday's mean user count.
    weekdays = [
        range(start, day_count, _DAYS_PER_WEEK) for start in range(_DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in weekdays]
    sum_sq = sum(
        (day - mean_days[day % _DAYS_PER_WEEK]) ** 2 for day in range(day_count)
    )

    day, users = col("day"), col("users")
    weekday = pmod(day, _DAYS_PER_WEEK)
    centred_day = day - lit(mean_days)[weekday]
    levels = (
        total(when(weekday == n, users)) / len(days) for n, days in enumerate(weekdays)
    )
    training_times = times.filter(to_date("ts").between(start_date, end_date))
    day_index = datediff(to_date("ts"), lit(start_date)).alias("day")
    coefficients = (
        get_user_activity(
            sessions.filter(all_not_null("channel")), training_times, day_index
        )
        .groupBy("channel", "day")
        .agg(count_distinct("userid").alias("users"))
        .groupBy("channel")
        .agg(
            (F.sum(centred_day * users) / sum_sq).alias("slope"),
            array(*levels).alias("levels"),
        )
    )
    predicted = col("levels")[weekday] + col("slope") * centred_day
    future_days = sequence(lit(day_count), lit(day_count + horizon_days - 1))
    return coefficients.withColumn("day", explode(future_days)).select(
        "channel",
        date_add(lit(start_date), day).alias("target_date"),
        when(predicted < _USER_COUNT_EPSILON, 0.0)
        .otherwise(predicted)
        .alias("predicted_users"),
    )


def fit_forecast_bias(responses: DataFrame) -> DataFrame:
    """Regress forecast error on lead days, returning an ``intercept`` and ``slope`` per location.

    ``pairs`` is the number of observations. Locations with fewer than two distinct lead times
    are dropped.
    """
    return (
        forecast_errors(responses)
        .groupBy("location_id")
        .agg(
            count("*").alias("pairs"),
            snap_to_zero(regr_intercept("error", "lead_days")).alias("intercept"),
            snap_to_zero(regr_slope("error", "lead_days")).alias("slope"),
            (F.min("lead_days") < F.max("lead_days")).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def apply_bias_correction(responses: DataFrame, bias: DataFrame) -> DataFrame:
    """Return each location's latest seven-day forecast with a bias-corrected day temperature.

    ``bias`` comes from ``fit_forecast_bias``. The current day, which is the baseline for errors,
    and locations without a fitted bias are left uncorrected.
    """
    outlook = get_latest_outlook(filter_valid_responses(inspect_responses(responses)))
    lead_days = col("entry_no")
    expected_error = when(lead_days > 0, col("intercept") + col("slope") * lead_days)
    return outlook.join(bias, "location_id", "left").select(
        "location_id",
        lead_days.alias("lead_days"),
        "forecast_date",
        "day_temp",
        (col("day_temp") - zero_if_null(expected_error)).alias("corrected_day_temp"),
    )
