"""Weather forecast reports: fetched responses, current versions and forecast accuracy.

``responses`` has columns ``(fetch_id, location_id, fetched_at, body)`` and may contain duplicate
fetches. ``forecasts`` has columns ``(location_id, forecast_date, day_temp, min_temp, max_temp,
created_date)`` and may contain multiple versions per location and date.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    max_by,
    sqrt,
    struct,
    trunc,
    when,
)

from tallyhouse import scratch
from tallyhouse.functions.dates import epoch_to_date, timestamp_literal
from tallyhouse.functions.numbers import is_finite, snap_to_zero
from tallyhouse.operators.forecast_responses import (
    FORECAST_DAYS,
    TEMPERATURE_COLUMNS,
    explode_days,
    inspect_responses,
    filter_valid_responses,
    utc_offset,
)
from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.operators.running import previous, next_non_null, with_window_measures

FORECAST_KEY = ("location_id", "forecast_date")
FORECAST_COLUMNS = (*FORECAST_KEY, *TEMPERATURE_COLUMNS, "created_date")
FETCH_RANK_COLUMNS = ("fetched_at", "fetch_id")


def version_rank(*tie_breakers: str) -> list[Column | str]:
    """Return the version precedence: undated, then latest, then ``tie_breakers``, then warmest."""
    return [
        col("created_date").isNull(),
        "created_date",
        *tie_breakers,
        *TEMPERATURE_COLUMNS,
    ]


def flatten(
    responses: DataFrame,
    days: int | None = FORECAST_DAYS,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Explode the first ``days`` entries of each valid fetch into typed rows.

    Dates use the time zone ``zone``. With ``strict``, an invalid fetch fails the job.
    """
    fetches = _parse_valid_fetches(
        responses, "location_id", "fetched_at", strict=strict
    )
    return explode_days(fetches, days, zone).select(
        "fetch_id",
        "entry_no",
        "location_id",
        "fetched_at",
        "forecast_date",
        *TEMPERATURE_COLUMNS,
    )


def get_local_dates(responses: DataFrame, zone: str) -> DataFrame:
    """Return each entry's date in UTC, in ``zone`` and at the location's own UTC offset."""
    fetches = _parse_valid_fetches(responses, utc_offset("body").alias("offset"))
    return explode_days(fetches, days=None, zone=zone).select(
        "fetch_id",
        "entry_no",
        "dt",
        epoch_to_date(col("dt")).alias("utc_date"),
        col("forecast_date").alias("zone_date"),
        epoch_to_date(col("dt") + col("offset")).alias("place_date"),
    )


def get_forecast_versions(valid_responses: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the seven forecasts of each valid response, versioned by fetch time."""
    versions = explode_days(valid_responses, zone=zone).withColumnRenamed(
        "fetched_at", "created_date"
    )
    return versions.select(*FORECAST_COLUMNS)


def get_latest_outlook(valid_responses: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the seven entries of each location's latest valid response."""
    fetches = valid_responses.select("location_id", *FETCH_RANK_COLUMNS, "daily")
    latest_fetches = get_latest_per_key(fetches, ["location_id"], FETCH_RANK_COLUMNS)
    return explode_days(latest_fetches, zone=zone).drop("dt")


def get_current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the current version per location and date, with a count of ``superseded`` rows."""
    return get_latest_per_key(
        forecasts, FORECAST_KEY, version_rank(), superseded=count("*") - 1
    )


def get_forecasts_as_of(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the merged forecast table from the fetches at or before ``as_of``."""
    prior_responses = responses.filter(col("fetched_at") <= timestamp_literal(as_of))
    versions = get_forecast_versions(
        filter_valid_responses(inspect_responses(prior_responses))
    )
    return get_latest_per_key(versions, FORECAST_KEY, version_rank())


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per location and date, with ``valid_from`` and ``valid_to``.

    A fetch with unchanged temperatures does not create a new version, and the current version
    has a null ``valid_to``.
    """
    versions = get_forecast_versions(
        filter_valid_responses(inspect_responses(responses))
    )
    temperatures = struct(*TEMPERATURE_COLUMNS)
    has_changed = ~temperatures.eqNullSafe(col("before"))
    history = with_window_measures(
        get_latest_per_key(
            versions, [*FORECAST_KEY, "created_date"], TEMPERATURE_COLUMNS
        ),
        FORECAST_KEY,
        ["created_date"],
        {"before": previous(temperatures)},
        {"valid_to": next_non_null(when(has_changed, col("created_date")))},
    )
    return history.filter(has_changed).select(
        *FORECAST_KEY,
        col("created_date").alias("valid_from"),
        "valid_to",
        *TEMPERATURE_COLUMNS,
    )


def forecast_errors(responses: DataFrame) -> DataFrame:
    """Return each forecast's ``lead_days`` and signed error against the last same-day forecast."""
    entries = scratch.materialize(flatten(responses).drop("min_temp", "max_temp"))
    baseline = (
        entries.filter(col("entry_no") == 0)
        .groupBy(*FORECAST_KEY)
        .agg(max_by("day_temp", struct(*FETCH_RANK_COLUMNS)).alias("settled"))
    )
    return join_skewed(
        entries.filter(col("entry_no") > 0), baseline, FORECAST_KEY
    ).select(
        "location_id",
        col("entry_no").alias("lead_days"),
        (col("day_temp") - col("settled")).alias("error"),
    )


def error_by_lead(responses: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of the day temperature for lead times of one to six days."""
    error = col("error")
    return (
        forecast_errors(responses)
        .groupBy("lead_days")
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )
    )


def feed_health(
    responses: DataFrame, forecasts: DataFrame, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count total and valid fetches per location and flag whether the last valid one is stale.

    Age is measured against the latest fetch in the whole feed, not wall-clock time.
    """
    valid_fetch_time = when(all_not_null("daily"), col("fetched_at")).alias("sound_at")
    fetches = (
        inspect_responses(responses)
        .select("location_id", "fetch_id", valid_fetch_time)
        .distinct()
    )
    age = responses.agg(F.max("fetched_at")).scalar() - col("last_sound_at")
    return (
        union_by_name(fetches, forecasts.select("location_id"))
        .groupBy("location_id")
        .agg(
            count("fetch_id").alias("fetches"),
            count("sound_at").alias("sound_fetches"),
            F.max("sound_at").alias("last_sound_at"),
        )
        .withColumn("stale", coalesce(age > lit(max_age), lit(True)))
    )


def find_date_gaps(forecasts: DataFrame) -> DataFrame:
    """Find gaps in each location's dates, with ``gap_start``, ``gap_end`` and ``missing_days``."""
    next_date = lead("forecast_date").over(
        Window.partitionBy("location_id").orderBy("forecast_date")
    )
    return (
        forecasts.select(*FORECAST_KEY)
        .distinct()
        .select(
            "location_id",
            date_add("forecast_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            (datediff(next_date, "forecast_date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def weekly_summary(forecasts: DataFrame) -> DataFrame:
    """Summarize current forecasts by location and Monday-based week, ignoring non-finite values."""

    def finite_or_null(column: str) -> Column:
        return when(is_finite(col(column)), col(column))

    return (
        get_current_forecasts(forecasts)
        .groupBy("location_id", trunc("forecast_date", "week").alias("week_start"))
        .agg(
            count("*").alias("days_held"),
            snap_to_zero(avg(finite_or_null("day_temp"))).alias("mean_day_temp"),
            F.min(finite_or_null("min_temp")).alias("lowest_temp"),
            F.max(finite_or_null("max_temp")).alias("highest_temp"),
        )
    )


def _parse_valid_fetches(
    responses: DataFrame, *columns: Column | str, strict: bool = False
) -> DataFrame:
    """Return one row per valid fetch, deduplicating after parsing to avoid shuffling raw bodies."""
    valid_responses = filter_valid_responses(inspect_responses(responses), strict)
    return valid_responses.select("fetch_id", "daily", *columns).dropDuplicates(
        ["fetch_id"]
    )
