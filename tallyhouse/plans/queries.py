"""Report entry points. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    activity,
    attribution,
    channels,
    deliveries,
    forecasts,
    journeys,
    nps,
    quality,
    revenue,
    sketches,
    users,
    visits,
)
from tallyhouse.plans.sessions import (
    read_hot_sessions,
    read_resolved_sessions,
    resolve_sessions,
)
from tallyhouse.sources.tables import (
    ANSWER_ENTRIES,
    ANSWER_RECORDS,
    ANSWERS,
    ANSWERS_COPY,
    FORECASTS,
    NAME_LINES,
    NAMES,
    PAYMENTS,
    PAYMENTS_COPY,
    RESPONSES,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    read_tables,
)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per calendar month."""
    hot_keys = read_hot_sessions(spark, data_dir, SESSIONS, SESSION_TIMES)
    return activity.monthly_active_users(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES), hot_keys
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and over trailing 7-day and 30-day windows."""
    return activity.rolling_active_users(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )


def monthly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per month."""
    return activity.monthly_user_growth(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each monthly cohort who are still active in later months."""
    return activity.cohort_retention(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )


def channel_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and paying users by month and channel."""
    return channels.channel_monthly_users(*read_tables(spark, data_dir, *SESSION_LOG))


def channel_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net revenue by month and channel."""
    return channels.channel_monthly_revenue(*read_tables(spark, data_dir, *SESSION_LOG))


def channel_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel summary with exact subtotals and a grand total."""
    return channels.channel_summary_totals(*read_tables(spark, data_dir, *SESSION_LOG))


def channel_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's metrics month over month and year over year."""
    return channels.channel_month_over_month(read_resolved_sessions(spark, data_dir))


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user overlap for each pair of channels."""
    return channels.channel_audience_overlap(SESSIONS.read(spark, data_dir))


def channel_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose traffic is split across multiple spellings."""
    return channels.channel_label_variants(SESSIONS.read(spark, data_dir))


def top_users_by_gross_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k users by gross revenue, including refunded sales."""
    tables = read_tables(spark, data_dir, SESSIONS, PAYMENTS)
    hot_keys = read_hot_sessions(spark, data_dir, SESSIONS)
    return revenue.top_users_by_gross_revenue(*tables, k, hot_keys)


def top_users_per_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by gross revenue for each month and channel."""
    return revenue.top_users_per_channel_month(
        *read_tables(spark, data_dir, *SESSION_LOG)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of revenue by user percentile."""
    return revenue.revenue_concentration(
        *read_tables(spark, data_dir, SESSIONS, PAYMENTS)
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative net revenue per user by acquisition channel and month."""
    return revenue.cohort_lifetime_value(read_resolved_sessions(spark, data_dir))


def first_last_channel(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the channels of each user's earliest and latest sessions."""
    hot_keys = read_hot_sessions(spark, data_dir, SESSIONS)
    return journeys.first_last_channel(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES), limit, hot_keys
    )


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions in ascending and descending time order."""
    return journeys.session_sequence(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel from first visit to first and second purchase, by acquisition channel."""
    return journeys.acquisition_funnel(read_resolved_sessions(spark, data_dir))


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user transitions from one channel to the next."""
    return attribution.channel_transitions(read_resolved_sessions(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute net revenue to channels using first-touch, last-touch and linear models."""
    return attribution.revenue_attribution(read_resolved_sessions(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's removal effect: the share of purchases lost without it."""
    return attribution.markov_attribution(read_resolved_sessions(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's sessions into visits, split on inactivity gaps of over 30 minutes."""
    return visits.user_visits(*read_tables(spark, data_dir, SESSIONS, SESSION_TIMES))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions."""
    return users.linked_accounts(SESSIONS.read(spark, data_dir))


def monthly_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users, treating linked accounts as one person."""
    return users.monthly_active_people(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate, conflicting and unmatched keys in the session tables."""
    return quality.session_integrity_audit(*read_tables(spark, data_dir, *SESSION_LOG))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported revenue with booked payments."""
    return quality.revenue_reconciliation(*read_tables(spark, data_dir, *SESSION_LOG))


def session_fact_stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose stored session facts are stale because payments changed."""
    return quality.find_stale_months(
        *read_tables(spark, data_dir, *SESSION_LOG, PAYMENTS_COPY)
    )


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of months."""
    monthly_sketches = sketches.build_monthly_user_sketches(
        *read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    )
    return sketches.estimate_month_overlap(monthly_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per channel."""
    return sketches.approx_amount_quantiles(
        *read_tables(spark, data_dir, SESSIONS, PAYMENTS)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with an estimated 0.1% or more of all sessions."""
    return sketches.approx_heavy_users(SESSIONS.read(spark, data_dir))


def nps_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, promoters and detractors per day."""
    return nps.daily_counts(ANSWERS.read(spark, data_dir))


def daily_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Net Promoter Score from the current warehouse copy."""
    return nps.daily_nps(ANSWERS_COPY.read(spark, data_dir))


def nps_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a statistically significant NPS drop from the trailing four-week baseline."""
    return nps.drop_alerts(ANSWERS.read(spark, data_dir))


def nps_history_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly NPS across archived and live answers."""
    return nps.monthly_history(*read_tables(spark, data_dir, ANSWERS, ANSWER_RECORDS))


def nps_entry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers by entry delay in days, for sizing the backfill lookback window."""
    return nps.entry_delays(*read_tables(spark, data_dir, ANSWERS, ANSWER_ENTRIES))


def nps_group_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat respondents' transitions between detractor, passive and promoter."""
    return nps.group_transitions(ANSWERS.read(spark, data_dir))


def nps_by_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NPS by each respondent's last-touch channel."""
    resolved = resolve_sessions(*read_tables(spark, data_dir, SESSIONS, SESSION_TIMES))
    return nps.by_last_channel(ANSWERS.read(spark, data_dir), resolved)


def nps_followup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions and net revenue in the 30 days after each answer, by score."""
    return nps.followup_revenue(
        ANSWERS.read(spark, data_dir), read_resolved_sessions(spark, data_dir)
    )


def forecast_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid weather response into seven typed rows."""
    return forecasts.flatten(RESPONSES.read(spark, data_dir))


def forecast_local_dates(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Seoul"
) -> DataFrame:
    """Return each forecast entry's date in UTC, the given time zone and local time."""
    return forecasts.get_local_dates(RESPONSES.read(spark, data_dir), zone)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored forecast for each location and date."""
    return forecasts.get_current_forecasts(FORECASTS.read(spark, data_dir))


def forecast_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 5, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of the forecast table."""
    return forecasts.get_forecasts_as_of(RESPONSES.read(spark, data_dir), moment)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error by lead time in days."""
    return forecasts.error_by_lead(RESPONSES.read(spark, data_dir))


def forecast_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid fetches per location and flag stale locations."""
    return forecasts.feed_health(*read_tables(spark, data_dir, RESPONSES, FORECASTS))


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the stored forecasts."""
    return forecasts.find_date_gaps(FORECASTS.read(spark, data_dir))


def forecast_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored forecasts by location and week."""
    return forecasts.weekly_summary(FORECASTS.read(spark, data_dir))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and lines that would cause a name list reload to fail."""
    return deliveries.validate_files(
        NAME_LINES.read(spark, data_dir), len(NAMES.columns)
    )


def name_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a reload would insert into or delete from the name list."""
    return deliveries.get_pending_changes(
        *read_tables(spark, data_dir, NAME_LINES, NAMES)
    )


def name_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each name was added to and removed from the delivered list."""
    return deliveries.build_row_history(NAME_LINES.read(spark, data_dir), NAMES.columns)
