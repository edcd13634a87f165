"""Net Promoter Score (NPS) reports: promoters minus detractors, as a fraction of scored answers.

``answers`` has columns ``(id, created_at, score, userid, feedback)``. A score outside 0-10 is
neither promoter nor detractor but still counts in the denominator, unless a report says otherwise.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.dates import day_label, month_label, month_start
from tallyhouse.functions.nps import (
    nps_category,
    is_attributable,
    is_detractor,
    is_promoter,
    nps_contribution,
)
from tallyhouse.functions.numbers import (
    EPSILON,
    zero_if_null,
    ratio_to_two_places,
    snap_to_zero,
)
from tallyhouse.operators.csv_records import parse_records
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.operators.running import previous, running_sum, with_window_measures


def daily_counts(answers: DataFrame) -> DataFrame:
    """Return ``(date, responses, promoters, detractors)`` per day. Supports streaming input.

    Answers with a null ``created_at`` are grouped into one row with zero promoters and detractors.
    """
    has_date = all_not_null("created_at")
    return (
        answers.groupBy(to_date("created_at").alias("date"))
        .agg(
            count("score").alias("responses"),
            count_if(has_date & is_promoter()).alias("promoters"),
            count_if(has_date & is_detractor()).alias("detractors"),
        )
        .withColumn("date", day_label("date"))
    )


def daily_scores(answers: DataFrame) -> DataFrame:
    """Return ``(date, responses, nps_score)``, with NPS to two decimals or null if no responses."""
    score = ratio_to_two_places(col("promoters") - col("detractors"), col("responses"))
    return daily_counts(answers).select("date", "responses", score.alias("nps_score"))


def daily_nps(answers: DataFrame) -> DataFrame:
    """Return ``(date, nps_score)`` for the published daily summary."""
    return daily_scores(answers).drop("responses")


def drop_alerts(
    answers: DataFrame, baseline_days: int = 28, sigmas: float = 3.0
) -> DataFrame:
    """Flag days whose NPS is more than ``sigmas`` standard errors below the trailing baseline.

    The baseline pools answers from the preceding ``baseline_days`` calendar days. ``alert_below``
    is the lower control limit for the day's response count. Days without a baseline have a null
    limit and never trigger an ``alert``.
    """
    daily_stats = (
        answers.filter(all_not_null("created_at", "score"))
        .groupBy(to_date("created_at").alias("response_date"))
        .agg(
            count("*").alias("responses"),
            F.sum(nps_contribution()).alias("worth"),
            count_if(nps_contribution() != 0).alias("worth_squared"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    baseline_window = Window.orderBy(unix_date("response_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline_count = F.sum("responses").over(baseline_window)
    mean = F.sum("worth").over(baseline_window) / baseline_count
    variance = (
        F.sum("worth_squared").over(baseline_window) / baseline_count - mean * mean
    )
    margin = sigmas * sqrt(greatest(variance, lit(0.0)) / col("responses"))
    shortfall = col("alert_below") - col("nps_score")
    return daily_stats.select(
        "response_date",
        "responses",
        (col("worth") / col("responses")).alias("nps_score"),
        zero_if_null(baseline_count).alias("baseline_responses"),
        mean.alias("baseline_nps"),
        snap_to_zero(mean - margin).alias("alert_below"),
    ).withColumn("alert", zero_if_null(shortfall) > EPSILON)


def monthly_history(answers: DataFrame, archived_records: DataFrame) -> DataFrame:
    """Return ``(year_month, responses, nps_score)`` over live answers and valid CSV archive rows.

    Answers are deduplicated within and across both sources.
    """
    valid_archived = parse_records(archived_records, answers.schema).filter(
        col("reason").isNull()
    )
    return (
        answers.unionByName(valid_archived.select(*answers.columns))
        .filter(all_not_null("created_at", "score"))
        .distinct()
        .groupBy(month_start("created_at").alias("year_month"))
        .agg(*_score_aggregates())
        .withColumn("year_month", month_label("year_month"))
    )


def group_transitions(answers: DataFrame) -> DataFrame:
    """Count repeat respondents' transitions between detractor, passive and promoter.

    For each ``from_group`` and ``to_group``, returns the number of transitions between consecutive
    answers (``moves``), the distinct ``users`` and the average score change (``mean_change``).
    Out-of-range scores are excluded.
    """
    categorized = answers.filter(is_attributable()).select(
        "userid", "created_at", "id", "score", nps_category().alias("to_group")
    )
    with_previous = with_window_measures(
        categorized,
        ["userid"],
        ["created_at", "id"],
        {"from_group": previous(col("to_group")), "from_score": previous(col("score"))},
    )
    return (
        with_previous.filter(all_not_null("from_group"))
        .groupBy("from_group", "to_group")
        .agg(
            count("*").alias("moves"),
            count_distinct("userid").alias("users"),
            avg(col("score") - col("from_score")).alias("mean_change"),
        )
    )


def by_last_channel(answers: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return NPS by the channel of each respondent's latest session at or before the answer.

    This as-of join uses a union and a per-user window to avoid joining each answer to all of its
    user's sessions. Answers with a null user or timestamp match no session.
    """
    scored_answers = answers.filter(all_not_null("score")).select(
        "userid", col("created_at").alias("ts"), "score"
    )
    timeline = with_window_measures(
        union_by_name(
            resolved.select("userid", "ts", "sessionid", "channel"), scored_answers
        ),
        ["userid"],
        # Sort sessions first on ties so an answer can match a session with the same timestamp.
        ["ts", all_not_null("score"), "sessionid"],
        {"last_channel": previous(col("channel"))},
    )
    return (
        timeline.filter(all_not_null("score"))
        .groupBy(col("last_channel").alias("channel"))
        .agg(*_score_aggregates())
    )


def followup_revenue(
    answers: DataFrame, resolved: DataFrame, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Aggregate sessions and net revenue in the ``period`` after each answer, by score (0-10).

    Returns ``responses``, ``returned_responses`` (those followed by a session), and the totals
    ``followup_sessions`` and ``followup_revenue``. A session counts once for each answer whose
    period contains it.

    Each answer adds boundary rows at the start and end of its period. The follow-up totals are
    the difference in the user's running totals between the two, so the cost per answer does not
    depend on the number of sessions in the period.
    """

    def build_boundary(ts: Column, sign: int) -> Column:
        return struct(ts.alias("ts"), lit(sign).alias("sign"))

    answered_at = col("created_at")
    boundaries = inline(
        array(
            build_boundary(answered_at, -1),
            build_boundary(answered_at + lit(period), 1),
        )
    )
    boundary_rows = answers.filter(is_attributable()).select(
        "id", "userid", "score", boundaries
    )
    session_revenue = resolved.select("userid", "ts", "net_revenue")
    timeline = with_window_measures(
        union_by_name(session_revenue, boundary_rows),
        ["userid"],
        ["ts", all_not_null("sign")],
        {
            "sessions": running_sum(all_not_null("net_revenue").cast("int")),
            "revenue": running_sum(col("net_revenue")),
        },
    )
    return (
        timeline.filter(all_not_null("sign"))
        .groupBy("id", "score")
        .agg(
            *(
                F.sum(col("sign") * col(column)).alias(column)
                for column in ("sessions", "revenue")
            )
        )
        .groupBy("score")
        .agg(
            count("*").alias("responses"),
            count_if(col("sessions") > 0).alias("returned_responses"),
            F.sum("sessions").alias("followup_sessions"),
            F.sum("revenue").alias("followup_revenue"),
        )
    )


def entry_delays(answers: DataFrame, entries: DataFrame) -> DataFrame:
    """Count answers by ``delay_days``, the days from the answer date to its earliest entry.

    ``entries`` has columns ``(id, entered_at)``. The delay is null if either timestamp is missing.
    ``covered_share`` is the cumulative share of answers with a non-null delay: the fraction that
    a summary backfill would capture with a lookback of that many days.
    """
    first_entries = entries.groupBy("id").agg(F.min("entered_at").alias("entered_at"))
    delay = datediff(to_date("entered_at"), to_date("created_at")).alias("delay_days")
    known_delay_count = F.sum(when(all_not_null("delay_days"), col("answers")))
    # These unpartitioned windows process one row per delay, so the date range bounds their size.
    covered_share = known_delay_count.over(
        Window.orderBy("delay_days")
    ) / known_delay_count.over(Window.partitionBy())
    return (
        answers.join(first_entries, "id", "left")
        .groupBy(delay)
        .agg(count("*").alias("answers"))
        .withColumn("covered_share", covered_share)
    )


def _score_aggregates() -> tuple[Column, Column]:
    return count("*").alias("responses"), avg(nps_contribution()).alias("nps_score")
