"""Predict whether a user's next NPS answer will be a detractor score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p

from tallyhouse import scratch
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.nps import PASSIVE_SCORES, is_attributable, is_detractor
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.operators.running import with_prior_sums

DETRACTOR_MODEL = Classifier(
    outcome="detractor",
    probability="detractor_probability",
    numeric=(
        "mean_margin",
        "detractor_share",
        "refund_share",
        "log_answers",
        "log_sessions",
        "log_payments",
        "log_refunds",
    ),
    regularization=1e-2,
)


def build_detractor_features(
    answers: DataFrame, sessions: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build features for each attributable answer.

    Features use only the user's strictly earlier answers, sessions and refunds.
    """
    session_events = (
        union_by_name(sessions, times, payments.withColumn("payment", lit(1)))
        .filter(all_not_null("sessionid"))
        .groupBy("sessionid")
        .agg(
            F.min("userid").alias("userid"),
            F.min("ts").alias("ts"),
            count("payment").alias("payment_count"),
            count_if("refunded").alias("refund_count"),
        )
        .filter(all_not_null("userid", "ts"))
        .drop("sessionid")
    )
    answer_events = answers.filter(is_attributable()).select(
        "id", "userid", col("created_at").alias("ts"), "score"
    )
    history = with_prior_sums(
        union_by_name(answer_events, session_events),
        "userid",
        "ts",
        answers=all_not_null("id").cast("int"),
        detractions=is_detractor().cast("int"),
        margin=col("score") - PASSIVE_SCORES[0],
        sessions=all_not_null("payment_count").cast("int"),
        payments=col("payment_count"),
        refunds=col("refund_count"),
    )

    def smoothed_mean(sum_col: str, count_col: str) -> Column:
        return col(sum_col) / (col(count_col) + 1)

    count_cols = ("answers", "sessions", "payments", "refunds")
    return history.filter(all_not_null("id")).select(
        "id",
        "userid",
        "ts",
        is_detractor().alias("detractor"),
        smoothed_mean("margin", "answers").alias("mean_margin"),
        smoothed_mean("detractions", "answers").alias("detractor_share"),
        smoothed_mean("refunds", "payments").alias("refund_share"),
        *(log1p(count_col).alias(f"log_{count_col}") for count_col in count_cols),
    )


def detractor_prediction(
    answers: DataFrame,
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on answers before ``cutoff``, save the model, and score the remaining answers."""
    features = scratch.materialize(
        build_detractor_features(answers, sessions, times, payments)
    )
    is_before_cutoff = col("ts") < timestamp_literal(cutoff)
    DETRACTOR_MODEL.fit(features.filter(is_before_cutoff), model_path)
    scored = DETRACTOR_MODEL.score(features.filter(~is_before_cutoff), model_path)
    return scored.select("id", "userid", "detractor", "detractor_probability")
