"""Predict churn for recently active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log, log1p, when

from tallyhouse import scratch
from tallyhouse.models.classifier import Classifier
from tallyhouse.plans.activity import get_active_days

RECENT_DAYS = 90
HORIZON_DAYS = 28
_LOOKBACKS = (7, 28, RECENT_DAYS)

CHURN_MODEL = Classifier(
    outcome="churned",
    probability="churn_probability",
    numeric=(
        "idle",
        "log_idle",
        "log_tenure",
        "log_days",
        *(f"log_days_{n}" for n in _LOOKBACKS),
    ),
)


def build_churn_features(active_days: DataFrame, cutoff: date) -> DataFrame:
    """Build churn features for users active in the ``RECENT_DAYS`` before ``cutoff``.

    ``active_days`` comes from ``get_active_days``. Activity on or after the cutoff is used only
    for the ``churned`` label, which is true if the user was inactive for all ``HORIZON_DAYS``.
    """
    days_to_cutoff = datediff(lit(cutoff), "day")
    days_ago = when(days_to_cutoff > 0, days_to_cutoff)
    return (
        active_days.filter(days_to_cutoff > -HORIZON_DAYS)
        .groupBy("userid")
        .agg(
            (F.min(days_to_cutoff) > 0).alias("churned"),
            F.min(days_ago).alias("idle"),
            log(F.min(days_ago)).alias("log_idle"),
            log(F.max(days_ago)).alias("log_tenure"),
            log1p(count(days_ago)).alias("log_days"),
            *(
                log1p(count_if(days_ago <= n)).alias(f"log_days_{n}")
                for n in _LOOKBACKS
            ),
        )
        .filter(col("idle") <= RECENT_DAYS)
    )


def churn_prediction(
    sessions: DataFrame, times: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train and save a churn model, then score the users recently active as of ``cutoff``.

    Training uses the latest snapshot date whose labels are fully observed by the cutoff.
    """
    active_days = scratch.materialize(get_active_days(sessions, times))
    CHURN_MODEL.fit(
        build_churn_features(active_days, cutoff - timedelta(days=HORIZON_DAYS)),
        model_path,
    )
    scored = CHURN_MODEL.score(build_churn_features(active_days, cutoff), model_path)
    return scored.select("userid", "churned", "churn_probability")
