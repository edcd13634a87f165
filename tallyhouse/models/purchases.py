"""Predict purchase propensity: the probability that a session results in a payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, log, log1p

from tallyhouse import scratch
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.models.classifier import Classifier
from tallyhouse.operators.running import with_prior_sums

PURCHASE_MODEL = Classifier(
    outcome="paid",
    probability="pay_probability",
    numeric=("log_paid_before", "log_unpaid_before", "paid_log_odds"),
    categorical=("channel", "hour"),
)
# Pseudo-counts totaling six sessions shrink users with little history toward the baseline odds.
_PRIOR_PAID, _PRIOR_UNPAID = 0.5, 5.5


def build_purchase_features(resolved_sessions: DataFrame) -> DataFrame:
    """Build per-session features from the channel, hour and user's strictly earlier sessions."""
    history = with_prior_sums(
        resolved_sessions.drop("net_revenue"),
        "userid",
        "ts",
        paid_before=col("paid").cast("int"),
        unpaid_before=(~col("paid")).cast("int"),
    )
    paid = col("paid_before")
    unpaid = col("unpaid_before")
    return history.withColumns(
        {
            "hour": hour("ts").cast("string"),
            "log_paid_before": log1p(paid),
            "log_unpaid_before": log1p(unpaid),
            "paid_log_odds": log((paid + _PRIOR_PAID) / (unpaid + _PRIOR_UNPAID)),
        }
    ).drop("paid_before", "unpaid_before")


def purchase_propensity(
    resolved_sessions: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on sessions before ``cutoff``, save the model, and score the remaining sessions."""
    features = scratch.materialize(build_purchase_features(resolved_sessions))
    is_before_cutoff = col("ts") < timestamp_literal(cutoff)
    PURCHASE_MODEL.fit(features.filter(is_before_cutoff), model_path)
    scored = PURCHASE_MODEL.score(features.filter(~is_before_cutoff), model_path)
    return scored.select("sessionid", "userid", "paid", "pay_probability")
