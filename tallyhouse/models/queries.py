"""Backtest the models on a directory of input tables, saving each model to scratch space."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import scratch
from tallyhouse.loads.trial import build_temp_mart
from tallyhouse.models import churn, detractors, purchases, segments, trends
from tallyhouse.plans.sessions import read_resolved_sessions
from tallyhouse.sources.tables import (
    ANSWERS,
    RESPONSES,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    read_tables,
)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the payment probability and actual outcome of each session on or after the cutoff."""
    return purchases.purchase_propensity(
        read_resolved_sessions(spark, data_dir), cutoff, _make_temp_model_path(spark)
    )


def user_churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict each recently active user's churn probability for the four weeks from the cutoff."""
    inputs = read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    return churn.churn_prediction(*inputs, cutoff, _make_temp_model_path(spark))


def detractor_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the detractor (score <= 6) probability and label per answer on or after the cutoff."""
    inputs = read_tables(spark, data_dir, ANSWERS, *SESSION_LOG)
    return detractors.detractor_prediction(
        *inputs, cutoff, _make_temp_model_path(spark)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by recency, frequency and monetary value (RFM)."""
    return segments.user_segments(
        read_resolved_sessions(spark, data_dir), _make_temp_model_path(spark)
    )


def channel_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Forecast daily users per channel for the four weeks after the training period."""
    inputs = read_tables(spark, data_dir, SESSIONS, SESSION_TIMES)
    return trends.channel_traffic_forecast(*inputs, first, last)


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store per-location coefficients of forecast error against lead time in days."""
    return build_temp_mart(spark, data_dir, "forecast_bias")


def forecast_corrected_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's seven-day outlook, corrected using its stored bias coefficients."""
    bias = forecast_bias_model(spark, data_dir)
    return trends.apply_bias_correction(RESPONSES.read(spark, data_dir), bias)


def _make_temp_model_path(spark: SparkSession) -> str:
    return f"{scratch.create_scratch_dir(spark, 'model')}/fitted"
