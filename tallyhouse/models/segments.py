"""Segment users by recency, frequency and monetary value (RFM) with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, greatest, lit, log1p, to_date

from tallyhouse import scratch

_RFM_COLUMNS = ("sessions", "net_revenue", "idle_days")


def build_rfm_features(resolved_sessions: DataFrame) -> DataFrame:
    """Compute each user's session count, net revenue and idle days as of the dataset's last day."""
    users = scratch.materialize(
        resolved_sessions.groupBy("userid").agg(
            count("*").alias("sessions"),
            F.sum("net_revenue").alias("net_revenue"),
            to_date(F.max("ts")).alias("last_day"),
        )
    )
    as_of_date = users.agg(F.max("last_day")).first()[0]
    return users.withColumn("idle_days", datediff(lit(as_of_date), "last_day")).drop(
        "last_day"
    )


def fit_segments(users: DataFrame, model_path: str, k: int = 5) -> None:
    """Fit k-means on the standardized log RFM features and save the pipeline model."""
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="point", outputCol="features"),
            # The block solver fails when there are fewer distinct points than clusters.
            KMeans(
                k=k, solver="row", seed=1, maxIter=50, tol=0.01, predictionCol="segment"
            ),
        ]
    )
    pipeline.fit(_add_feature_vector(users)).save(model_path)


def assign_segments(users: DataFrame, model_path: str) -> DataFrame:
    """Add a ``segment`` column with each user's nearest cluster in the saved model."""
    predictions = PipelineModel.load(model_path).transform(_add_feature_vector(users))
    return predictions.select(*users.columns, "segment")


def user_segments(resolved_sessions: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a five-segment model, then assign every user to a segment."""
    users = build_rfm_features(resolved_sessions)
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    fit_segments(users, model_path)
    return assign_segments(users, model_path)


def _add_feature_vector(users: DataFrame) -> DataFrame:
    """Add a vector of the RFM features, log-transformed so that outliers do not dominate."""
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS
    }
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="point")
    return assembler.transform(users.withColumns(log_features))
