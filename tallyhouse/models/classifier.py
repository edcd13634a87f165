"""Train, save and apply logistic regression models that differ only in their features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse import scratch


@dataclass(frozen=True)
class Classifier:
    """Binary classifier with boolean label column ``outcome`` and output column ``probability``."""

    outcome: str
    probability: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    regularization: float = 1e-3
    hashed_features: int = 4_096
    """Number of hash buckets for categories. Hashing fixes the model size and handles unseen
    values. Colliding categories share a weight, so keep this well above their cardinality."""

    def fit(self, examples: DataFrame, path: str) -> None:
        """Train on ``examples`` and save the model to ``path``, which must not already exist.

        Duplicate examples are aggregated into one weighted row, so the input is scanned once and
        the optimizer iterates over distinct rows only.
        """
        label = col(self.outcome).cast("double").alias("label")
        examples = examples.select(label, *self.numeric, *self.categorical)
        weighted = (
            examples.union(self._prior(examples)).groupBy(*examples.columns).count()
        )

        encoders = self._encoders()
        regression = LogisticRegression(
            weightCol="count", regParam=self.regularization, tol=1e-4
        )
        with scratch.cleanup():
            training = PipelineModel(encoders).transform(scratch.materialize(weighted))
            model = regression.fit(training)
        PipelineModel([*encoders, model]).save(path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the predicted probability column to ``df`` using the model saved at ``path``."""
        scored = PipelineModel.load(path).transform(df)
        positive_probability = vector_to_array("probability")[1]
        return scored.select(*df.columns, positive_probability.alias(self.probability))

    def _encoders(self) -> list[FeatureHasher | VectorAssembler]:
        if not self.categorical:
            return [VectorAssembler(inputCols=list(self.numeric), outputCol="features")]
        categorical = list(self.categorical)
        num_features = self.hashed_features
        return [
            FeatureHasher(
                inputCols=categorical, outputCol="hashed", numFeatures=num_features
            ),
            VectorAssembler(inputCols=[*self.numeric, "hashed"], outputCol="features"),
        ]

    def _prior(self, examples: DataFrame) -> DataFrame:
        """Return one pseudo-example per class with zero or null features (Laplace smoothing).

        This keeps the fit well-defined when the training data is empty or has only one class.
        """
        return examples.sparkSession.range(0, 2, numPartitions=1).select(
            col("id").cast("double"),
            *(lit(0.0).alias(column) for column in self.numeric),
            *(lit(None).cast("string").alias(column) for column in self.categorical),
        )
