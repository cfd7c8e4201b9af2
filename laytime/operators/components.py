"""Principal component analysis (PCA) of encoded rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from laytime.operators.blocks import map_feature_batches

EXPLAINED_VARIANCE_TARGET = 0.95


@dataclass(frozen=True)
class Components:
    """A fitted PCA: training means, components (one unit vector per column) and explained variance ratios."""

    means: np.ndarray
    directions: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame) -> "Components":
        """Fit all components, highest variance first. The largest-magnitude loading of each is made positive."""
        vectors = train.select(array_to_vector("features").alias("vector"))
        means, variances = vectors.select(
            Summarizer.metrics("mean", "variance").summary(vectors.vector)
        ).first()[0]
        num_features = len(means)
        if not variances.toArray().any():
            return cls(means.toArray(), np.eye(num_features), np.zeros(num_features))
        model = PCA(k=num_features, inputCol="vector", outputCol="projection").fit(
            vectors
        )
        directions = model.pc.toArray()
        signs = np.sign(
            directions[np.abs(directions).argmax(axis=0), np.arange(num_features)]
        )
        return cls(
            means.toArray(), directions * signs, model.explainedVariance.toArray()
        )

    def needed_for(self, variance_ratio: float = EXPLAINED_VARIANCE_TARGET) -> int:
        """Return how many components are needed to exceed ``variance_ratio``, or 0 if the data has no variance."""
        return (
            int((self.shares.cumsum() <= variance_ratio).sum()) + 1
            if self.shares.any()
            else 0
        )

    def project(self, df: DataFrame, num_components: int) -> DataFrame:
        """Replace ``features`` with their centred projections onto the first ``num_components`` components."""
        means = self.means
        directions = self.directions[:, :num_components]
        # Round because the lowest bits of a matrix product depend on the row's position in the batch.
        projections = map_feature_batches(
            lambda features: ((features - means) @ directions).round(11),
            "array<double>",
        )
        return df.withColumn("features", projections)
