"""Linear classifiers."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from laytime.functions.numbers import double
from laytime.models.base import TrainStats, sigmoid, compute_train_stats
from laytime.operators.blocks import (
    Block,
    cached_blocks,
    pack_features,
    expand,
    matrix,
    pack_batches,
    shard_count,
    total,
)

_MIN_SHARD_ROWS = 20_000
_MAX_NEWTON_STEPS = 50
_NEWTON_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear decision function with a non-decreasing sigmoid that maps margins to probabilities."""

    weights: np.ndarray
    intercept: float
    sigmoid_slope: float = 1.0
    sigmoid_offset: float = 0.0

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``probability`` columns."""
        weights_sql = ", ".join(map(double, self.weights))
        products_sql = f"zip_with(features, array({weights_sql}), (value, weight) -> value * weight)"
        margin_sql = f"aggregate({products_sql}, {double(self.intercept)}, (sum, product) -> sum + product)"
        probability_sql = f"1 / (1 + exp(-({double(self.sigmoid_slope)} * margin + {double(self.sigmoid_offset)})))"
        return rows.selectExpr("*", f"{margin_sql} AS margin").selectExpr(
            "*", f"{probability_sql} AS probability"
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimizes ``cost`` times the summed log loss plus half the weights' squared L2 norm.

    Newton's method converges in under ten passes, whereas Spark ML's L-BFGS needs hundreds on
    indicator columns. The Hessian is quadratic in the feature count, so wider inputs fall back to Spark ML.
    """

    cost: float = 1.0
    max_newton_width: int = 1_024

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit the model without rescaling the features."""
        stats = compute_train_stats(train_df)
        if stats.width > self.max_newton_width:
            return _fit_spark_estimator(
                LogisticRegression(maxIter=1_000, tol=1e-12), train_df, stats, self.cost
            )
        with cached_blocks(
            pack_batches(_coalesce_to_shards(train_df, stats), _pack)
        ) as blocks:
            *weights, intercept = _fit_newton(blocks, stats.width, self.cost)
        return LinearModel(np.array(weights), intercept)


@dataclass(frozen=True)
class SupportVectorClassifier:
    """Spark ML's linear soft-margin classifier, with Platt scaling."""

    cost: float = 1.0

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit the linear SVM, then calibrate probabilities on the training margins."""
        svm_model = _fit_spark_estimator(
            LinearSVC(), train_df, compute_train_stats(train_df), self.cost
        )
        calibrator = Logistic().fit(
            svm_model.score(train_df).selectExpr("delayed", "array(margin) AS features")
        )
        return LinearModel(
            svm_model.weights,
            svm_model.intercept,
            max(0.0, calibrator.weights[0]),
            calibrator.intercept,
        )


def _coalesce_to_shards(train_df: DataFrame, size: TrainStats) -> DataFrame:
    return train_df.select("delayed", "features").coalesce(
        shard_count(train_df.sparkSession, size.rows, _MIN_SHARD_ROWS)
    )


def _fit_spark_estimator(
    estimator: LinearSVC | LogisticRegression,
    train_df: DataFrame,
    size: TrainStats,
    cost: float,
) -> LinearModel:
    """Fit a Spark ML estimator. Spark ML averages the loss, so ``regParam`` is divided by the row count."""
    vector_df = _coalesce_to_shards(train_df, size).withColumn(
        "features", array_to_vector("features")
    )
    estimator.setParams(
        labelCol="delayed", regParam=1 / (cost * size.rows), standardization=False
    )
    model = estimator.fit(vector_df)
    return LinearModel(model.coefficients.toArray(), model.intercept)


def _pack(batch: pa.RecordBatch) -> Block:
    design_matrix = np.column_stack([matrix(batch["features"]), np.ones(len(batch))])
    return pack_features(design_matrix) | {"labels": batch["delayed"].to_numpy()}


def _compute_loss_and_derivatives(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return a block's log loss, gradient and flattened Hessian, concatenated into one vector."""
    design_matrix = expand(block)
    labels = block["labels"]
    margin = design_matrix @ weights
    probability = sigmoid(margin)
    weighted_design = design_matrix * np.sqrt(probability * (1 - probability))[:, None]
    loss = np.sum(np.logaddexp(0, margin) - labels * margin)
    return np.concatenate(
        [
            [loss],
            (probability - labels) @ design_matrix,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def _fit_newton(blocks: RDD, num_features: int, cost: float) -> np.ndarray:
    """Run Newton's method with step halving, and return the weights followed by the unregularized intercept."""
    penalty = np.append(np.full(num_features, 1 / cost), 0.0)
    weights = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial_weights = weights - step
        (loss,), gradient, hessian = np.split(
            total(
                blocks.map(
                    partial(_compute_loss_and_derivatives, weights=trial_weights)
                )
            ),
            [1, num_features + 2],
        )
        loss = loss + penalty @ trial_weights**2 / 2
        gradient = gradient + penalty * trial_weights
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.lstsq(
            hessian.reshape(num_features + 1, -1) + np.diag(penalty), gradient
        )[0]
        if step @ gradient < _NEWTON_TOLERANCE * max(1.0, loss):
            return weights - step
    raise RuntimeError(
        f"Logistic regression did not converge in {_MAX_NEWTON_STEPS} steps."
    )
