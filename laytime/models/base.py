"""Interfaces and utilities shared by all classifiers."""

from types import SimpleNamespace
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame


class Model(Protocol):
    """A fitted classifier."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` to rows that have ``features``."""


class Learner(Protocol):
    """An unfitted classifier, defined by its hyperparameters."""

    def fit(self, train_df: DataFrame) -> Model:
        """Fit a model on all rows of ``train_df``."""


class TrainStats(NamedTuple):
    """The row count of each class and the length of the feature vector."""

    on_time: int
    delayed: int
    width: int

    @property
    def rows(self) -> int:
        """The total row count across both classes."""
        return self.on_time + self.delayed


class SplitTotals(NamedTuple):
    """A tree model's split count and total gain (reduction in training loss) per feature."""

    splits: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, feature_indices: np.ndarray, gains: np.ndarray, num_features: int
    ) -> "SplitTotals":
        """Aggregate individual splits by feature index."""
        return cls(
            np.bincount(feature_indices, minlength=num_features),
            np.bincount(feature_indices, gains, num_features).astype(float),
        )

    def gain_shares(self) -> np.ndarray:
        """Return each feature's fraction of the total gain."""
        return self.gains / (self.gains.sum() or 1.0)


def compute_train_stats(train_df: DataFrame) -> TrainStats:
    """Compute the class counts and feature count of a training set, which must contain labelled rows."""
    stats = TrainStats(
        *train_df.selectExpr(
            "count_if(delayed = 0)", "count_if(delayed = 1)", "max(size(features))"
        ).first()
    )
    if not stats.rows:
        raise ValueError("There are no labelled rows to train on.")
    return stats


def to_task_params(learner: Learner) -> SimpleNamespace:
    """Copy a learner's parameters for use in tasks, to avoid serializing the learner's code on every pass."""
    return SimpleNamespace(**vars(learner))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, which must be in range. NumPy is twice as fast without its bounds check."""
    return values.take(indices, mode="wrap")


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping large negative margins to prevent overflow."""
    return 1 / (1 + np.exp(-np.maximum(margin, -80)))
