"""Test scoring with a saved model and replacing that model on data drift."""

import json
import shutil
from typing import NamedTuple

import pytest
from laytime.models.boosting import Boosting
from laytime.models.store import UNCALIBRATED, ModelBundle
from laytime.operators.risk import with_rule_scores
from tests.support import auc, records


class ConstantModel(NamedTuple):
    """Stub model that predicts the same probability for every row."""

    chance: float

    def score(self, df):
        return df.selectExpr("*", f"{self.chance}D AS probability")


MEMBER_PROBABILITIES = {
    "tuned_model": 0.5,
    "dense_network": 0.75,
    "batch_norm_network": 0.875,
    "residual_network": 0.125,
}
EXPECTED_DECISIONS = {
    "tuned_model": (0.5, "ON TIME"),
    "dense_network": (0.75, "DELAYED"),
    "batch_norm_network": (0.875, "DELAYED"),
    "residual_network": (0.125, "ON TIME"),
    "simple_average": (0.5625, "DELAYED"),
    "weighted_average": (0.5, "ON TIME"),
    "majority_vote": (0.5625, "ON TIME"),
}


@pytest.mark.parametrize(
    "rule, expected", [(UNCALIBRATED, False), ({"optimal_threshold": 0.5}, True)]
)
def test_saved_decision_rule_determines_prediction_at_threshold(spark, rule, expected):
    bundle = ModelBundle(
        None, {"only": ConstantModel(0.5)}, {"best_model": {"name": "only", **rule}}
    )
    assert bundle.score(spark.range(1)).first().is_delayed is expected
